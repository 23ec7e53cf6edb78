"""DuckDB SQL fragments shared by the jobs' queries."""

TRADE_SELECT_LIST = "trade_id, symbol, price, volume, trade_time"
TOTAL_VOLUME_EXPR = "sum(volume)::BIGINT AS total_volume"

# All load rows with their batch number (1-3) and day number.
LOADS = """(
    SELECT *,
           1 + (load_date >= DATE '2025-03-06')::INT + (load_date >= DATE '2025-03-08')::INT AS batch_no,
           (dense_rank() OVER (ORDER BY load_date))::INT AS day_no
    FROM trade_loads
)"""

# All messages in the trades topic; doc is null if the payload does not decode to a JSON object.
MESSAGES = r"""(
    WITH texts AS (SELECT *, try(decode(msg_value)) AS body FROM trade_messages WHERE topic = 'trades'),
    docs AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM texts),
    fields AS (SELECT *, doc ->> 'price' AS p, doc ->> 'volume' AS v, doc ->> 'trade_time' AS t FROM docs)
    SELECT log_partition, log_offset, logged_at, msg_key, doc,
           doc ->> 'trade_id' AS trade_id, doc ->> 'symbol' AS symbol, doc ->> 'exchange' AS exchange,
           CASE WHEN regexp_full_match(p, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 AND isfinite(try_cast(p AS DOUBLE)) THEN try_cast(p AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(v, '-?(0|[1-9]\d*)') THEN try_cast(v AS INT) END AS volume,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?')
                THEN try_cast(left(t, 23) AS TIMESTAMP) END AS trade_time
    FROM fields
)"""
DECODED_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE doc IS NOT NULL)"
LATEST_MESSAGES = f"""(
    SELECT * FROM {DECODED_MESSAGES} WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY log_offset DESC, log_partition DESC) = 1
)"""


def latest_writes_sql(condition: str = "true") -> str:
    """Build a subquery for the latest load row per trade id among the rows matching ``condition``."""
    return f"""(
        SELECT * FROM {LOADS} WHERE trade_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY load_date DESC, write_id DESC) = 1
    )"""


def net_changes_sql(before: str, after: str) -> str:
    """Build a query for the net changelog between two sets of trades, each with unique trade ids."""
    return f"""
        WITH old AS (SELECT {TRADE_SELECT_LIST} FROM {before}), new AS (SELECT {TRADE_SELECT_LIST} FROM {after})
        SELECT CASE WHEN trade_id IN (SELECT trade_id FROM new) THEN '-U' ELSE '-D' END AS row_kind, *
        FROM (FROM old EXCEPT FROM new)
        UNION ALL
        SELECT CASE WHEN trade_id IN (SELECT trade_id FROM old) THEN '+U' ELSE '+I' END, *
        FROM (FROM new EXCEPT FROM old)
    """
