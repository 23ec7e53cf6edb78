"""Table versioning jobs: time travel, rollbacks and changelogs between versions."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.plans.common import (
    BUSIEST_SYMBOL,
    DRILL_PREFIX,
    MARCH_8,
    ROW_COUNT,
    BATCH_CUTOFF_DATES,
    populate_tables,
    filled,
    populate_daily,
    union_with_label,
    loaded,
    new_append_table,
    new_keyed_table,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import (
    LOADS,
    TRADE_SELECT_LIST,
    latest_writes_sql,
    net_changes_sql,
)
from tickmere.tables import NoSuchVersion
from tickmere.tables.maintenance import compact

ROLLBACK_TIME = datetime(2025, 3, 7)

log = logging.getLogger(__name__)


def read_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both tables as of version 2 while version 3 remains current."""
    tables = {"append": new_append_table(spark), "keyed": new_keyed_table(spark)}
    populate_tables(tables, trade_loads(spark, data_dir), BATCH_CUTOFF_DATES)
    return union_with_label(
        "table_kind", {kind: table.read(version=2) for kind, table in tables.items()}
    )


READ_AS_OF_VERSION_SQL = f"""
    SELECT 'append' AS table_kind, {TRADE_SELECT_LIST} FROM {LOADS} WHERE batch_no <= 2
    UNION ALL SELECT 'keyed', {TRADE_SELECT_LIST} FROM {latest_writes_sql("batch_no <= 2")}
"""


def rollback_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two of three appends, reload the last batch, and return per-symbol counts at each stage."""
    loads_df = trade_loads(spark, data_dir)
    table = filled(new_append_table(spark), loads_df, BATCH_CUTOFF_DATES)
    stages = {"loaded": table.read()}
    table.rollback(1)
    stages["rolled_back"] = table.read()
    table.insert(loaded(loads_df, since=MARCH_8))
    stages["resumed"] = table.read()
    drill_row_count = F.count_if(F.col("trade_id").startswith(DRILL_PREFIX)).alias(
        "drill_rows"
    )
    return (
        union_with_label("stage", stages)
        .groupBy("stage", "symbol")
        .agg(ROW_COUNT.aggregate(), drill_row_count)
    )


ROLLBACK_TO_VERSION_SQL = f"""
    SELECT stage, symbol, count(*) AS row_count, count(*) FILTER (trade_id LIKE 'drill-%') AS drill_rows
    FROM {LOADS}
    JOIN (VALUES ('loaded', 1), ('loaded', 2), ('loaded', 3), ('rolled_back', 1), ('resumed', 1), ('resumed', 3))
        stages(stage, batch_no) USING (batch_no)
    GROUP BY ALL
"""


def rollback_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the append table daily, roll it back to the start of 7 March, and return its rows."""
    table = populate_daily(new_append_table(spark), trade_loads(spark, data_dir))
    try:
        table.rollback(table.version_at(ROLLBACK_TIME))
    except NoSuchVersion as exc:
        log.warning("the table stays as it is: %s", exc)
    return table.read()


ROLLBACK_TO_TIMESTAMP_SQL = f"""
    SELECT {TRADE_SELECT_LIST} FROM trade_loads
    WHERE load_date <= DATE '2025-03-06' OR (SELECT min(load_date) FROM trade_loads) > DATE '2025-03-06'
"""


def rollback_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the keyed table across a compaction, restoring overwritten rows and removing newer trades."""
    table = new_keyed_table(spark)
    first_batch, second_batch, third_batch = stage_batches(
        table, trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    table.commit(first_batch)
    target_version = table.commit(second_batch)
    compact(table, full=True)
    table.commit(third_batch)

    count_before = table.read(where={"symbol": BUSIEST_SYMBOL}).count()
    table.rollback(target_version.number)
    count_after = table.read(where={"symbol": BUSIEST_SYMBOL}).count()
    log.info(
        "%s had %d trades before the rollback and has %d now",
        BUSIEST_SYMBOL,
        count_before,
        count_after,
    )
    return table.read()


ROLLBACK_KEYED_SQL = (
    f"SELECT {TRADE_SELECT_LIST} FROM {latest_writes_sql('batch_no <= 2')}"
)


def changelog_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table's net inserts and updates between versions 1 and 3."""
    table = filled(
        new_keyed_table(spark), trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    return table.changes(1, 3)


CHANGELOG_BETWEEN_VERSIONS_SQL = net_changes_sql(
    latest_writes_sql("batch_no = 1"), latest_writes_sql()
)


def rollback_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog produced by rolling back the keyed table: deleted trades and reverted updates."""
    table = filled(new_keyed_table(spark), trade_loads(spark, data_dir), [MARCH_8])
    pre_rollback_version = table.current_version
    table.rollback(1)
    return table.changes(pre_rollback_version, table.current_version)


ROLLBACK_CHANGELOG_SQL = net_changes_sql(
    latest_writes_sql(), latest_writes_sql("batch_no <= 2")
)
