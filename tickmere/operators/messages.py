"""JSON message encoding and decoding. Decoding supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.functions.clock import format_iso_timestamp
from tickmere.functions.json_text import parse_raw_fields
from tickmere.functions.names import column
from tickmere.functions.parsing import JSON, is_finite, parse


def decode_all(
    messages: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into a row with the ``keep`` columns, the typed ``fields`` and a ``_decoded`` flag.

    A valid payload is UTF-8 text containing exactly one JSON object. A missing or mistyped field becomes
    null without affecting the others; numbers may be quoted. Malformed input never raises an error.
    """
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    text_fields = [
        name
        for name, type_name in fields.items()
        if type_name == "string" or "decimal" in type_name
    ]
    parsed_df = messages.select(
        *keep,
        F.explode_outer(parse_raw_fields(payload, fields, text_fields)).alias(
            "_object"
        ),
    )
    typed_cols = (
        parse(F.col("_object")[name], type_name, JSON).alias(name)
        for name, type_name in fields.items()
    )
    return parsed_df.select(
        *keep, *typed_cols, F.col("_object").isNotNull().alias("_decoded")
    )


def decode(
    messages: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode messages with :func:`decode_all` and drop the malformed ones."""
    return decode_all(messages, fields, keep).filter("_decoded").drop("_decoded")


def encode(
    df: DataFrame, key: str, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize rows to ``msg_key`` and a JSON ``msg_value`` containing every field, including nulls.

    Timestamps are ISO strings without a time zone. JSON has no NaN or infinity, so these are encoded as null.
    """
    dtypes = dict(df.dtypes)

    def to_json_value(name: str) -> Column:
        value = column(name)
        if dtypes[name] in ("float", "double"):
            return F.when(is_finite(value), value)
        return format_iso_timestamp(value) if dtypes[name] == "timestamp_ntz" else value

    payload = F.to_json(
        F.struct(*(to_json_value(name).alias(name) for name in fields)),
        {"ignoreNullFields": "false"},
    )
    message_key = column(key).cast("string").cast("binary")
    return df.select(
        *keep, message_key.alias("msg_key"), payload.cast("binary").alias("msg_value")
    )


def inspect(messages: DataFrame, fields: Mapping[str, str], key: str) -> DataFrame:
    """Flag the data quality issues in each message that permissive decoding would hide.

    The flags are ``dropped``, ``null_<field>`` and ``key_mismatch`` (the message key differs from
    the ``key`` field). Raw bytes are retained only for dropped messages.
    """
    decoded_df = decode_all(messages, fields, keep=messages.columns)
    is_decoded = F.col("_decoded")
    key_mismatch = column(key).isNotNull() & ~column(key).cast("string").cast(
        "binary"
    ).eqNullSafe(F.col("msg_key"))
    return decoded_df.select(
        "topic",
        "log_partition",
        "log_offset",
        "logged_at",
        *(
            F.when(~is_decoded, F.col(raw_col)).alias(raw_col)
            for raw_col in ("msg_key", "msg_value")
        ),
        (~is_decoded).alias("dropped"),
        *(
            (is_decoded & column(name).isNull()).alias(f"null_{name}")
            for name in fields
        ),
        key_mismatch.alias("key_mismatch"),
    )


def count_findings(inspected_df: DataFrame) -> DataFrame:
    """Count messages and each :func:`inspect` flag by log partition and arrival date."""
    flag_cols = [
        name for name, type_name in inspected_df.dtypes if type_name == "boolean"
    ]
    return inspected_df.groupBy(
        "log_partition", F.col("logged_at").cast("date").alias("log_date")
    ).agg(
        F.count("*").alias("messages"),
        *(F.count_if(column(flag)).alias(flag) for flag in flag_cols),
    )
