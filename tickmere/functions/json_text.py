"""Strict parsing of JSON objects with Spark's built-in parser."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Use a random field name so that no input can forge the end of the wrapper object below.
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# By default the parser rejects valid JSON with deep nesting, long numbers or long strings.
_STRICT_JSON_OPTIONS |= dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
# Matches a string, a bracket, a number, or a run of any other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[-\d][-+.\deE]*+|[^"\[\]{}\d-]++'


def _quote_values(text: Column) -> Column:
    """Rewrite a JSON object so that each top-level number, array and object becomes a string of its JSON text."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        compact = F.when(token.startswith('"'), token).otherwise(
            F.translate(token, " \t\r\n", "")
        )
        fragment = (
            F.when((acc["depth"] == 1) & (depth == 2), F.concat(F.lit('"'), token))
            .when((acc["depth"] == 2) & (depth == 1), F.concat(token, F.lit('"')))
            .when(depth >= 2, F.regexp_replace(compact, r'["\\]', r"\\$0"))
            .otherwise(F.regexp_replace(token, r"^[-\d].*", '"$0"'))
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], fragment).alias("text")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        append_token,
    )["text"]


def parse_raw_fields(
    text: Column, field_names: Collection[str], string_field_names: Collection[str]
) -> Column:
    """Parse like :func:`parse_single_object`, returning strings unquoted and other values as compact JSON text.

    Spark's parser would convert numbers through a double and fail on deeply nested values. In the rare case that
    an object may have an array or object in one of ``field_names``, or a number in one of ``string_field_names``,
    its values are quoted first, and the original text is validated alongside the quoted version.
    """
    field_pattern, string_field_pattern = (
        "|".join(map(re.escape, names)) for names in (field_names, string_field_names)
    )
    needs_quoting_pattern = rf'"(?:(?:{field_pattern})"\s*+:\s*+[\[{{]|(?:{string_field_pattern}|[^"\\]*+\\[^"]*+)"\s*+:\s*+[-\d\[{{])'

    def build_array_prefix(value: Column) -> Column:
        quoted_prefix = F.concat(
            _quote_values(value),
            F.lit(f',{{"{_SENTINEL}_original":'),
            value,
            F.lit(","),
        )
        return F.when(value.rlike(needs_quoting_pattern), quoted_prefix).otherwise(
            F.concat(value, F.lit(",{"))
        )

    return _parse_with_sentinel(
        F.get(F.transform(F.array(text), build_array_prefix), 0),
        field_names,
        StringType(),
    )


def parse_single_object(
    text: Column, field_names: Iterable[str], field_type: DataType
) -> Column:
    """Return an array with one struct of the named fields if the text is exactly one JSON object, else an empty array.

    ``from_json`` alone stops after the first value and returns partial results for malformed input. The
    text is therefore parsed as the first of two array elements: only a complete object with no trailing
    content leaves the second (sentinel) element intact. Explode the result, which also prevents the
    optimizer from reparsing the text for each filter and field.
    """
    return _parse_with_sentinel(F.concat(text, F.lit(",{")), field_names, field_type)


def _parse_with_sentinel(
    array_prefix: Column, field_names: Iterable[str], field_type: DataType
) -> Column:
    """Parse one array element and the start of a second, which is completed with the sentinel field."""
    element_schema = StructType(
        [
            *(StructField(name, field_type) for name in field_names),
            StructField(_SENTINEL, StringType()),
        ]
    )
    wrapper_schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(element_schema)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), array_prefix, F.lit(f'"{_SENTINEL}":"end"}}]}}')
    )

    def is_valid(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        has_sentinel = (F.size(elements) == 2) & F.get(elements, 1)[
            _SENTINEL
        ].isNotNull()
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & has_sentinel
            & F.get(elements, 0).isNotNull()
        )

    valid_records = F.filter(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
        is_valid,
    )
    return F.transform(valid_records, lambda parsed: F.get(parsed[_SENTINEL], 0))


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return F.size(parse_single_object(text, [], StringType())) == 1


def _cast_if_type(value: Column, type_name: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == type_name,
        F.try_variant_get(value, "$", type_name),
    )


def as_string(value: Column) -> Column:
    """Extract a string from a variant, or null for any other JSON type."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer from a variant, or null for any other JSON type, including quoted digits and ``1.0``."""
    return _cast_if_type(value, "BIGINT")


def as_array(value: Column) -> Column:
    """Extract an array of variants from a variant, or null for any other JSON type."""
    return F.try_variant_get(value, "$", "array<variant>")


def get_field(value: Column, name: str) -> Column:
    """Return the named field of a variant object as a variant, or null if it is missing."""
    return F.try_variant_get(value, f"$.{name}", "variant")
