"""Strict parsing of strings into typed values. Input that does not match the grammar yields null, never an error.

A plain cast is too permissive for data that downstream consumers must trust: it accepts ``NaN`` and
``1d`` as numbers, and silently drops a timestamp's time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLISECOND_WIDTH = len("YYYY-MM-DD hh:mm:ss.fff")


@dataclass(frozen=True)
class Notation:
    """An input format: regular expressions for integers and numbers, and the separator between date and time."""

    integer: str
    number: str
    time_separator: str

    @property
    def time(self) -> str:
        return rf"(?!0000)\d{{4}}-\d\d-\d\d{self.time_separator}\d\d:\d\d:\d\d(\.\d{{1,9}})?"


JSON = Notation(
    integer=r"-?(0|[1-9]\d*)",
    number=r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?",
    time_separator="T",
)
MANUAL_ENTRY = Notation(
    integer=r"[+-]?\d+", number=r"[+-]?\d+(\.\d+)?", time_separator=" "
)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for NaN too, because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def _spelled(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse(text: Column, type_name: str, notation: Notation) -> Column:
    """Parse text as the given type. Numbers must be in range; timestamps must be valid and are truncated to milliseconds."""
    if type_name == "string":
        return text
    if type_name in ("tinyint", "smallint", "int", "bigint"):
        return F.when(_spelled(text, notation.integer), text.try_cast(type_name))
    if type_name in ("float", "double") or type_name.startswith("decimal"):
        number = text.try_cast(type_name)
        return F.when(is_finite(number) & _spelled(text, notation.number), number)
    if type_name == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    if type_name == "date":
        return F.when(
            _spelled(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast(type_name)
        )
    if type_name == "timestamp_ntz":
        timestamp = F.substring(text, 1, _MILLISECOND_WIDTH).try_cast(type_name)
        return F.when(_spelled(text, notation.time), timestamp)
    raise ValueError(f"cannot read a {type_name} from text")
