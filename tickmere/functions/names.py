"""Quoting and escaping of identifiers and string literals for column references and SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(identifier(name))


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
