"""Temporary views for querying a table's versions and metadata reports with SQL.

For the alias ``t``: ``t`` has the current rows, ``t_v7`` those of version 7, and ``t_versions``, ``t_history``,
``t_commits``, ``t_files``, ``t_partitions``, ``t_buckets`` and ``t_schemas`` are the reports from
:mod:`tickmere.tables.inspection`. Each view is a snapshot of the table taken when the view was created.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from functools import partial

from tickmere.functions.names import identifier
from tickmere.tables.errors import DefinitionError
from tickmere.tables.inspection import REPORTS
from tickmere.tables.table import Table


def create_views(
    table: Table, alias: str, only: Collection[str] | None = None
) -> list[str]:
    """Create or replace the views and return their names. Reports that the layout does not support are skipped.

    Each view triggers a file listing, so use ``only`` to limit the views for a table with a long history.
    """
    view_builders = {alias: table.read} | {
        f"{alias}_{name}": partial(report, table) for name, report in REPORTS.items()
    }
    view_builders |= {
        f"{alias}_v{version.number}": partial(table.read, version.number)
        for version in table.ledger.versions
    }
    view_names = []
    for name, build_df in view_builders.items():
        if only is None or name in only:
            with suppress(DefinitionError):
                build_df().createOrReplaceTempView(identifier(name))
                view_names.append(name)
    return view_names


@contextmanager
def views_of(
    table: Table, alias: str, suffixes: Collection[str] | None = None
) -> Iterator[None]:
    """Create all views, or those matching ``suffixes``, and drop them on exit. Derived DataFrames remain valid."""
    view_names = create_views(
        table, alias, suffixes and {f"{alias}_{suffix}" for suffix in suffixes}
    )
    try:
        yield
    finally:
        for name in view_names:
            table.spark.catalog.dropTempView(name)
