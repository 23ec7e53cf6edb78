"""Tests for the warehouse audits, using a small catalog export and manually computed expected results.

Table 1 has the snapshot lineage 10 - 11 - 13 and the abandoned branch 11 - 12. Table 2 has a linear chain of 22
snapshots, of which 202 is current. Table 3 has no snapshots. All names and paths are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tickmere.plans import warehouse
from tickmere.session import run_concurrently, create_local_df
from tickmere.sources.datasets import SCHEMAS, dataset_path


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month)


def definition(columns: dict[int, str], **extra_fields) -> str:
    return json.dumps(
        {
            "columns": [
                {"id": column_id, "name": name} for column_id, name in columns.items()
            ],
            **extra_fields,
        },
        indent=1,
    )


CHAIN_SNAPSHOT_IDS = range(201, 223)
CHAIN_ROWS = [
    (n, 2, n - 1, "append", day(10) - timedelta(minutes=10 * (222 - n)), f"t2/{n}")
    for n in CHAIN_SNAPSHOT_IDS
]
SNAPSHOTS = [
    (10, 1, None, "append", day(3), "t1/list10"),
    (11, 1, 10, "append", day(5), "t1/list11"),
    (12, 1, 11, "replace", day(6), "t1/list12"),
    (13, 1, 11, "replace", day(9), "t1/list13"),
]
EXPORT = {
    "lake_tables": [
        (1, "db.one", "append", "t1"),
        (2, "db.two", "keyed", "t2"),
        (3, "db.inner", "keyed", "t1/in"),
    ],
    "table_snapshots": SNAPSHOTS + CHAIN_ROWS,
    "table_history": [
        (1, 1, 10, day(3)),
        (2, 1, 11, day(5)),
        (3, 1, 12, day(6)),
        (4, 1, 11, day(7)),
        (5, 1, 13, day(9)),
        (6, 2, 202, day(9)),
    ],
    "manifest_entries": [
        (10, "added", "t1/a", "VEXQUOR", None, 1, 100, 900.0, 1100.0),
        (10, "added", "t1/b", "VEXQUOR", None, 2, 200, 900.0, 950.0),
        (10, "added", "t1/b", "VEXQUOR", None, 2, 200, 900.0, 950.0),
        (11, "added", "t1/c", "OTHER", 3, 4, 400, None, None),
        (12, "deleted", "t1/b", "VEXQUOR", None, 2, 200, 900.0, 950.0),
        (12, "added", "t1/d", "VEXQUOR", None, 8, 800, 900.0, 950.0),
        (13, "deleted", "t1/a", "VEXQUOR", None, 1, 100, 900.0, 1100.0),
        (13, "added", "t1/e", "VEXQUOR", None, 16, 1600, 900.0, 1100.0),
        (99, "added", "t1/of-no-snapshot", None, None, 32, 3200, None, None),
    ],
    "metadata_files": [
        ("t1/v1", "t1", 1, definition({1: "id", 2: "venue"})),
        ("t1/v2", "t1", 2, definition({1: "key"})),
        ("t1/v3", "t1", 3, definition({1: "key", 3: "venue"}, current_snapshot_id=13)),
        ("t1/v4", "t1", 4, '{"columns": ['),
        ("lost/v1", "lost", 1, None),
    ],
    "storage_objects": [
        *(
            (path, 1, day(3))
            for path in (
                "t1/b",
                "t1/c",
                "t1/d",
                "t1/list10",
                "t1/v4",
                "t1/of-no-snapshot",
                "t10/x",
            )
        ),
        ("t1/stray", 5, day(6)),
        ("t1/in/.hidden", 0, day(3)),
        ("t1/fresh", 6, day(7)),
        ("t1/ageless", 7, None),
    ],
}
RETENTION_REASONS = [
    "over_maximum",
    "current",
    *["too_old"] * 13,
    "young",
    "young",
    *["minimum"] * 5,
]
EXPECTED = {
    "catalog_snapshot_report": [
        (*SNAPSHOTS[0], 4, 2, 3, 300, 0, 0),
        (*SNAPSHOTS[1], 3, 1, 4, 400, 0, 0),
        (*SNAPSHOTS[2], 2, 1, 8, 800, 1, 2),
        (*SNAPSHOTS[3], 1, 1, 16, 1600, 1, 1),
        *((*row, 223 - row[0], 0, 0, 0, 0, 0) for row in CHAIN_ROWS),
    ],
    "catalog_lineage": [
        (1, 1, 10, day(3), None, True, 2),
        (2, 1, 11, day(5), 10, True, 1),
        (3, 1, 12, day(6), 11, False, None),
        (4, 1, 11, day(7), 10, True, 1),
        (5, 1, 13, day(9), 11, True, 0),
        (6, 2, 202, day(9), 201, True, 0),
    ],
    "catalog_rows_per_snapshot": [
        (10, 1, 1, 2, 3),
        (11, 1, 2, 3, 7),
        (12, 1, 3, 3, 13),
        (13, 1, 3, 3, 22),
        *(
            (snapshot_id, 2, snapshot_id - 200, 0, 0)
            for snapshot_id in CHAIN_SNAPSHOT_IDS
        ),
    ],
    "catalog_rollback_targets": [
        (1, "db.one", 13, 11, day(5), 1),
        (2, "db.two", 202, None, None, None),
        (3, "db.inner", None, None, None, None),
    ],
    "catalog_retention": [
        (
            snapshot_id,
            2,
            223 - snapshot_id,
            reason,
            reason in ("minimum", "current", "young"),
        )
        for snapshot_id, reason in zip(
            CHAIN_SNAPSHOT_IDS, RETENTION_REASONS, strict=True
        )
    ],
    "catalog_live_files": [
        (1, 10, "t1/b", "VEXQUOR", None, 2, 200, True),
        (1, 11, "t1/c", "OTHER", 3, 4, 400, True),
        (1, 13, "t1/e", "VEXQUOR", None, 16, 1600, False),
    ],
    "catalog_partition_stats": [
        (1, "VEXQUOR", None, 2, 18, 1800, 200, 1600),
        (1, "OTHER", 3, 1, 4, 400, 400, 400),
    ],
    "catalog_scan_pruning": [
        (1, "symbol", 2, 3, 1800, 2200),
        (1, "price", 2, 3, 2000, 2200),
        (1, "symbol_and_price", 1, 3, 1600, 2200),
    ],
    "catalog_expired_files": [("t1/a", 1, 100), ("t1/d", 8, 800)],
    "catalog_orphan_files": [
        ("t1/stray", 1, 5, day(6)),
        ("t1/in/.hidden", 3, 0, day(3)),
    ],
    "catalog_recovery_points": [
        ("t1", True, "t1/v3", 3, 13, 1),
        ("lost", False, None, None, None, 1),
    ],
    "catalog_schema_changes": [
        ("t1", "t1/v2", 2, 1, "renamed", "id", "key", False),
        ("t1", "t1/v2", 2, 2, "dropped", "venue", None, False),
        ("t1", "t1/v3", 3, 3, "added", None, "venue", True),
    ],
}


@pytest.fixture(scope="module")
def export_dir(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("export"))
    writers = (
        create_local_df(spark, rows, SCHEMAS[name])
        .coalesce(1)
        .write.option("path", dataset_path(output_dir, name))
        for name, rows in EXPORT.items()
    )
    run_concurrently(spark, *(writer.save for writer in writers))
    return output_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_returns_expected_rows(spark, export_dir, name):
    assert_rows_equal(getattr(warehouse, name)(spark, export_dir), EXPECTED[name])
