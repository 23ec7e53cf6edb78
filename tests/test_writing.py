"""Tests for data file size, compression and writes to key-only tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.support import data_files, make_df, insert, make_table
from tickmere.session import create_isolated_session
from tickmere.tables import Table, maintenance


@pytest.mark.parametrize("keyed", [False, True])
def test_random_ids_compress_well_below_raw_size(spark, tmp_path, keyed):
    table = make_table(spark, tmp_path, keyed)
    table.insert(
        spark.range(10_000).selectExpr(
            "md5(string(id)) AS id", "'p' AS part", "0 AS amount"
        )
    )
    maintenance.compact(table, full=True)
    uncompressed_bytes = 2 * 10_000 * 32
    assert (
        sum(path.stat().st_size for path in data_files(table))
        < 0.7 * uncompressed_bytes
    )


def test_writes_use_session_compression_codec(spark, tmp_path):
    table = make_table(
        create_isolated_session(
            spark, {"spark.sql.parquet.compression.codec": "snappy"}
        ),
        tmp_path,
    )
    insert(table, ("a", "p", 1))
    maintenance.compact(table, full=True)
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_files(table)
    ] == ["SNAPPY"] * 2


def test_key_only_table_supports_upserts(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), "id string", key=["id"])
    table.insert(make_df(spark, ("a",), ("a",), (None,), columns="id string"))
    assert_rows_equal(table.read(), [("a",)])
