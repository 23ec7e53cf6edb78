"""Pairwise comparison of a cell's rows in bounded tiles, so that a skewed cell never has to fit in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.llm import frames
from tickmere.storage import materialize


def search_in_tiles(
    rows: DataFrame,
    search_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence],
    ddl: str,
    stored_rows: int,
    query_rows: int,
) -> DataFrame:
    """Compare every query row with every stored row in its cell exactly once, via ``search_fn(stored, queries)``.

    ``rows`` has a ``cell``, a ``node`` that is unique within the cell, the flags ``stored`` and ``asks`` (query row),
    and any payload columns. It is scanned twice. A cell with too many rows of either kind is hash-partitioned into
    blocks by node, and each pair of blocks is a tile; rows in all other cells are shuffled once.
    """
    grid_sizes = rows.groupBy("cell").agg(
        F.ceil(F.count_if("stored") / stored_rows).alias("height"),
        F.ceil(F.count_if("asks") / query_rows).alias("width"),
    )
    oversized_cells = materialize(grid_sizes.filter("height > 1 OR width > 1"))
    height = F.greatest("height", F.lit(1))
    width = F.greatest("width", F.lit(1))
    stored_block, query_block = (
        F.pmod(F.xxhash64("node", "cell"), count) for count in (height, width)
    )

    def get_tile_ids(
        flag_col: str, start: Column, count: Column, step: Column
    ) -> Column:
        return F.when(
            F.col(flag_col), F.sequence(start, start + (count - 1) * step, step)
        ).otherwise(F.array())

    stored_tiles = get_tile_ids("stored", stored_block * width, width, F.lit(1))
    query_tiles = get_tile_ids("asks", query_block, height, width)
    tiled = rows.join(oversized_cells, "cell", "left").withColumn(
        "tile", F.explode(F.array_union(stored_tiles, query_tiles))
    )
    role_flags = {
        "stored": F.col("stored") & (F.floor(F.col("tile") / width) == stored_block),
        "asks": F.col("asks") & (F.col("tile") % width == query_block),
    }

    def search_tile(tile: pa.RecordBatch) -> Sequence:
        return search_fn(tile.filter(tile["stored"]), tile.filter(tile["asks"]))

    return frames.map_groups(
        tiled.withColumns(role_flags).drop("height", "width"),
        ["cell", "tile"],
        search_tile,
        ddl,
    )
