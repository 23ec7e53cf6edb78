"""Sharding by extendible hashing, using only DataFrame operations.

A row's address is a hash of its key and text, and a shard holds the rows whose addresses begin with its prefix.
Starting from the empty prefix, a bucket splits on the next bit only while it is over the byte limit. When the
corpus grows, rows therefore move only within the buckets that split.

The directory is organized as a multi-level page table. Each page is indexed by as many prefix bits as its deepest
bucket has, and only oversized buckets get another page, so one deep split does not double the whole directory.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.llm.frames import unused_column_name
from tickmere.storage import materialize

_HASH_BITS = 60
_PAGE_BITS = 10


def _shard_hash(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _HASH_BITS)


def _hash_prefix(address_col: Column | str, bits: int) -> Column:
    return F.shiftright(address_col, _HASH_BITS - bits)


def _loads(df: DataFrame, address_col: str) -> DataFrame:
    """Return the row count and total bytes for each hash address."""
    aggregates = [F.count("*").alias("rows"), F.sum("n_bytes").alias("bytes")]
    return materialize(df.groupBy(F.col(address_col).alias("address")).agg(*aggregates))


def _build_directory(
    address_stats: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Build the directory pages, each a pair of prefix length in bits and entries (``slot``, ``bucket``).

    Each pass resolves ``_PAGE_BITS`` levels of splits. A slot is assigned to its shortest prefix that fits the
    limit, which is equivalent to splitting one bit at a time.
    """
    pages, min_depth = [], 0
    for max_depth in range(_PAGE_BITS, _HASH_BITS + 1, _PAGE_BITS):
        aggregates = [F.sum(name).alias(name) for name in ("rows", "bytes")]
        slots = address_stats.groupBy(
            _hash_prefix("address", max_depth).alias("slot")
        ).agg(*aggregates)
        levels = slots.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        levels = levels.withColumn(
            "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")
        )
        n_rows, n_bytes = (
            F.sum(name).over(Window.partitionBy("depth", "prefix"))
            for name in ("rows", "bytes")
        )
        is_leaf = (
            (n_bytes <= max_bytes) | (n_rows == 1) | (F.col("depth") == _HASH_BITS)
        )
        candidates = levels.withColumn(
            "bucket",
            F.when(is_leaf, F.struct("depth", "prefix", n_bytes.alias("bytes"))),
        )
        slot_buckets = materialize(
            candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))
        )

        bits, n_oversized = slot_buckets.agg(
            F.max("bucket.depth"), F.count_if(F.col("bucket").isNull())
        ).first()
        if bits is not None or not n_oversized:
            slot = F.shiftright("slot", max_depth - (bits or 0)).alias("slot")
            entries = (
                slot_buckets.filter("bucket IS NOT NULL")
                .select(slot, "bucket")
                .distinct()
            )
            pages.append((bits or 0, materialize(entries)))
        if not n_oversized:
            break
        oversized = slot_buckets.filter("bucket IS NULL")
        address_stats = materialize(
            address_stats.join(
                oversized,
                _hash_prefix("address", max_depth) == F.col("slot"),
                "left_semi",
            )
        )
        min_depth = max_depth + 1
    return pages


def assign_shards(
    docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard_id``, ``shard_depth`` and ``shard_bytes``.

    ``shard_id`` is a leading 1 followed by the shard's ``shard_depth``-bit prefix, so shard ``n`` splits into
    ``2n`` and ``2n + 1``. A shard exceeds ``max_bytes`` only if it holds a single oversized text. Null text counts
    as 0 bytes and null keys are hashed like any other. Duplicate rows stay together if they fit in one shard;
    otherwise their addresses are salted, since no split can separate identical hashes. Empty input returns no
    rows, and existing columns with the output names are overwritten.

    The directory has about one entry per shard. When it is under Spark's broadcast threshold, it is broadcast
    and the texts are not shuffled.
    """
    address_col = unused_column_name(docs, "address")
    bucket_col = unused_column_name(docs, "bucket")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    hashed = docs.withColumns({address_col: _shard_hash(key, text), "n_bytes": n_bytes})
    address_stats = _loads(hashed, address_col)

    hot_addresses = address_stats.filter(
        (F.col("rows") > 1) & (F.col("bytes") > max_bytes)
    ).select(F.col("address").alias(address_col))
    if not hot_addresses.isEmpty():
        hot_addresses = materialize(hot_addresses)
        salted_address = _shard_hash(address_col, F.monotonically_increasing_id())
        # Salted addresses are non-deterministic, so materialize them before any downstream use.
        salted = materialize(
            hashed.join(hot_addresses, address_col, "left_semi").withColumn(
                address_col, salted_address
            )
        )
        hashed = hashed.join(hot_addresses, address_col, "left_anti").union(salted)
        address_stats = _loads(hashed, address_col)

    def join_page(df: DataFrame, page: tuple[int, DataFrame]) -> DataFrame:
        bits, entries = page
        slot_col = unused_column_name(df, "slot")
        match_col = unused_column_name(df, "found")
        joined = df.join(
            entries.toDF(slot_col, match_col),
            _hash_prefix(address_col, bits) == F.col(slot_col),
            "left",
        )
        return joined.withColumn(bucket_col, F.coalesce(bucket_col, match_col)).drop(
            slot_col, match_col
        )

    hashed = functools.reduce(
        join_page,
        _build_directory(address_stats, max_bytes),
        hashed.withColumn(bucket_col, F.lit(None)),
    )
    shard_cols = {
        "shard_id": F.expr(f"shiftleft(1L, {bucket_col}.depth) + {bucket_col}.prefix"),
        "shard_depth": F.col(bucket_col)["depth"],
        "shard_bytes": F.col(bucket_col)["bytes"],
    }
    return hashed.withColumns(shard_cols).drop(address_col, bucket_col)


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new folder, one Parquet file per shard, and read it back."""
    spark = assigned.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.writer(assigned.repartition("shard_id"), folder).partitionBy(
        "shard_id"
    ).save()
    return spark.read.schema(assigned.schema).parquet(storage.escape_glob(folder))
