"""Near-duplicate document detection by Hamming distance between SimHash fingerprints of word shingles."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import column
from tickmere.llm import arrays, frames, vantage
from tickmere.llm.components import min_per_component
from tickmere.llm.words import LOWER_CASE, Words
from tickmere.storage import materialize

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates."""
    words = Words(texts, LOWER_CASE)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = arrays.concat_ranges(words.text_edges[:-1], shingle_counts)
    doc_idx = arrays.owners(shingle_counts)
    lengths = np.minimum(words.counts, shingle_words)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_starts = starts[offset : offset + _SHINGLE_BATCH_SIZE]
        batch_doc_idx = doc_idx[offset : offset + _SHINGLE_BATCH_SIZE]
        hashes = map(
            xxhash.xxh64_intdigest,
            words.phrases(batch_starts, lengths[batch_doc_idx]),
            itertools.repeat(_SEED),
        )
        hash_bytes = (
            np.fromiter(hashes, "<u8", len(batch_starts)).view(np.uint8).reshape(-1, 8)
        )
        batch_bit_counts = bit_counts[batch_doc_idx[0] : batch_doc_idx[-1] + 1]
        bin_offsets = (batch_doc_idx - batch_doc_idx[0]) * 256
        for byte_idx in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte_idx],
                minlength=len(batch_bit_counts) * 256,
            )
            batch_bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def with_fingerprint(
    docs: DataFrame, shingle_words: int, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [compute_fingerprints(batch["text"], shingle_words)]

    return frames.with_computed_columns(
        frames.spread(docs),
        fingerprint_batch,
        "fingerprint long",
        text=frames.normalize_text_column(text),
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``identity`` and fingerprint (``node``), and each node's group representative (``leader``)."""
    identity_col = frames.unused_column_name(docs, "identity")
    fingerprinted = with_fingerprint(
        docs.withColumn(identity_col, frames.document_identity(docs, key, text)),
        shingle_words,
        text,
    )
    doc_fingerprints = materialize(
        fingerprinted.select(identity_col, "fingerprint").toDF("identity", "node")
    )
    # Exact duplicates share a fingerprint, so they collapse to one point in the vantage-point trees.
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(F.min("identity").alias("first"))
    )
    components = min_per_component(
        nodes, vantage.build_spanning_links(nodes, max_distance)
    )
    representative = F.coalesce("least", "first").alias("leader")
    return doc_fingerprints, nodes.join(components, "node", "left").select(
        "node", "first", representative
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its connected component).

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits; no such link is missed. Null and
    empty texts are linked like any others. Duplicate rows are preserved, and rows that share only a key are grouped
    by their own texts. ``component_id`` is null only if all keys in the group are null. Long texts are not
    truncated, empty input returns no rows, and other columns are ignored.
    """
    doc_fingerprints, nodes = _cluster_fingerprints(
        docs, shingle_words, max_distance, key, text
    )
    return doc_fingerprints.join(materialize(nodes.drop("first")), "node").select(
        F.col("identity.key").alias(key),
        F.col("node").alias("fingerprint"),
        F.col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicate_groups` group: the one with the minimum key.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    _, nodes = _cluster_fingerprints(docs, shingle_words, max_distance, key, text)
    identity_col = frames.unused_column_name(docs, "identity")
    representatives = materialize(
        nodes.filter("first = leader").select(F.col("leader").alias(identity_col))
    )
    tiebreaker = F.xxhash64(
        F.to_json(F.struct(*(column(name) for name in docs.columns if name != text)))
    )
    deduplicated = frames.deduplicate_by(
        docs.withColumn(identity_col, frames.document_identity(docs, key, text)),
        identity_col,
        tiebreaker,
    )
    return deduplicated.join(representatives, identity_col).drop(identity_col)
