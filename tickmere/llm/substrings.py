"""Exact deduplication of repeated word sequences, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so shards are content-defined. A window's
*anchor* is its minimizer (the word n-gram with the smallest hash), and a *passage* is a run of windows sharing one
anchor. Equal windows have equal anchors, so partitioning passages by anchor co-locates all their occurrences.

1. Count the anchors. A passage with a unique anchor cannot contain a repeat, so its text is not sent to a shard.
2. Each shard indexes its passages in corpus order, streams them through backward search, and reports the
   intervals whose matching statistics reach the window length and whose match occurs earlier.
3. A hot (``crowded``) anchor would overload a shard. Its windows are instead deduplicated to their first
   occurrences using map-side partial aggregation, which is also exact.
4. Join the intervals back to their documents and remove the words they cover.

Hashes are used only for partitioning. Equality is always checked on the words themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import column
from tickmere.llm import arrays, frames
from tickmere.llm.fm_index import FmIndex
from tickmere.llm.words import Words, quick_hashes
from tickmere.storage import materialize, materialized

_POSITION_BITS = np.uint64(32)
_MIN_SHARD_WORDS = 10_000


def _find_anchored_passages(
    texts: pa.Array, window_size: int, anchor_words: int
) -> pa.Array:
    """Return each text's passages as (anchor hash, first window, window count) structs."""
    words = Words(texts)
    word_hashes = np.pad(quick_hashes(words.joined, words.edges), (0, window_size))
    ngram_hashes = np.zeros(len(words) + window_size - anchor_words + 1, np.uint64)
    for step in range(anchor_words):
        ngram_hashes *= arrays.GOLDEN_RATIO_64
        ngram_hashes += word_hashes[step : step + len(ngram_hashes)]
    ngram_hashes = arrays.mix64(ngram_hashes)

    # Store the n-gram's position in the low bits so that ties resolve to the leftmost one.
    rolling_min = ngram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - anchor_words + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = arrays.concat_ranges(
        words.text_edges[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    anchor_positions = rolling_min[window_starts].astype(np.uint32).astype(np.int64)
    first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    offsets = np.searchsorted(window_starts[first_windows], words.text_edges)
    return arrays.list_array(
        offsets,
        anchor=ngram_hashes[anchor_positions[first_windows]].view(np.int64),
        start=window_starts[first_windows]
        - np.repeat(words.text_edges[:-1], np.diff(offsets)),
        windows=np.diff(first_windows, append=len(window_starts)),
    )


def _find_shared_passages(
    texts: DataFrame, window_size: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Collect each document's passages whose anchor occurs more than once, omitting documents with none."""

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["identity"],
                _find_anchored_passages(batch["text"], window_size, anchor_words),
            ]

    ddl = f"identity {texts.dtypes[0][1]}, passages array<struct<anchor: long, start: int, windows: int>>"
    with materialized(
        frames.map_text_batches(texts, find_passages, ddl)
    ) as doc_passages:
        counts = (
            doc_passages.select(F.explode("passages.anchor").alias("anchor"))
            .groupBy("anchor")
            .count()
        )
        repeated = counts.filter("count > 1").select(
            "anchor", (F.col("count") > crowd).alias("crowded")
        )
        with materialized(repeated) as anchors:
            shared = doc_passages.select("identity", F.inline("passages")).join(
                anchors, "anchor"
            )
            passage = F.struct("anchor", "start", "windows", "crowded")
            return materialize(
                shared.groupBy("identity").agg(F.collect_set(passage).alias("passages"))
            )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent list indices followed by one array per field."""
    parent_indices = arrays.owners(lists.value_lengths().fill_null(0).to_numpy())
    return parent_indices, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def _extract_passages(
    texts: DataFrame, shared_passages: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per shared passage, including its words."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            doc_idx, anchor, start, n_windows, is_hot = _flatten_struct_lists(
                batch["passages"]
            )
            words = Words(batch["text"])
            phrases = words.phrases(
                words.text_edges[doc_idx] + start, n_windows + window_size - 1
            )
            yield [
                batch["identity"].take(doc_idx),
                anchor,
                start,
                n_windows,
                is_hot,
                phrases,
            ]

    ddl = f"identity {texts.dtypes[0][1]}, anchor long, start int, windows int, crowded boolean, words string"
    return frames.map_text_batches(
        frames.deduplicate_by(texts, "identity").join(shared_passages, "identity"),
        extract,
        ddl,
    )


def _find_first_occurrences(words: Words, window_size: int) -> np.ndarray:
    """Map each position to the first occurrence of its window. Positions include a separator after each passage."""
    word_ids = np.insert(
        arrays.distinct(words.to_arrow())[1] + 1, words.text_edges[1:], 0
    )
    index = FmIndex(word_ids, window_size)
    # Each queried passage is itself in the index, so require two occurrences to exclude self-matches.
    match_lengths, rows = index.matching_statistics(word_ids, occurrences=2)
    first_positions = np.arange(len(word_ids))
    first_positions[match_lengths >= window_size] = index.earliest(
        rows[match_lengths >= window_size]
    )
    return first_positions


def _find_repeats_in_shard(shard: pa.RecordBatch, window_size: int) -> list:
    """Return the intervals of windows that also occur earlier, as (document, first window, window count) columns."""
    sort_keys = pa.RecordBatch.from_struct_array(shard["identity"]).append_column(
        "start", shard["start"]
    )
    shard = shard.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
    # Deduplicate passages so that each is indexed and searched only once.
    passages, inverse_idx = arrays.distinct(shard["words"])
    words = Words(passages)
    first_positions = _find_first_occurrences(words, window_size)

    # From here on, positions refer to all passages in corpus order, including duplicates.
    sizes = words.counts + 1
    first_idx = np.unique(inverse_idx, return_index=True)[1]
    passage_starts = arrays.lengths_to_offsets(sizes[inverse_idx])
    n_windows = sizes[inverse_idx] - window_size
    first_positions = arrays.concat_ranges(passage_starts[first_idx], sizes)[
        first_positions
    ]
    positions = arrays.concat_ranges(passage_starts[:-1], n_windows)
    is_repeat = np.zeros(passage_starts[-1], bool)
    is_repeat[positions] = (
        first_positions[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sizes)[inverse_idx], n_windows
            )
        ]
        < positions
    )

    starts, ends = arrays.find_true_runs(is_repeat)
    passage_idx = np.searchsorted(passage_starts, starts, "right") - 1
    first_window = (
        shard["start"].to_numpy()[passage_idx] + starts - passage_starts[passage_idx]
    )
    return [shard["identity"].take(passage_idx), first_window, ends - starts]


def _deduplicate_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """Return the first occurrence of each distinct window in the passages."""

    def keep_first(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("words")
            .agg(F.min(F.struct("identity", "start")).alias("at"))
            .select("at.*", "words")
        )

    unique_passages = keep_first(passages).withColumn("words", F.split("words", " "))
    offsets = unique_passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - window_size))
    )
    words = F.array_join(F.slice("words", F.col("offset") + 1, window_size), " ")
    windows = offsets.withColumns(
        {"start": F.col("start") + F.col("offset"), "words": words}
    )
    return keep_first(windows).select("identity", "start", F.lit(1).alias("windows"))


def _build_weighted_intervals(
    passages: DataFrame, window_size: int, shard_words: int
) -> DataFrame:
    """Return weighted window intervals per document. A window repeats an earlier one if its weights sum to 1."""
    hot_passages = passages.filter("crowded")
    indexed_passages = passages.filter("NOT crowded")
    n_indexed_words = (
        indexed_passages.agg(F.sum(F.col("windows") + window_size)).first()[0] or 1
    )
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(n_indexed_words / shard_words),
        min(n_partitions, n_indexed_words // _MIN_SHARD_WORDS),
    )

    sharded = indexed_passages.select(
        "identity",
        "start",
        "words",
        F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"),
    )
    ddl = f"identity {passages.dtypes[0][1]}, start int, windows int"
    shard_repeats = frames.map_groups(
        sharded,
        ["shard"],
        lambda shard: _find_repeats_in_shard(shard, window_size),
        ddl,
    )

    repeats = shard_repeats.union(
        hot_passages.select(*shard_repeats.columns)
    ).withColumn("weight", F.lit(1))
    first_occurrences = _deduplicate_windows(hot_passages, window_size).withColumn(
        "weight", F.lit(-1)
    )
    interval = F.struct("start", "windows", "weight")
    return (
        repeats.union(first_occurrences)
        .groupBy("identity")
        .agg(F.collect_list(interval).alias("marks"))
    )


def _remove_marked_spans(batch: pa.RecordBatch, window_size: int) -> list:
    """Remove the marked spans and return the remaining text, word count, removed word count and removed spans."""
    words = Words(batch["text"])

    def build_coverage_mask(
        starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        deltas = np.bincount(starts, weights, len(words) + 1) - np.bincount(
            ends, weights, len(words) + 1
        )
        return np.cumsum(deltas)[:-1] > 0

    doc_idx, start, n_windows, weight = _flatten_struct_lists(batch["marks"])
    start = start + words.text_edges[doc_idx]
    starts, ends = arrays.find_true_runs(
        build_coverage_mask(start, start + n_windows, weight)
    )
    is_removed = build_coverage_mask(starts, ends + window_size - 1)

    # Insert a False sentinel after each text so that spans cannot cross document boundaries.
    starts, ends = arrays.find_true_runs(
        np.insert(is_removed, words.text_edges[1:], False)
    )
    span_offsets = np.searchsorted(starts, arrays.lengths_to_offsets(words.counts + 1))
    doc_idx = arrays.owners(np.diff(span_offsets))
    starts, ends, first_word = (
        starts - doc_idx,
        ends - doc_idx,
        words.text_edges[doc_idx],
    )

    at_doc_start = starts == first_word
    has_next_word = ends < words.text_edges[doc_idx + 1]
    byte_starts = np.where(at_doc_start, words.starts[starts], words.ends[starts - 1])
    byte_ends = np.where(
        at_doc_start & has_next_word,
        words.starts[ends * has_next_word],
        words.ends[ends - 1],
    )
    keep_mask = np.ones(len(words.source), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        words.source_edges[1:] - 1
    ] = False
    sizes = (
        np.diff(words.source_edges)
        - 1
        - np.diff(arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets])
    )
    return [
        arrays.binary_array(words.source[keep_mask], arrays.lengths_to_offsets(sizes)),
        words.counts,
        np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets]),
        arrays.list_array(
            span_offsets, start=starts - first_word, end=ends - first_word
        ),
    ]


def remove_repeated_substrings(
    docs: DataFrame,
    window_size: int,
    key: str = "doc_id",
    text: str = "text",
    shard_words: int = 200_000,
    crowd: int = 256,
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs earlier.

    Earlier means in a document with a smaller key, or at a lower offset in the same one, always in the original
    input. Words are split on ASCII whitespace and compared verbatim. Adds ``kept_text``, ``n_words``, ``n_removed``
    and ``removed_spans`` (0-based word offsets, ``end`` exclusive). Whitespace on one side of each span is removed
    with it; all other whitespace is preserved.

    Null and empty texts have no words and an empty ``kept_text``. Rows with the same key and text count as one
    document and get the same result. Other rows that share a key are ordered by a hash of their texts, and null keys
    sort last. Long texts are not truncated. Empty input returns no rows. Existing columns with the output names
    are overwritten, and all others are preserved.

    ``shard_words`` sets the index size and therefore the memory per task. An anchor with more than ``crowd``
    occurrences is treated as a hot key. Neither setting affects the result.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    docs, identity = frames.spread(docs), frames.document_identity(docs, key, text)
    texts = docs.select(
        identity.alias("identity"), frames.normalize_text_column(text).alias("text")
    )
    with frames.short_lived_shuffles(docs.sparkSession):
        # Longer anchors repeat less often by chance, but produce more and shorter passages.
        shared_passages = _find_shared_passages(
            texts, window_size, math.ceil(window_size / 3), crowd
        )
        with materialized(
            _extract_passages(texts, shared_passages, window_size)
        ) as passages:
            intervals = materialize(
                _build_weighted_intervals(passages, window_size, shard_words)
            )

    identity_col = frames.unused_column_name(docs, "identity")
    marks_col = frames.unused_column_name(docs, "marks")
    marked = docs.withColumn(identity_col, identity).join(
        intervals.toDF(identity_col, marks_col), identity_col, "left"
    )
    ddl = "kept_text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    inputs = {"text": frames.normalize_text_column(text), "marks": F.col(marks_col)}
    cleaned = frames.with_computed_columns(
        marked, lambda batch: _remove_marked_spans(batch, window_size), ddl, **inputs
    )
    return cleaned.drop(identity_col, marks_col)


def deduplicate_substrings(
    docs: DataFrame,
    window_size: int,
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Apply :func:`remove_repeated_substrings` to the text column, returning the same columns as the input.

    Rows with every word removed are dropped. Rows with nothing removed, including those with null text, are
    unchanged. In the remaining rows, the ``length`` column, if present, is set to the new character count.
    """
    other_cols = F.struct(*(column(name) for name in docs.columns if name != text))
    cleaned = remove_repeated_substrings(
        docs.select(key, text, other_cols).toDF("doc_id", "text", "others"), window_size
    )
    is_modified = F.col("n_removed") > 0
    output_cols = {
        name: F.col("text") if name == text else F.col("others")[name]
        for name in docs.columns
    }
    for name, value in ((text, F.col("kept_text")), (length, F.length("kept_text"))):
        if name in output_cols:
            output_cols[name] = F.when(
                is_modified, value.cast(docs.schema[name].dataType)
            ).otherwise(output_cols[name])
    retained = cleaned.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
    return retained.select(*(value.alias(name) for name, value in output_cols.items()))
