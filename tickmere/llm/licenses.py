"""License scanning as an exact set-similarity join between text blocks and notice templates.

A block is a run of words in a document that starts with a template word and is at most 1.5 times the template's
length. It matches if it contains at least the threshold fraction of the template's distinct words. Tokens are
ordered by ascending corpus frequency, and three filters (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection") prune only blocks that cannot match:

- prefix: a match missing at most ``k`` words contains one of the ``k + 1`` rarest, so candidates are generated
  only around those words;
- length: a block must have at least as many tokens as the required overlap;
- position: the prefix overlap plus the maximum possible suffix overlap must reach the required overlap.

The templates are sent to every task, so only per-word counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickmere.llm import arrays, frames
from tickmere.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from tickmere.llm.words import ALPHANUMERIC, Words

_MATCH_SCHEMA = "struct<label: string, start: long, end: long, containment: double, verbatim: boolean>"
_BLOCK_SLACK = 1.5
_VERIFY_BATCH_SIZE = 1 << 20


def _tokens(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words.to_arrow(), vocabulary).fill_null(-1).to_numpy()


def _sort_words_by_frequency(
    docs: DataFrame, text: str, vocabulary: pa.Array
) -> pa.Array:
    """Sort the template vocabulary by ascending corpus frequency."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                _tokens(Words(batch["text"], ALPHANUMERIC), vocabulary) + 1,
                minlength=len(counts),
            )
        yield [np.arange(len(vocabulary)), counts[1:]]

    partial_counts = frames.map_text_batches(
        docs.select(frames.normalize_text_column(text).alias("text")),
        count_tokens,
        "token int, uses long",
    )
    frequencies = dict(partial_counts.groupBy("token").sum("uses").collect())
    return vocabulary.take(
        sorted(range(len(vocabulary)), key=lambda token: frequencies.get(token, 0))
    )


class _ProbeBlocks:
    """The probe side of the join: an inverted index of template words in a batch of texts."""

    def __init__(self, words: Words, vocabulary: pa.Array) -> None:
        tokens = _tokens(words, vocabulary)
        self.places = np.flatnonzero(tokens >= 0)
        self.owners = np.searchsorted(words.text_edges, self.places, "right") - 1
        self._tokens, self._text_ends = (
            tokens[self.places],
            words.text_edges[self.owners + 1],
        )
        self._postings = np.argsort(
            self._tokens.astype(np.min_scalar_type(len(vocabulary))), kind="stable"
        )
        self._posting_edges = arrays.lengths_to_offsets(
            np.bincount(self._tokens, minlength=len(vocabulary))
        )

    def matches(
        self, template: Template, template_tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matching blocks as (start index into ``places``, end position, containment)."""
        distinct_tokens = np.unique(template_tokens)
        min_overlap = math.ceil(round(template.threshold * len(distinct_tokens), 9))
        prefix = distinct_tokens[: len(distinct_tokens) - min_overlap + 1]
        width = (
            len(template_tokens)
            if template.verbatim
            else int(_BLOCK_SLACK * len(template_tokens))
        )

        starts = self._around(prefix, width)
        starts = starts[np.isin(self._tokens[starts], distinct_tokens)]
        ends = np.minimum(self.places[starts] + width, self._text_ends[starts])
        sizes = np.searchsorted(self.places, ends) - starts
        starts, ends, sizes = (
            values[sizes >= min_overlap] for values in (starts, ends, sizes)
        )

        for chunk in arrays.chunk_slices(sizes, _VERIFY_BATCH_SIZE):
            block_idx = arrays.owners(sizes[chunk])
            tokens = self._tokens[arrays.concat_ranges(starts[chunk], sizes[chunk])]
            prefix_overlap = np.minimum(
                np.bincount(block_idx, np.isin(tokens, prefix)), len(prefix)
            )
            is_candidate = (
                prefix_overlap
                + np.minimum(
                    np.bincount(block_idx, tokens > prefix[-1]), min_overlap - 1
                )
                >= min_overlap
            )

            is_shared = is_candidate[block_idx] & np.isin(tokens, distinct_tokens)
            overlap = np.bincount(
                np.unique(block_idx[is_shared] << 32 | tokens[is_shared]) >> 32,
                minlength=len(is_candidate),
            )
            is_match = overlap >= min_overlap
            if template.verbatim:
                is_match &= (
                    np.bincount(
                        block_idx,
                        tokens
                        == template_tokens[arrays.concat_ranges(0, sizes[chunk])],
                    )
                    == width
                )
            yield starts[chunk][is_match], ends[chunk][is_match], overlap[
                is_match
            ] / len(distinct_tokens)

    def _around(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """Return the start indices of all blocks that contain a prefix token."""
        posting_idx = arrays.concat_ranges(
            self._posting_edges[prefix], np.diff(self._posting_edges)[prefix]
        )
        hits = np.sort(self._postings[posting_idx])
        min_starts = np.searchsorted(self.places, self.places[hits] - width, "right")
        min_starts[1:] = np.maximum(min_starts[1:], hits[:-1] + 1)
        return arrays.concat_ranges(min_starts, hits + 1 - min_starts)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    text: str = "text",
) -> DataFrame:
    """Scan each document for license notices, adding ``n_words`` and ``matches`` columns.

    ``matches`` lists every matching block, sorted by start position and then by template order. Each match has the
    template's ``label`` and ``verbatim`` flag, the block's ``start`` and exclusive ``end`` as zero-based word
    offsets, and its ``containment``. Words are runs of digits, ASCII letters in either case and non-ASCII characters.

    Null or empty text has no words and no matches. Each row is scanned in full and independently, so null and
    duplicate keys need no special handling. An empty input returns no rows. Existing ``n_words`` and ``matches``
    columns are overwritten.
    """
    template_words = Words(
        pa.array([template.text for template in templates], pa.string()), ALPHANUMERIC
    )
    if not (
        templates
        and template_words.counts.all()
        and all(0 < template.threshold <= 1 for template in templates)
    ):
        raise ValueError(
            "give at least one template, each with a word and a threshold above 0 and up to 1"
        )
    docs = frames.spread(docs)
    vocabulary = _sort_words_by_frequency(
        docs, text, template_words.to_arrow().unique()
    )
    tokenized_templates = np.split(
        _tokens(template_words, vocabulary), template_words.text_edges[1:-1]
    )
    labels, verbatim = (
        pa.array([getattr(template, name) for template in templates])
        for name in ("label", "verbatim")
    )

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"], ALPHANUMERIC)
        blocks, chunks = _ProbeBlocks(words, vocabulary), [[np.empty(0, np.int64)] * 4]
        for template_idx, (template, template_tokens) in enumerate(
            zip(templates, tokenized_templates)
        ):
            chunks += [
                [*chunk, np.full(len(chunk[0]), template_idx)]
                for chunk in blocks.matches(template, template_tokens)
            ]
        columns = [np.concatenate(values) for values in zip(*chunks)]
        starts, ends, containment, template_idx = (
            values[np.argsort(columns[0], kind="stable")] for values in columns
        )
        text_start = words.text_edges[blocks.owners[starts]]
        matches = arrays.list_array(
            np.searchsorted(blocks.places[starts], words.text_edges),
            label=labels.take(template_idx),
            start=blocks.places[starts] - text_start,
            end=ends - text_start,
            containment=containment,
            verbatim=verbatim.take(template_idx),
        )
        return [words.counts, matches]

    return frames.with_computed_columns(
        docs,
        scan_batch,
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
        text=frames.normalize_text_column(text),
    )
