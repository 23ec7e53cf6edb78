"""BPE encoding and decoding as streaming transducers with bounded state.

Token ids are stored as one binary value per text, four little-endian bytes per id, the format trainers read.
A null or empty text has no ids, and null or empty ids decode to an empty string. Each row is processed whole and
independently, so null and duplicate keys need no special handling, and empty input produces no rows. Output
columns overwrite input columns of the same name.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.llm import arrays, frames, pretokens
from tickmere.llm.bpe import ID_TYPE, Vocabulary

_DECODED_IDS_AT_ONCE = 1 << 18


class StreamEncoder:
    """Incremental encoder for UTF-8 blocks split at any byte. Emits each token once no later byte can change it.

    The only state between blocks is :attr:`pending`: the merge lookahead, the few bytes of pre-tokenizer
    lookahead, and at most one more token. This bound holds even within an arbitrarily long word.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pending = b""
        self._vocabulary = vocabulary
        self._split_lookahead = pretokens.CONTEXT_BYTES + max(
            map(len, vocabulary.specials), default=0
        )
        self._merge_lookahead = max(vocabulary.lookahead, pretokens.CONTEXT_BYTES)

    def feed(
        self, block: bytes, text_ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the newly stable ids and, for each byte offset in ``text_ends``, how many of them precede it."""
        text = self.pending + block
        ends = np.asarray(text_ends, np.int64) + len(self.pending)
        offsets = pretokens.split(text, ends, self._vocabulary.specials)
        stable_end = max(len(text) - self._split_lookahead, ends.max(initial=0))
        offsets = offsets[: np.searchsorted(offsets, stable_end, "right")]

        unique_pretokens, inverse = arrays.distinct(
            arrays.binary_array(np.frombuffer(text, np.uint8), offsets)
        )
        ids, id_offsets = self._vocabulary.merge(unique_pretokens)
        complete_ids = pa.LargeListArray.from_arrays(id_offsets, ids).take(inverse)
        prefix_ids, consumed = self._stable_start(text[offsets[-1] : stable_end])
        self.pending = text[offsets[-1] + consumed :]
        id_ends = complete_ids.offsets.to_numpy()[np.searchsorted(offsets, ends)]
        return np.concatenate([complete_ids.values.to_numpy(), prefix_ids]), id_ends

    def finish(self) -> np.ndarray:
        """Flush the current text and return its remaining ids."""
        return self.feed(b"", [0])[0]

    def _stable_start(self, partial_pretoken: bytes) -> tuple[np.ndarray, int]:
        """Return the ids and byte length of a partial pre-token's stable prefix, which precedes the lookahead."""
        if len(partial_pretoken) <= self._merge_lookahead:
            return np.empty(0, ID_TYPE), 0
        ids, _ = self._vocabulary.merge(pa.array([partial_pretoken]))
        _, offsets = self._vocabulary.spell(ids)
        n_stable = (
            np.searchsorted(
                offsets, len(partial_pretoken) - self._merge_lookahead, "right"
            )
            - 1
        )
        return ids[:n_stable], int(offsets[n_stable])


class StreamDecoder:
    """Incremental decoder from token ids to text. Buffers at most three bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD and unknown ids are skipped, as in the tokenizers library.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pending = b""
        self._vocabulary = vocabulary

    def feed(self, ids: np.ndarray, text_ends: Sequence[int] = ()) -> list[str]:
        """Return a decoded fragment for each text ending within ``ids``, then one for the text still in progress."""
        data, offsets = self._vocabulary.spell(ids)
        *completed, remainder = np.split(data, offsets[np.asarray(text_ends, np.int64)])
        return [
            *(self._advance(part, closing=True) for part in completed),
            self._advance(remainder, closing=False),
        ]

    def finish(self) -> str:
        """Flush the current text, replacing an incomplete character with U+FFFD."""
        return self.feed(np.empty(0, ID_TYPE), [0])[0]

    def _advance(self, data: np.ndarray, closing: bool) -> str:
        buffer = self.pending + data.tobytes()
        decoded, consumed = codecs.utf_8_decode(buffer, "replace", closing)
        self.pending = buffer[consumed:]
        return decoded


def _blocks(offsets: np.ndarray, size: int) -> list[tuple[slice, np.ndarray]]:
    """Split concatenated sequences into fixed-size blocks, as (slice, block-relative sequence end offsets)."""
    starts = range(0, max(int(offsets[-1]), 1), size)
    ends = np.split(offsets[1:], np.searchsorted(offsets[1:], starts[1:], "right"))
    return [
        (slice(start, start + size), block_ends - start)
        for start, block_ends in zip(starts, ends)
    ]


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts and return their concatenated token ids and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    encoder = StreamEncoder(vocabulary)
    ids = []
    id_offsets = [[0]]
    n_emitted = 0
    for block, ends in _blocks(offsets, frames.PORTION_BYTES):
        stable_ids, id_ends = encoder.feed(data[block].tobytes(), ends)
        ids.append(stable_ids)
        id_offsets.append(n_emitted + id_ends)
        n_emitted += len(stable_ids)
    return np.concatenate(ids), np.concatenate(id_offsets)


def decode_texts(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[str]:
    """Decode the token ids and offsets from :func:`encode_texts` back into texts."""
    decoder, texts = StreamDecoder(vocabulary), [[]]
    for block, ends in _blocks(offsets, _DECODED_IDS_AT_ONCE):
        continuation, *new_texts = decoder.feed(ids[block], ends)
        texts[-1].append(continuation)
        texts += [[part] for part in new_texts]
    return ["".join(parts) for parts in texts[:-1]]


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> list:
    return [
        arrays.binary_array(ids.view(np.uint8), offsets * ID_TYPE.itemsize),
        np.diff(offsets),
    ]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``n_tokens`` without a shuffle. Special token strings in a text map to their token ids."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        return _pack_token_ids(*encode_texts(batch["text"], vocabulary))

    return frames.with_computed_columns(
        frames.spread(docs),
        encode_batch,
        "ids binary, n_tokens long",
        text=frames.normalize_text_column(text),
    )


def decode(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` without a shuffle. Trailing bytes after the last complete id are ignored."""

    def decode_batch(batch: pa.RecordBatch) -> list:
        data, offsets = arrays.flatten_bytes(batch["ids"])
        return [
            decode_texts(data.view(ID_TYPE), offsets // ID_TYPE.itemsize, vocabulary)
        ]

    non_null_ids = F.coalesce(F.col(ids), F.lit(b""))
    aligned_ids = F.substring(
        non_null_ids,
        1,
        F.length(non_null_ids) - F.length(non_null_ids) % ID_TYPE.itemsize,
    )
    return frames.with_computed_columns(
        rows, decode_batch, "decoded string", ids=aligned_ids
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` in one Python worker, to verify that a corpus tokenizes losslessly."""

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encode_texts(batch["text"], vocabulary)
        return [*_pack_token_ids(ids, offsets), decode_texts(ids, offsets, vocabulary)]

    added_schema = "ids binary, n_tokens long, decoded string"
    return frames.with_computed_columns(
        frames.spread(docs),
        round_trip_batch,
        added_schema,
        text=frames.normalize_text_column(text),
    )
