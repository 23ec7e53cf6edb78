"""GRU-based toxicity classifier: feature extraction, scoring and training.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings, so
out-of-vocabulary and misspelt words still carry a signal. A text's score is the maximum over its sliding windows.
Labels apply to whole texts, so training fits each text's highest-scoring window, reselected on every pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickmere.llm import arrays, gru
from tickmere.llm.words import ALPHANUMERIC, SPACE, Words, quick_hashes

# Character n-gram sizes in UTF-8 bytes, including the spaces around a word.
_NGRAM_SIZES = (3, 4, 5, 6, 8)
_WINDOW_BATCH_SIZE = 384
_TRAINING_CHUNK_BYTES = 1 << 18
_SLOT_BITS = 22
# With fewer toxic examples than this per common word, the network would overfit.
_TOXIC_TEXTS_PER_WORD = 32


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters."""

    window: int = 64
    stride: int = 48
    embedding: int = 6
    hidden: int = 12
    telling_features: int = 4096
    common_words: int = 512
    passes: int = 4
    steps_per_pass: int = 60
    batch: int = 64
    rate: float = 0.01
    seed: int = 0


class _TextFeatures:
    """Texts dictionary-encoded as word ids, with hashed word and n-gram features for each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
        distinct_words, self.kind_of = arrays.distinct(words.to_arrow())
        self.kinds = len(distinct_words)
        self.counts = words.counts
        self._data, self._edges = arrays.flatten_bytes(distinct_words)

    def features(self, channel: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (feature count per distinct word, feature hashes), once for words or once per n-gram size."""
        if channel == "word":
            yield np.ones(self.kinds, np.int64), quick_hashes(self._data, self._edges)
            return
        padded = np.insert(self._data, 0, SPACE)
        for size in _NGRAM_SIZES:
            counts = np.maximum(np.diff(self._edges) + 2 - size, 0)
            yield counts, arrays.mix64(
                arrays.load_uint64_le(
                    padded, arrays.concat_ranges(self._edges[:-1], counts), size
                )
            )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _training_chunk_slices(texts: pa.Array) -> list[slice]:
    return list(
        arrays.chunk_slices(pc.binary_length(texts).to_numpy(), _TRAINING_CHUNK_BYTES)
    )


def _vocabulary(
    chunks: list[tuple[_TextFeatures, np.ndarray]],
    channel: str,
    top_k: int,
    n_common: int,
) -> pd.Series:
    """Select the features to embed and return their log odds ratios, indexed by hash.

    Keeps up to ``top_k`` features most associated with the label by G-test, plus the ``n_common`` most frequent
    ones. Features selected only for their frequency provide context and start with a log odds ratio of 0.
    """
    doc_freq = np.zeros((2, 1 << _SLOT_BITS), np.int32)
    slot_hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
    for encoded, labels in chunks:
        pairs = pd.unique(
            arrays.owners(encoded.counts) * encoded.kinds + encoded.kind_of
        )
        text_ids, word_ids = np.divmod(pairs, encoded.kinds)
        for counts, hashes in encoded.features(channel):
            doc_hashes = hashes[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[word_ids], counts[word_ids]
                )
            ]
            slot_hashes[_slots(doc_hashes)] = doc_hashes
            keys = pd.unique(
                np.repeat(text_ids, counts[word_ids]) << _SLOT_BITS | _slots(doc_hashes)
            )
            np.add.at(
                doc_freq.ravel(),
                labels[keys >> _SLOT_BITS] << _SLOT_BITS | keys % len(slot_hashes),
                np.int32(1),
            )

    class_sizes = np.bincount(
        np.concatenate([[0, 1], *(labels for _, labels in chunks)])
    )[:, None]
    slots = np.flatnonzero(doc_freq[0] + doc_freq[1] > 2)
    observed = (
        np.stack([doc_freq[:, slots], class_sizes - doc_freq[:, slots]])
        + class_sizes / class_sizes.sum()
    )
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    top = np.argsort(-g_statistic, kind="stable")[:top_k]
    # About one feature is expected to exceed this G statistic threshold by chance.
    top = top[g_statistic[top] > 1.6 * np.log(max(len(slots), 1))]
    odds = observed[0][:, top] / observed[1][:, top]
    selected = np.union1d(
        top, np.argsort(-observed[0].sum(axis=0), kind="stable")[:n_common]
    )
    return pd.Series(np.log(odds[1] / odds[0]), slot_hashes[slots[top]]).reindex(
        slot_hashes[slots[selected]], fill_value=0.0
    )


class ToxicityModel:
    """A trained classifier. Its size is bounded by its settings: under 1 MB by default."""

    def __init__(self, log_odds: dict[str, pd.Series], settings: Settings) -> None:
        """Create an untrained network, initialising the embeddings from each feature's log odds ratio."""
        rng = np.random.default_rng(settings.seed)
        weights = gru.init_weights(2 * settings.embedding, settings.hidden, rng)
        for channel, scale in (("word", 0.3), ("characters", 0.05)):
            weights[channel] = rng.normal(
                0, 0.02, (len(log_odds[channel]), settings.embedding)
            )
            weights[channel][:, 0] = scale * log_odds[channel].to_numpy()
        self.settings = settings
        self._known = {channel: ratios.index for channel, ratios in log_odds.items()}
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def to_json(self) -> str:
        """Serialise the model to JSON, which unlike a pickle is safe to load from a shared folder."""
        features, weights = (
            {name: values.tolist() for name, values in mapping.items()}
            for mapping in (self._known, self.weights)
        )
        return json.dumps(
            {
                "settings": asdict(self.settings),
                "features": features,
                "weights": weights,
            }
        )

    @classmethod
    def from_json(cls, json_str: str) -> ToxicityModel:
        """Load a model serialised by :meth:`to_json`."""
        payload = json.loads(json_str)
        vocab = {
            channel: pd.Series(0.0, np.array(hashes, np.uint64))
            for channel, hashes in payload["features"].items()
        }
        model = cls(vocab, Settings(**payload["settings"]))
        for name, values in model.weights.items():
            values[...] = np.reshape(payload["weights"][name], values.shape)
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and the word offset of its highest-scoring window.

        Both are 0 for a text with no words.
        """
        encoded = _TextFeatures(texts)
        scores = np.zeros(len(texts))
        offsets = np.zeros(len(texts), np.int64)
        text_ids, starts, logits = self._worst_windows(
            encoded, self._embedded(self._lookups(encoded), encoded.kinds)
        )
        scores[text_ids], offsets[text_ids] = (
            gru.sigmoid(logits.astype(np.float64)),
            starts,
        )
        return scores, offsets

    def _lookups(self, encoded: _TextFeatures) -> dict[str, np.ndarray]:
        """Return the (word id, embedding row) pairs for each channel."""
        lookups = {}
        for channel, vocab in self._known.items():
            pairs = []
            for counts, hashes in encoded.features(channel):
                rows = vocab.get_indexer(hashes)
                pairs.append(
                    np.stack([arrays.owners(counts)[rows >= 0], rows[rows >= 0]])
                )
            lookups[channel] = np.concatenate(pairs, axis=1)
        return lookups

    def _embedded(self, lookups: dict[str, np.ndarray], n_words: int) -> np.ndarray:
        """Return the input embedding of each distinct word, plus a final row for padding."""
        columns = [
            np.bincount(word_ids, column[rows], n_words + 1)
            for channel, (word_ids, rows) in lookups.items()
            for column in self.weights[channel].T
        ]
        return np.stack(columns, axis=1, dtype=np.float32)

    def _words_at(
        self, encoded: _TextFeatures, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return word ids with shape (time step, window), padded with -1 past the end of a text."""
        positions = starts + np.arange(self.settings.window)[:, None]
        word_ids = encoded.kind_of.take(
            arrays.lengths_to_offsets(encoded.counts)[text_ids] + positions, mode="clip"
        )
        return np.where(positions < encoded.counts[text_ids], word_ids, -1)

    def _worst_windows(
        self, encoded: _TextFeatures, embeddings: np.ndarray, trained: bool = True
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start offset and logit of each text's highest-scoring window.

        Ties go to the earliest window. If ``trained`` is false, windows are ranked by the sum of the scaled log
        odds ratios in their initial embeddings instead.
        """
        last_starts = np.maximum(encoded.counts - self.settings.window, 0)
        window_counts = np.where(
            encoded.counts > 0, -(-last_starts // self.settings.stride) + 1, 0
        )
        text_ids = arrays.owners(window_counts)
        starts = np.minimum(
            arrays.concat_ranges(0, window_counts) * self.settings.stride,
            last_starts[text_ids],
        )
        logits = np.empty(len(text_ids), np.float32)
        for offset in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            windows = self._words_at(encoded, text_ids[batch], starts[batch])
            inputs = embeddings.take(windows, axis=0).mT
            if trained:
                logits[batch] = gru.compute_logits(self.weights, inputs, windows >= 0)
            else:
                logits[batch] = inputs[:, :: self.settings.embedding].sum(axis=(0, 1))
        top = np.lexsort((-logits, text_ids))[
            arrays.lengths_to_offsets(window_counts)[:-1][window_counts > 0]
        ]
        return text_ids[top], starts[top], logits[top]

    def _slopes(
        self,
        lookups: dict[str, np.ndarray],
        windows: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ):
        """Compute the gradients of the weighted cross-entropy loss for a batch of windows."""
        unique_ids, inverse = np.unique(windows, return_inverse=True)
        batch_lookups = {}
        for channel, (word_ids, rows) in lookups.items():
            in_batch = np.isin(word_ids, unique_ids, kind="table")
            batch_lookups[channel] = np.stack(
                [np.searchsorted(unique_ids, word_ids[in_batch]), rows[in_batch]]
            )
        inputs = self._embedded(batch_lookups, len(unique_ids))[inverse].mT
        gradients, d_inputs = gru.compute_gradients(
            self.weights,
            inputs,
            windows >= 0,
            lambda logits: (gru.sigmoid(logits) - labels) * sample_weights,
        )
        d_embeddings = [
            np.bincount(inverse.ravel(), column.ravel())
            for column in np.moveaxis(d_inputs, 1, 0)
        ]
        for (channel, (word_ids, rows)), columns in zip(
            batch_lookups.items(), np.split(np.array(d_embeddings), 2)
        ):
            size = len(self.weights[channel])
            gradients[channel] = np.stack(
                [np.bincount(rows, column[word_ids], size) for column in columns],
                axis=1,
            )
        return gradients

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        toxic_prior: float,
        settings: Settings = Settings(),
    ) -> ToxicityModel:
        """Train on texts labelled 0 or 1. ``toxic_prior`` is the fraction of toxic texts in the corpus."""
        chunks = [
            (_TextFeatures(texts[chunk]), labels[chunk])
            for chunk in _training_chunk_slices(texts)
        ]
        n_common = {
            "word": min(
                settings.common_words, int(labels.sum()) // _TOXIC_TEXTS_PER_WORD
            ),
            "characters": 0,
        }
        log_odds = {
            name: _vocabulary(chunks, name, settings.telling_features, n_common[name])
            for name in n_common
        }
        model = cls(log_odds, settings)
        encoded = _TextFeatures(texts)
        if not encoded.kinds:
            return model
        lookups = model._lookups(encoded)
        optimiser = gru.Adam(model.weights)
        rng = np.random.default_rng(settings.seed)
        lr_schedule = np.linspace(
            settings.rate, settings.rate / 10, settings.passes * settings.steps_per_pass
        )
        for pass_index, learning_rates in enumerate(
            np.split(lr_schedule, settings.passes)
        ):
            text_ids, starts, _ = model._worst_windows(
                encoded, model._embedded(lookups, encoded.kinds), trained=pass_index > 0
            )
            targets = labels[text_ids]
            # Sample both classes equally often, then reweight the loss to match the corpus class priors.
            inverse_freq = 1 / np.bincount(targets)[targets]
            sample_weights = (
                np.where(targets, toxic_prior, 1 - toxic_prior) * 2 / settings.batch
            )
            for learning_rate in learning_rates:
                batch = rng.choice(
                    len(text_ids), settings.batch, p=inverse_freq / inverse_freq.sum()
                )
                windows = model._words_at(encoded, text_ids[batch], starts[batch])
                optimiser.step(
                    model._slopes(
                        lookups, windows, targets[batch], sample_weights[batch]
                    ),
                    learning_rate,
                )
        return model
