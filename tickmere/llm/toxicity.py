"""Corpus toxicity scoring with a recurrent network trained on a bounded labelled sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmere.llm import frames
from tickmere.llm.toxicity_model import Settings, ToxicityModel
from tickmere.storage import create_text, materialized, read_text

_MODEL_FILE = "toxicity_model.json"
# A text counts as large if it exceeds this fraction of the sample's per-label byte budget.
_LARGE_TEXT_FRACTION = 1 / 64


def _sample_training_examples(
    texts: DataFrame, doc_labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> pa.Table:
    """Sample (``key``, ``label``, ``text``) examples. Selection uses sizes, so no single task collects the texts."""
    sort_keys = [F.xxhash64("key"), "key"]
    non_toxic, toxic = (
        doc_labels.filter(F.col("label") == value)
        .orderBy(*sort_keys)
        .limit(rows_per_label)
        for value in (0, 1)
    )
    eligible_texts = texts.filter(F.octet_length("text") <= bytes_per_label)
    budget_window = Window.partitionBy("label").orderBy(
        F.col("bytes") > bytes_per_label * _LARGE_TEXT_FRACTION, *sort_keys
    )
    with materialized(non_toxic.union(toxic)) as sampled_labels:
        candidates = (
            eligible_texts.join(F.broadcast(sampled_labels), "key")
            .groupBy("key", "label")
            .agg(F.min("text").alias("text"))
        )
        with materialized(
            candidates.withColumn("bytes", F.octet_length("text"))
        ) as examples:
            running_totals = examples.select(
                "key", F.sum("bytes").over(budget_window).alias("so_far")
            )
            selected_keys = F.broadcast(
                running_totals.filter(F.col("so_far") <= bytes_per_label)
            )
            return (
                examples.join(selected_keys, "key", "left_semi")
                .drop("bytes")
                .toArrow()
                .sort_by("key")
            )


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_label: int = 3000,
    bytes_per_label: int = 10 << 20,
    settings: Settings = Settings(),
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels``, using text as the only feature.

    For each label, up to ``rows_per_label`` untruncated texts totalling at most ``bytes_per_label`` are sampled in
    key-hash order. Texts larger than 1/64 of that budget are considered last, so that a few very long ones cannot
    exhaust it. Training is deterministic.

    Labels that are null or have no matching document are ignored. A key with both labels is treated as toxic, and
    a key with several texts uses the one that sorts first. If the training data has no words, every text scores
    about 0.1.
    """
    valid_labels = labels.filter(
        F.col(key).isNotNull() & F.col(label).cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label).cast("long")).alias("label")
    )
    texts = docs.select(
        F.col(key).alias("key"), frames.normalize_text_column(text).alias("text")
    )
    sample = _sample_training_examples(
        texts, doc_labels, rows_per_label, bytes_per_label
    )
    toxic_rate = valid_labels.agg(F.avg(F.col(label).cast("int"))).first()[0] or 0.0
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), np.array(sample["label"]), toxic_rate, settings
    )


def save_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a model so that later batches are scored consistently. An existing model is never overwritten."""
    if not create_text(spark, folder, _MODEL_FILE, model.to_json()):
        raise FileExistsError(f"{folder} already holds a model")


def load_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by :func:`save_model`. It produces exactly the same scores as the original."""
    return ToxicityModel.from_json(read_text(spark, f"{folder}/{_MODEL_FILE}"))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_window`` (the starting word offset of the highest-scoring window).

    All overlapping windows are scored regardless of text length, without a shuffle, and ties go to the first. Null
    texts and texts without words score 0. Rows are scored independently, so null and duplicate keys need no special
    handling. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    ddl = "score double, worst_window long"
    return frames.with_computed_columns(
        frames.spread(docs),
        lambda batch: model.score(batch["text"]),
        ddl,
        text=frames.normalize_text_column(text),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all input columns regardless of their names."""
    nested = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        with_toxicity(nested, model).filter(F.col("score") < threshold).select("row.*")
    )
