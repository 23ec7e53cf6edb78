"""Tests for GRU gradients and the toxicity classifier's accuracy on unseen text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus
from tickmere.llm import gru, queries, toxicity
from tickmere.llm.toxicity_model import Settings, ToxicityModel
from tickmere.session import create_local_df

# Synthetic insults; any word with the same stem counts as toxic.
INSULTS = ["grubnok", "grubnoks", "Grubnoking", "grubnoker"]
FAST_SETTINGS = Settings(window=16, stride=12, passes=3, steps_per_pass=40)


def make_toxic_text(seed: int, words_before: int, words_after: int, insult: str) -> str:
    return f"{corpus.random_text(seed, words_before)} {insult}, {corpus.random_text(-seed, words_after)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic = [
        (
            100 + seed,
            make_toxic_text(seed, seed % 30, 30 - seed % 30, INSULTS[seed % 4]),
        )
        for seed in range(60)
    ]
    clean = [
        (200 + seed, corpus.random_text(500 + seed, 1 + seed % 60))
        for seed in range(200)
    ]
    labels = [(doc_id, 1) for doc_id, _ in toxic] + [
        (doc_id, 0) for doc_id, _ in clean + corpus.EDGE_CASE_ROWS
    ]
    labels_df = create_local_df(
        spark,
        [*labels, (100, 0), (100, 1), (200, None), (9999, 1)],
        "doc_id long, toxic int",
    )
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, toxic + clean + corpus.EDGE_CASE_ROWS)
    )
    return toxicity.train(
        docs_df, corpus.with_conflicting_columns(labels_df), settings=FAST_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.init_weights(3, 4, rng)
    inputs = rng.normal(size=(5, 3, 6))
    weights["heads"] *= 10
    mask = np.arange(5)[:, None] < [1, 2, 3, 4, 5, 5]
    weight_grads, input_grads = gru.compute_gradients(weights, inputs, mask, np.cos)
    for values, grads in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for factor in (1, -2, 1):
            values += factor * perturbation
            losses.append(np.sin(gru.compute_logits(weights, inputs, mask)).sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (grads * perturbation).sum(), rel=1e-5
        )


def test_detects_unseen_insult_at_any_position_in_long_text(model):
    positions = [0, 11, 12, 15, 16, 2500, 5000]
    texts = [make_toxic_text(7, pos, 5000 - pos, "GRUBNOKISH") for pos in positions] + [
        corpus.random_text(7, 5000)
    ]
    scores, window_starts = model.score(pa.array(texts))
    assert (scores[:-1] >= 0.3).all() and scores[-1] < 0.3
    assert all(
        start <= pos < start + FAST_SETTINGS.window
        for start, pos in zip(window_starts, positions)
    )


def test_long_examples_do_not_exhaust_training_byte_budget(spark):
    doc_ids = [row.id for row in spark.range(242).orderBy(F.xxhash64("id")).collect()]
    long_docs = [
        (doc_ids[0], corpus.random_text(1, 12_000)[:60_000], 0),
        (doc_ids[1], make_toxic_text(2, 9, 12_000, "grubnok")[:60_000], 1),
    ]
    clean = [
        (doc_id, corpus.random_text(doc_id + 10, 30), 0) for doc_id in doc_ids[2:182]
    ]
    toxic = [
        (
            doc_id,
            make_toxic_text(doc_id + 10, doc_id % 30, 30 - doc_id % 30, "grubnok"),
            1,
        )
        for doc_id in doc_ids[182:]
    ]
    train_df = create_local_df(
        spark, long_docs + clean + toxic, "doc_id long, text string, toxic int"
    )
    byte_budget = max(len(text.encode()) for _, text, _ in long_docs)
    trained = toxicity.train(
        train_df, train_df, bytes_per_label=byte_budget, settings=FAST_SETTINGS
    )
    unseen_texts = pa.array(
        [make_toxic_text(900, 20, 20, "grubnok"), corpus.random_text(901, 40)]
    )
    assert (trained.score(unseen_texts)[0] >= 0.3).tolist() == [True, False]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    texts = pa.array(
        [make_toxic_text(3, 40, 9, INSULTS[0]), corpus.random_text(4, 70), ""]
    )
    untrained = ToxicityModel.fit(pa.array([], pa.string()), np.empty(0, np.int64), 0.0)
    for name, original in (("trained", model), ("untrained", untrained)):
        toxicity.save_model(spark, original, str(tmp_path / name))
        assert np.array_equal(
            toxicity.load_model(spark, str(tmp_path / name)).score(texts),
            original.score(texts),
        )
    with pytest.raises(FileExistsError):
        toxicity.save_model(spark, untrained, str(tmp_path / "trained"))


def test_model_is_sensitive_to_word_order():
    def make_texts(phrase: str, seeds: range) -> list[str]:
        return [
            make_toxic_text(seed, seed % 12, 12 - seed % 12, phrase) for seed in seeds
        ]

    examples = make_texts("grubnok indeed not", range(200)) + make_texts(
        "indeed not grubnok", range(200)
    )
    examples += make_texts("indeed not", range(200))
    trained = ToxicityModel.fit(
        pa.array(examples),
        np.repeat([1, 0, 0], 200),
        1 / 3,
        Settings(window=16, stride=12),
    )
    unseen_texts = make_texts("grubnok indeed not", range(900, 920)) + make_texts(
        "indeed not grubnok", range(900, 920)
    )
    assert (trained.score(pa.array(unseen_texts))[0] >= 0.3).tolist() == [True] * 20 + [
        False
    ] * 20


def test_edge_case_rows_are_scored_and_retained(spark, odd_docs, model):
    scored_df = toxicity.with_toxicity(odd_docs, model)
    assert all(
        0 < row.score < 0.3 if (row.text or "").strip() else row.score == 0
        for row in scored_df.collect()
    )
    corpus.assert_keeps_other_columns(scored_df, odd_docs, ["score", "worst_window"])

    rows = [*corpus.EDGE_CASE_ROWS, (6, make_toxic_text(1, 9, 9, "grubnok"))]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    assert_rows_equal(filtered_df.select("doc_id", "text"), corpus.EDGE_CASE_ROWS)
    corpus.assert_keeps_other_columns(filtered_df, docs_df, [])


def test_empty_training_set_flags_no_documents(spark, no_docs, odd_docs):
    untrained = toxicity.train(
        no_docs, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.with_toxicity(no_docs, untrained).collect() == []
    assert toxicity.drop_toxic(odd_docs, untrained, 0.3).count() == len(
        corpus.EDGE_CASE_ROWS
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    expected, actual = (
        queries.toxicity_model(spark, data_dir).weights
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert all(np.array_equal(expected[name], actual[name]) for name in expected)


def test_held_out_precision_and_recall(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    eval_df = (
        queries.toxicity_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_pos, predicted_pos, actual_pos = eval_df.agg(
        *map(F.sum, [F.col("predicted") * F.col("toxic"), "predicted", "toxic"])
    ).first()
    assert true_pos / predicted_pos > 0.88 and true_pos / actual_pos > 0.88
