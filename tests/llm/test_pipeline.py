"""End-to-end tests that the pipeline removes toxic and duplicate content and packs the remaining documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tickmere import storage
from tickmere.llm.__main__ import main
from tickmere.llm.bpe import ID_TYPE
from tickmere.session import create_local_df


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_removes_toxic_and_duplicate_content_before_packing(spark, tmp_path, library):
    clean = {doc_id: corpus.random_text(doc_id, 60) for doc_id in range(100, 250)}
    # "grubnok" is a made-up insult.
    toxic = {
        doc_id: f"{corpus.random_text(doc_id, doc_id % 50)} grubnok {corpus.random_text(doc_id + 900, 30)}"
        for doc_id in range(300, 360)
    }
    labels = [(doc_id, 0) for doc_id in clean] + [
        (doc_id, 1) for doc_id in list(toxic)[:50]
    ]
    passage = corpus.random_text(1, 55)
    long_text = corpus.random_text(2, 3000)
    unique_text = corpus.random_text(3, 90)
    retained = {
        1: None,
        3: long_text,
        6: f"{passage}\n{corpus.random_text(4, 90)}",
        None: corpus.random_text(5, 30),
    }
    duplicates = [(2, ""), (3, long_text), (4, long_text), (5, f"{long_text} more")]
    dedup_cases = [
        *retained.items(),
        *duplicates,
        (7, f"{unique_text}\n{passage}"),
        (8, passage),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*clean.items(), *toxic.items(), *dedup_cases], labels
    )

    scratch_dir = storage.create_scratch_folder(spark, "probe").rpartition("/")[0]
    paths_before = set(storage.list_tracked_paths(scratch_dir))
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert {
        doc_id: library.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == clean | retained | {1: "", 7: unique_text}
    assert (
        len(
            [
                path
                for path in set(storage.list_tracked_paths(scratch_dir)) - paths_before
                if "-code-" not in path
            ]
        )
        == 1
    )


def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path, odd_docs):
    data_dir, docs = (
        write_corpus(
            spark, tmp_path, corpus.EDGE_CASE_ROWS, [(None, 1), (4, None), (1, 0)]
        ),
        odd_docs,
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = storage.materialize(stage(spark, docs, data_dir))
    assert {row.doc_id for row in docs.collect()} == {
        1,
        4,
        5,
        6,
        7,
        8,
        None,
        -9,
        10,
        11,
        12,
    }


def test_task_retries_do_not_change_stage_results(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS[:15])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert_rows_equal(
            stage(spark, docs.mapInArrow(fail_once, docs.schema), ""),
            stage(spark, docs, "").collect(),
        )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_cli_runs_single_job(spark, tmp_path):
    main(
        [
            "document_token_counts",
            write_corpus(spark, tmp_path, [(1, "a b")], []),
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [(1, 3, 2, False)]
