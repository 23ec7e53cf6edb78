"""Tests for reading and writing documents stored one per file."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tickmere.session import create_isolated_session, create_local_df
from tickmere.sources import files


def test_documents_join_to_index_regardless_of_file_name(spark, tmp_path):
    names = ["a/b.json", "A/b.json", "../up", "", None, "東京 =%*", "x" * 5000]
    rows = [(name, f'{{\n  "n": {number}\n}}') for number, name in enumerate(names)]
    # The truncated body is synthetic test data.
    invalid_rows = [("none", None), ("empty", ""), ("cut", '{"n": 1')]
    documents_df = create_local_df(
        spark, rows + invalid_rows, "name string, shelf string"
    )
    index_df = files.write_documents(documents_df, "name", "shelf", str(tmp_path))

    written_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(written_files) == len(rows + invalid_rows)
    for path in written_files:
        path.rename(path.with_name("definition.json"))

    parsed_df = files.read_json_documents(spark, str(tmp_path))
    joined_df = index_df.join(
        parsed_df.withColumn("document_id", files.document_id(F.col("source_file"))),
        "document_id",
    )
    expected = [(name, number) for number, name in enumerate(names)] + [
        (name, None) for name, _ in invalid_rows
    ]
    assert_rows_equal(joined_df.select("name", "document.n"), expected)


def _round_trip(documents_df, folder):
    index_df = files.write_documents(documents_df, "name", "body", folder)
    parsed_df = files.read_json_documents(documents_df.sparkSession, f"{folder}*")
    joined_df = index_df.join(
        parsed_df.withColumn("document_id", files.document_id(F.col("source_file"))),
        "document_id",
    )
    return joined_df.select("name", "document.n")


def _make_numbered_documents(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS name", "to_json(named_struct('n', id)) AS body"
    )


def test_task_count_does_not_scale_with_document_count(spark, tmp_path):
    cluster_like_session = create_isolated_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_tasks(num_docs):
        folder = str(tmp_path / f"{num_docs}-documents")
        sc.setLocalProperty("spark.jobGroup.id", folder)
        try:
            assert_rows_equal(
                _round_trip(
                    _make_numbered_documents(cluster_like_session, num_docs), folder
                ),
                [(str(n), n) for n in range(num_docs)],
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(folder)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    assert count_tasks(100 * sc.defaultParallelism) < 1.5 * count_tasks(
        10 * sc.defaultParallelism
    )


def test_file_contents_match_bodies_after_repeated_writes(spark, tmp_path):
    bodies = ['{\r\n "n": "東京"}', "", None]
    documents_df = create_local_df(
        spark, zip("abc", bodies), "name string, body string"
    )
    for _ in range(2):
        files.write_documents(documents_df, "name", "body", str(tmp_path))
    contents = sorted(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert contents == [b"", b"", bodies[0].encode()]


@pytest.mark.parametrize("pattern", ["", "/*", "/{a,b}*/*"])
def test_glob_matches_same_files_as_spark_reader(spark, tmp_path, pattern):
    visible_files = [
        "top.json",
        "a/one.json",
        "a/deep/er/two",
        "b 東京 %2A#[?]+/x=y.json",
        "_part=1/three.json",
    ]
    for name in [
        *visible_files,
        "_SUCCESS",
        "a/.hidden",
        "a/_temporary/four.json",
        "a/five.json._COPYING_",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text('{"n": 1}')
    expected_df = spark.read.option("recursiveFileLookup", True).text(
        f"{tmp_path}{pattern}"
    )
    parsed_df = files.read_json_documents(spark, f"{tmp_path}{pattern}")
    assert_rows_equal(
        parsed_df.select("source_file", "document.n"),
        expected_df.select("_metadata.file_path", F.lit(1)).collect(),
    )


def test_reads_compressed_documents_and_raises_on_missing_path(spark, tmp_path):
    (tmp_path / "plain.json").write_text('{"n": 1}')
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'{"n": 2}'))
    assert_rows_equal(
        files.read_json_documents(spark, str(tmp_path)).select("document.n"),
        [(1,), (2,)],
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        files.read_json_documents(spark, f"{tmp_path}/missing*")


def test_documents_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.documents.link./shared", tmp_path.as_uri()
    )
    assert_rows_equal(
        _round_trip(
            _make_numbered_documents(spark, 2), "viewfs://documents/shared/files"
        ),
        [("0", 0), ("1", 1)],
    )
