"""Test the license scanner's filtered join against a brute-force comparison of every block and template."""

from __future__ import annotations

import random
import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm import corpus
from tickmere.llm import licenses, queries
from tickmere.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(text: str | None, templates: list[Template]) -> list[tuple]:
    words = split_words(text)
    tokenized_templates = [split_words(template.text) for template in templates]
    matches = []
    for start, word in enumerate(words):
        for template, template_words in zip(templates, tokenized_templates):
            if word in template_words:
                block = words[
                    start : start
                    + int(len(template_words) * (1 if template.verbatim else 1.5))
                ]
                containment = len(set(block) & set(template_words)) / len(
                    set(template_words)
                )
                if (
                    block == template_words
                    if template.verbatim
                    else containment >= template.threshold
                ):
                    matches.append(
                        (
                            template.label,
                            start,
                            start + len(block),
                            containment,
                            template.verbatim,
                        )
                    )
    return matches


def assert_finds_every_block(docs, templates: list[Template]) -> list:
    rows = licenses.scan_licenses(docs, templates).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.n_words == len(split_words(row.text))
        assert list(map(tuple, row.matches)) == reference_matches(row.text, templates)
    return rows


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(0)
    alphabet = "a b c d e f g h i j k l m n".split()

    def make_text(n_words: int, n_letters: int) -> str:
        return " ".join(
            rng.choices(alphabet[:n_letters], range(1, n_letters + 1), k=n_words)
        )

    thresholds = [0.3, 0.5, 0.7, 0.8, 1.0]
    templates = [
        Template(
            str(size), make_text(size, 11), rng.choice(thresholds), size in (1, 2, 3)
        )
        for size in range(1, 15)
    ]
    docs = corpus.documents(
        spark, [(doc_id, make_text(doc_id % 70, 14)) for doc_id in range(200)]
    )
    rows = assert_finds_every_block(
        docs, [*templates, Template("twice", "k k", 1.0, verbatim=True)]
    )
    assert len({match.label for row in rows for match in row.matches}) > 10


def test_finds_notices_in_edge_case_rows_without_matching_across_documents(spark):
    # A synthetic variant of a real license notice.
    reworded = (
        NOTICE_TEMPLATES[1]
        .text.upper()
        .replace("HEREBY", "here by")
        .replace(" ANY ", "\n * each ")
    )
    license_rows = [
        (20, "see the MIT"),
        (21, "license, cc"),
        (22, f"{corpus.random_text(1, 9000)} {reworded}"),
        (23, "CC-BY_NC"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, license_rows + corpus.EDGE_CASE_ROWS)
    )
    rows = assert_finds_every_block(docs, [*NAME_TEMPLATES, *NOTICE_TEMPLATES])
    detected = {(row.doc_id, match.label) for row in rows for match in row.matches}
    assert detected == {(22, "mit"), (23, "cc-by"), (23, "cc-by-nc")}
    corpus.assert_keeps_other_columns(
        licenses.scan_licenses(docs), docs, ["n_words", "matches"]
    )


def test_handles_empty_input_and_rejects_blank_templates(spark, no_docs):
    assert licenses.scan_licenses(no_docs).collect() == []
    assert_finds_every_block(corpus.documents(spark, [(1, None)]), [*NAME_TEMPLATES])
    with pytest.raises(ValueError, match="template"):
        licenses.scan_licenses(no_docs, [Template("blank", "--")])


def test_license_job(spark, sample_dir):
    result = queries.license_findings(spark, sample_dir)
    assert_matches_sql(
        result.drop("labels", "score"), queries.NAMED_LICENSES_SQL, sample_dir
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
