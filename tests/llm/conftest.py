"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tickmere.llm import queries


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
