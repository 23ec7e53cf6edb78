"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.session import create_local_df

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "computed key variant node cell shard start length ids score fingerprint component_id n_words n_tokens n_bytes "
    "address slot depth marks identity kept rank code vector Matches a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words of two or three syllables each."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pra sto vel wen zu dé ñi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (6, random_text(1, 120)),
    (6, random_text(1, 120)),
    (7, random_text(1, 120).upper()),
    (8, random_text(2, 60)),
    (8, random_text(3, 60)),
    (None, random_text(4, 45)),
    (None, random_text(2, 60)),
    (None, None),
    (-9, "It's 東京 tower 🙂\x00 <|endoftext|> we'll  see  \n\n x"),
    (2**63 - 1, random_text(1, 120) + " tail"),
    (10, random_text(5, 30_000)),
    (11, "ha " * 700),
    (12, "x" * 5000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
        | {"tags": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_keeps_other_columns(
    result: DataFrame, source: DataFrame, added_columns: Iterable[str]
) -> None:
    """Assert that each input column appears exactly once and only ``added_columns`` are added or overwritten."""
    added_columns = set(added_columns)
    assert sorted(map(str.lower, result.columns)) == sorted(
        {*map(str.lower, source.columns), *added_columns}
    )
    passthrough_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert {
        value for row in result.select(*passthrough_columns).collect() for value in row
    } == {"theirs"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
