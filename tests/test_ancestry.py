"""Tests for ancestry operators against a Python traversal, using small blocks so that trees span many of them."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.support import make_df
from tickmere.operators.ancestry import sum_over_ancestors, expand_ancestor_chains

FOREST_SCHEMA = "node long, parent long, near long, weight long"


def _make_parent_map(shape: str, rng: random.Random) -> dict[int, int | None]:
    if shape == "chain":
        return {node: node - 1 if node else None for node in range(300)}
    if shape == "star":
        return {node: 0 if node else None for node in range(300)}
    return {
        node: rng.choice([*range(max(0, node - 5), node)] * 9 + [None, -1])
        for node in range(300)
    }


def _get_ancestor_chain(parents: dict, node: int | None) -> list[int]:
    chain = []
    while node in parents:
        chain.append(node)
        node = parents[node]
    return chain


@pytest.mark.parametrize(
    ("shape", "useful_hint"), [("chain", True), ("chain", False), ("mixed", False)]
)
def test_sums_weights_over_ancestors(spark, shape, useful_hint):
    rng = random.Random(shape)
    parents = _make_parent_map(shape, rng)
    rows = [
        (node, parents[node], node if useful_hint else rng.randrange(999), 2**53 - node)
        for node in parents
    ]
    totals_df = sum_over_ancestors(
        make_df(spark, *rows, columns=FOREST_SCHEMA), ["weight"], block_size=25
    )
    chains = {node: _get_ancestor_chain(parents, node) for node in parents}
    expected = [
        (node, sum(2**53 - ancestor for ancestor in chain), chain[-1])
        for node, chain in chains.items()
    ]
    assert_rows_equal(totals_df.select("node", "weight", "root"), expected)


@pytest.mark.parametrize("shape", ["chain", "star", "mixed"])
def test_expands_ancestor_chains_from_start_nodes(spark, shape):
    rng = random.Random(shape)
    parents = _make_parent_map(shape, rng)
    forest_df = make_df(
        spark,
        *((node, parent, node, 0) for node, parent in parents.items()),
        columns=FOREST_SCHEMA,
    )
    starts = list(enumerate([*rng.sample(sorted(parents), 12), 299, 299, 0, -1, 404]))
    chains_df = expand_ancestor_chains(
        forest_df,
        make_df(spark, *starts, columns="owner int, start long"),
        block_size=60,
    )
    expected = [
        (*start, node, steps)
        for start in starts
        for steps, node in enumerate(_get_ancestor_chain(parents, start[1]))
    ]
    assert_rows_equal(chains_df, expected)


def test_sums_over_very_long_chain(spark):
    edge_exprs = "xxhash64(id) AS node", "xxhash64(id - 1) AS parent", "id AS near"
    forest_df = spark.range(200_000).selectExpr(*edge_exprs, "id", "1 AS n")
    totals_df = sum_over_ancestors(forest_df, ["n"], block_size=10_000)
    assert totals_df.selectExpr("count_if(n = id + 1)").first()[0] == 200_000


def test_cycle_raises_error(spark):
    with pytest.raises(PythonException, match="cycle"):
        sum_over_ancestors(
            make_df(spark, (1, 2, 0, 1), (2, 1, 0, 1), columns=FOREST_SCHEMA),
            ["weight"],
        ).collect()
