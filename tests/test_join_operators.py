"""Tests that join optimizations for large blocks and skewed keys preserve exact results."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from riskgraph.functions.schemata import compatible
from riskgraph.operators import edit_join
from riskgraph.operators.edit_join import similar_texts
from riskgraph.operators.joins import skew_aware_join
from riskgraph.operators.tiling import matching_pairs
from riskgraph.session import apply_defaults
from riskgraph.storage.scratch import materialize
from tests.helpers import assert_same_rows, record_shuffles, settings
from tests.plain import base

INDEX_SCHEMA = (
    "entity_id string, kind string, token string, weight double, holders bigint"
)


def random_entities(seed, count):
    """Generate (kind, token weights) per entity, with about 1/3 duplicates and skewed tokens."""
    rng = random.Random(seed)
    vocabulary = (
        ["hot"] * 12 + ["warm"] * 6 + ["mild"] * 4 + [f"t{n}" for n in range(50)]
    )

    def generate_entity():
        if rng.random() < 1 / 3:
            return "Company", {"hot": 5.0, "copy": 2.5, "twin": 10 / 3}
        tokens = {
            token: rng.choice([1.0, 2.5, 5.0]) for token in rng.choices(vocabulary, k=3)
        }
        return rng.choice(["Company", "Organization", "Person", "LegalEntity"]), tokens

    return {f"e{n}": generate_entity() for n in range(count)}


def make_index_df(spark, entities):
    token_counts = Counter(token for _, tokens in entities.values() for token in tokens)
    rows = [
        (entity_id, kind, token, weight, token_counts[token])
        for entity_id, (kind, tokens) in entities.items()
        for token, weight in tokens.items()
    ]
    return materialize(spark.createDataFrame(rows, INDEX_SCHEMA))


def all_pairs(entities):
    pairs = []
    for right, left in combinations(sorted(entities), 2):
        (a_kind, a), (b_kind, b) = entities[left], entities[right]
        if a.keys() & b.keys() and base.are_compatible(a_kind, b_kind):
            pairs.append(
                (left, right, round(sum(a[t] + b[t] for t in a.keys() & b.keys()), 6))
            )
    return sorted(pairs, key=lambda pair: (-pair[2], pair))


def weight_if_compatible(left, right):
    return F.when(compatible(left, right), 1.0)


@pytest.mark.parametrize("threshold, effort", [(0.9, 0), (0.9, 2), (0.75, 1), (1.0, 0)])
def test_similar_texts_matches_brute_force_across_effort_levels(
    spark, threshold, effort
):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "ä𝒜", "y" + text[pos]])
                + text[pos + 1 :]
            )
        return text

    names = [
        rng.choice(["keldinsen ", "dara "]) + "".join(rng.choices("abc", k=n))
        for n in range(25)
    ]
    queries, candidates = (
        {add_typos(rng.choice(names)) for _ in range(120)} | {"a"} for _ in range(2)
    )
    scored_pairs = [
        (a, b, base.similarity(a, b)) for a, b in product(queries, candidates)
    ]
    input_dfs = (
        materialize(spark.createDataFrame(list(side), "string"))
        for side in (queries, candidates)
    )
    result_df = similar_texts(*input_dfs, threshold, effort)
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_similar_texts_splits_large_blocks_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "PAIRS_PER_TILE", 20)
    texts = [f"aaaa {first}{second} bb" for first in "abé漢😀" for second in "abé漢😀"]
    shuffles = record_shuffles(monkeypatch)
    for sides in (texts, texts[::4]), (texts[::4], texts):
        input_dfs = (spark.createDataFrame(side, "string") for side in sides)
        distances = [
            (a, b, sum(x != y for x, y in zip(a, b)))
            for a in sides[0]
            for b in sides[1]
        ]
        expected = [
            (a, b, 1 - distance / 10) for a, b, distance in distances if distance <= 1
        ]
        assert_same_rows(similar_texts(*input_dfs, 0.9), expected)
    assert any("tile" in columns for columns in shuffles)


def test_tiling_compares_each_pair_once_per_group(like_a_cluster):
    rows = [("large", n) for n in range(40)] + [
        ("small", 1),
        ("small", 8),
        ("alone", 1),
    ]
    df = like_a_cluster.createDataFrame(rows, "key string, n int")
    result_df = matching_pairs(
        df, ["key"], F.expr("a.n < b.n AND (b.n - a.n) % 7 = 0"), tile_rows=6
    )
    expected = [
        (a_key, a, b)
        for (a_key, a), (b_key, b) in combinations(rows, 2)
        if a_key == b_key and (b - a) % 7 == 0
    ]
    assert_same_rows(result_df.select("key", "a.n", "b.n"), expected)


def test_skew_aware_join_splits_hot_key_when_joining_to_aggregates(spark):
    apply_defaults(spark)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
            "IF(id % 20 > 0, 0, id) AS key", "id"
        )
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
