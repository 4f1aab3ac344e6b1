"""Tests for graph operators on graphs that require many partitions and iterations."""

import random

import pytest

from riskgraph.operators.components import NotConvergedError, connected_components
from riskgraph.operators.merge_history import members_before_decisions
from tests.helpers import JUNE, assert_same_rows
from tests.plain.base import Clusters, common_schema

pytestmark = pytest.mark.usefixtures("like_a_cluster")

EDGE_SCHEMA = "source string, target string, step int"
SEED_SCHEMA = "node string, label string, cost int"


def chain(length, prefix="n"):
    return [(f"{prefix}{i:05}", f"{prefix}{i + 1:05}") for i in range(length)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        chain(1_500)
        + [("zz", f"leaf{i}") for i in range(700)]
        + [("x", None), ("y", "y")]
    )
    edges += [(f"é{rng.randrange(900)}", f"é{rng.randrange(900)}") for _ in range(500)]
    edges += [("\U0001d49c", "Ａ")]
    expected = [
        (node, min(component)) for node, component in Clusters(edges).groups.items()
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), max_passes=25
    )
    assert_same_rows(result_df, expected)


def test_connected_components_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        connected_components(spark.createDataFrame(chain(200)), max_passes=1)


def test_members_before_decisions_matches_reference_when_large_cluster_is_split(spark):
    rng = random.Random(8)
    schema_names = ["Person"] * 20 + ["LegalEntity"] * 5 + ["Company"]
    schema_by_entity = {f"e{i}": rng.choice(schema_names) for i in range(45)}
    decisions = [
        (n, f"e{rng.randrange(55)}", f"e{rng.randrange(55)}", verdict, JUNE[n // 9 + 1])
        for n, verdict in enumerate(rng.choices(["positive", "negative"], k=110))
    ]
    expected, clusters = [], Clusters()
    for judgement_id, left, right, verdict, _ in decisions:
        for side, entity_id in (("left", left), ("right", right)):
            members = clusters.members(entity_id) & schema_by_entity.keys()
            if members and common_schema(
                {schema_by_entity[member] for member in members}
            ):
                expected += [(judgement_id, side, member) for member in members]
        if verdict == "positive":
            clusters.join(left, right)
    columns = ["judgement_id", "left_id", "right_id", "verdict", "created_at"]
    result_df = members_before_decisions(
        spark.createDataFrame(decisions, columns),
        spark.createDataFrame(
            list(schema_by_entity.items()), ["entity_id", "schema_name"]
        ),
        steps_per_task=60,
    )
    assert_same_rows(result_df, expected)
