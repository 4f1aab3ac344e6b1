"""Reconstruct the cluster membership of each side of a decision at the time it was made.

Decisions are replayed chronologically, one connected component at a time. A component too large for
one task is bisected by time: the earlier half is replayed independently, and the later half starts
from the clusters that the earlier half produces. Both halves then split into smaller components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskgraph.functions.schemata import common_schema
from riskgraph.ontology import can_merge
from riskgraph.operators.components import connected_components
from riskgraph.operators.joins import (
    skew_aware_join,
    semi_join,
    over_all_tasks,
    relabel,
)
from riskgraph.operators.ordering import with_row_number
from riskgraph.storage.scratch import materialize, materialize_with_metrics

STEPS_PER_TASK = 250_000
BATCH_ROWS = 2_000

# Number of nodes per block when joining a large cluster's nodes to its decision sides.
BLOCK_NODES = 1_024

# An event either assigns a `node` a position (`place`) in a cluster (`group`), or defines a
# decision's side as that cluster's nodes up to and including a position.
_EVENT_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "place": pa.int32(),
        "node": pa.string(),
        "judgement_id": pa.int64(),
        "side": pa.string(),
    }
)


def members_before_decisions(
    decisions: DataFrame, members: DataFrame, steps_per_task: int = STEPS_PER_TASK
) -> DataFrame:
    """Return one row per judgement_id, `side` (left or right) and entity_id on that side.

    `decisions` are judgements with both ids, replayed by created_at (nulls last) and judgement_id.
    `members` has the entity_id and schema_name of the ids to report; other ids only link clusters.
    A side with no members, or with a schema conflict among its members, produces no rows.
    """
    # Each step looks up a node's cluster. A positive decision's second step then merges the two.
    steps = decisions.select(
        "created_at",
        "judgement_id",
        F.stack(
            F.lit(2),
            F.lit("left"),
            "left_id",
            F.lit(None).cast("string"),
            F.lit("right"),
            "right_id",
            F.when(F.col("verdict") == "positive", F.col("left_id")),
        ).alias("side", "node", "partner"),
    )
    members = members.select(
        F.col("entity_id").alias("node"), "entity_id", "schema_name"
    )
    results = []
    while True:
        components = connected_components(steps.select("node", "partner"))
        steps = relabel(steps, components, "node", into="component")
        sizes = (
            steps.groupBy("component").count().where(F.col("count") > steps_per_task)
        )
        oversized, metrics = materialize_with_metrics(sizes, components=F.count("*"))
        results.append(
            _replay(steps.join(oversized, "component", "left_anti"), members)
        )
        if not metrics["components"]:
            return reduce(DataFrame.unionByName, results)
        steps, members = _bisect_steps(
            steps.join(oversized, "component", "left_semi"), members
        )


def _step_order() -> list:
    return [F.asc_nulls_last("created_at"), "judgement_id", "side"]


def _schemata_by_node(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(F.collect_set("schema_name").alias("schemata"))


def _bisect_steps(steps: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each component's steps into an earlier and a later half with disjoint node ids."""
    steps = with_row_number(steps, ["component"], _step_order(), "place", "places")
    earlier = steps.where(2 * F.col("place") <= F.col("places"))
    later = steps.where(2 * F.col("place") > F.col("places"))
    earlier_clusters = connected_components(earlier.select("node", "partner"))
    later = relabel(
        relabel(later, earlier_clusters, "node"), earlier_clusters, "partner"
    )

    def add_prefix(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        return df.withColumns({name: F.concat(F.lit(prefix), name) for name in columns})

    steps = add_prefix(earlier, "<", "node", "partner").unionByName(
        add_prefix(later, ">", "node", "partner"), allowMissingColumns=True
    )
    steps = materialize(steps.drop("component", "place", "places"))
    members = add_prefix(members, "<", "node").unionByName(
        add_prefix(relabel(members, earlier_clusters, "node"), ">", "node"),
        allowMissingColumns=True,
    )
    members = semi_join(
        members,
        steps.select(F.explode(F.array("node", "partner")).alias("node")),
        "node",
    )
    # Later merges cannot resolve a schema conflict, so such a cluster only needs its schemata.
    valid_entity_id = F.when(common_schema("schemata").isNotNull(), F.col("entity_id"))
    members = skew_aware_join(members, _schemata_by_node(members), ["node"]).withColumn(
        "entity_id", valid_entity_id
    )
    return steps, materialize(members.drop("schemata").distinct())


def _replay(steps: DataFrame, members: DataFrame) -> DataFrame:
    schemata = _schemata_by_node(members)
    events = materialize(
        steps.join(schemata, "node", "left")
        .withColumn("partner", F.coalesce("partner", "node"))
        .join(schemata.toDF("partner", "partner_schemata"), "partner", "left")
        .repartition("component")
        .sortWithinPartitions("component", *_step_order())
        .drop("created_at")
        .mapInArrow(_replay_partition, from_arrow_schema(_EVENT_SCHEMA))
    )
    position = F.col("place")
    sides = events.where(F.col("node").isNull()).select(
        "judgement_id",
        "side",
        "group",
        position.alias("last_place"),
        F.explode(
            F.sequence(F.lit(0), F.call_function("div", position, F.lit(BLOCK_NODES)))
        ).alias("block"),
    )
    node_positions = events.where(F.col("node").isNotNull()).select(
        "node",
        "group",
        "place",
        F.call_function("div", position, F.lit(BLOCK_NODES)).alias("block"),
    )
    nodes = over_all_tasks(sides, "group", "block").join(
        node_positions, ["group", "block"]
    )
    nodes = nodes.where(position <= F.col("last_place"))
    return nodes.join(members, "node").select("judgement_id", "side", "entity_id")


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = (step for batch in batches for step in batch.to_pylist())
    components = groupby(steps, itemgetter("component"))
    events = (
        event
        for _, component_steps in components
        for event in _replay_component(component_steps)
    )
    while rows := list(islice(events, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema=_EVENT_SCHEMA)


class _ReplayCluster:
    def __init__(self, node: str, schemata: list[str] | None):
        self.nodes = [node]
        self.with_members = [node] if schemata else []
        self.schemata = set(schemata or ())
        self.clashes = not can_merge(self.schemata)
        self.placed = 0

    def as_side(self, step: dict) -> Iterator[dict]:
        """Yield position events for newly added nodes, then the event for this step's side.

        A cluster is append-only, so each node's position is emitted once and a side is one row.
        """
        for position in range(self.placed, len(self.with_members)):
            yield {
                "group": self.nodes[0],
                "place": position,
                "node": self.with_members[position],
            }
        self.placed = len(self.with_members)
        yield {**step, "group": self.nodes[0], "place": self.placed - 1, "node": None}

    def absorb(self, other: _ReplayCluster) -> None:
        self.nodes += other.nodes
        self.with_members += other.with_members
        if not other.schemata <= self.schemata:
            self.schemata |= other.schemata
            self.clashes = not can_merge(self.schemata)


def _replay_component(steps: Iterable[dict]) -> Iterator[dict]:
    cluster_by_node: dict[str, _ReplayCluster] = {}

    def get_or_create_cluster(node: str, schemata: list[str] | None) -> _ReplayCluster:
        if node not in cluster_by_node:
            cluster_by_node[node] = _ReplayCluster(node, schemata)
        return cluster_by_node[node]

    for step in steps:
        cluster = get_or_create_cluster(step["node"], step["schemata"])
        if cluster.with_members and not cluster.clashes:
            yield from cluster.as_side(step)
        partner_cluster = get_or_create_cluster(
            step["partner"], step["partner_schemata"]
        )
        if partner_cluster is not cluster:
            smaller, larger = sorted(
                (cluster, partner_cluster), key=lambda c: len(c.nodes)
            )
            larger.absorb(smaller)
            cluster_by_node.update(dict.fromkeys(smaller.nodes, larger))
