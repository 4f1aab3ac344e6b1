"""Resolve the countries of knowledge-graph items by traversing claims up to a known territory.

The traversal follows all of an item's direct claims, or else the first fallback claim that reaches
a territory, and never revisits an item on the current path. Each item is first mapped to the
successors it inherits from, and countries are then propagated backwards along those edges. The path
only matters in cycles where an item may need a fallback claim, so `cycles` traverses only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.lists import texts
from riskgraph.functions.lookups import Lookups
from riskgraph.operators.joins import skew_aware_join, semi_join
from riskgraph.operators.reachability import spread
from riskgraph.plans.risk.cycles import VIRTUAL_NODE_MARKER, cycle_handovers
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently

DIRECT_PROPS = ("country", "citizenship")
FALLBACK_PROPS = (
    "jurisdiction",
    "capital_of",
    "located_in",
    "parent_body",
    "headquarters",
    "directs",
)


def item_countries(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per `item_id` and `country`, including territories that have no claims."""
    spark = claims.sparkSession
    is_edge = (
        F.col("prop").isin(*DIRECT_PROPS, *FALLBACK_PROPS) & F.col("ended_on").isNull()
    )
    claim_value = F.col("claim_value")
    nodes = claims.select(F.explode(F.array("item_id", F.when(is_edge, claim_value))))
    territories = materialize(
        nodes.toDF("node")
        .dropna()
        .distinct()
        .withColumn(
            "label",
            F.explode(F.array_compact(lookups.results("territory", "node", None))),
        )
    )
    # Direct claims share the top rank; fallback claims are ranked by prop, then by claim_id.
    prop_rank = F.array_position(texts(FALLBACK_PROPS), F.col("prop"))
    rank = F.array(prop_rank, F.when(prop_rank > 0, F.col("claim_id")).otherwise(0))
    edges = materialize(
        claims.where(is_edge & (claim_value != F.col("item_id")))
        .groupBy(F.col("item_id").alias("node"), claim_value.alias("next"))
        .agg(F.min(rank).alias("rank"))
        .join(territories, "node", "left_anti")
    )

    node = F.col("node")
    reversed_edges = edges.select(
        F.col("next").alias("source"), node.alias("target"), F.lit(0).alias("step")
    )
    resolvable_nodes, cycle_groups = run_concurrently(
        spark,
        lambda: spread(
            territories.select(
                "node", F.lit("").alias("label"), F.lit(0).alias("cost")
            ),
            reversed_edges,
        ),
        lambda: _tangles(edges),
    )
    edges = edges.join(resolvable_nodes.select(node.alias("next")), "next", "left_semi")
    successors = _handovers(edges, cycle_groups)
    countries = spread(
        territories.withColumn("cost", F.lit(0)),
        successors.select(
            F.col("next").alias("source"), node.alias("target"), F.lit(0).alias("step")
        ),
    )
    items = countries.where(~F.startswith("node", F.lit(VIRTUAL_NODE_MARKER)))
    return items.select(node.alias("item_id"), F.col("label").alias("country"))


def _tangles(edges: DataFrame) -> DataFrame:
    """Assign nodes a group ID (`tangle`) so that every cycle lies within a single group.

    This approximates strongly connected components. Nodes in a cycle have the same ancestors and
    descendants, so they share the minimum hash of both sets. Few other nodes match on both, even
    when many share a common ancestor or descendant.
    """
    with_predecessor = semi_join(
        edges, edges.select(F.col("next").alias("node")), "node"
    )
    inner_edges = semi_join(
        with_predecessor, edges.select(F.col("node").alias("next")), "next"
    )
    both_directions = F.stack(
        F.lit(2),
        F.concat(F.lit(">"), "node"),
        F.concat(F.lit(">"), "next"),
        F.concat(F.lit("<"), "next"),
        F.concat(F.lit("<"), "node"),
    ).alias("source", "target")
    tagged_edges = materialize(
        inner_edges.select(both_directions, F.lit(0).alias("step"))
    )
    node_hash = F.xxhash64(F.substr("source", F.lit(2))).alias("cost")
    min_hashes = spread(
        tagged_edges.select(
            F.col("source").alias("node"), F.lit("").alias("label"), node_hash
        ),
        tagged_edges,
    )
    group_id = F.bit_xor(F.xxhash64(F.left("node", F.lit(1)), "cost")).alias("tangle")
    return materialize(
        min_hashes.groupBy(F.substr("node", F.lit(2)).alias("node")).agg(group_id)
    )


def _handovers(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each node to the `next` nodes whose countries it inherits."""
    internal_edges = edges.join(groups, "node").join(
        groups.toDF("next", "tangle"), ["next", "tangle"]
    )
    node = F.col("node")
    # A group can only contain a cycle if it has both an ascending and a descending edge by node ID.
    may_cycle = (
        F.bool_or(node < F.col("next")) & F.bool_or(node > F.col("next"))
    ).alias("may_cycle")
    candidate_groups = (
        internal_edges.groupBy("tangle").agg(may_cycle).where(F.col("may_cycle"))
    )
    internal_edges = materialize(
        skew_aware_join(internal_edges, candidate_groups, ["tangle"], "left_semi")
    )

    # Route each node's exit edges through one virtual node, so the traversal sees a single exit.
    members = internal_edges.select("node", "tangle").distinct()
    via = F.when(F.col("tangle").isNull(), node).otherwise(
        F.concat(F.lit(VIRTUAL_NODE_MARKER), "node")
    )
    external_edges = edges.join(internal_edges, ["node", "next"], "left_anti")
    external_edges = materialize(
        skew_aware_join(external_edges, members, ["node"], "left").withColumn(
            "via", via
        )
    )
    best_ranks = external_edges.groupBy("node", "via", "tangle").agg(
        F.min("rank").alias("rank")
    )
    best_edges = skew_aware_join(
        external_edges, best_ranks, ["via", "rank"], "left_semi"
    )
    exits = best_ranks.where(F.col("tangle").isNotNull()).withColumnRenamed(
        "via", "next"
    )
    # An exit always reaches a territory, so prune the edges that rank after it.
    exit_ranks = exits.select(
        node.alias("beaten_node"), F.col("rank").alias("exit_rank")
    )
    internal_edges = internal_edges.join(
        exit_ranks,
        (node == F.col("beaten_node")) & (F.col("rank") > F.col("exit_rank")),
        "left_anti",
    )
    return best_edges.select(F.col("via").alias("node"), "next").union(
        cycle_handovers(internal_edges.unionByName(exits))
    )


def resolve_item_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's countries by traversing its jurisdictions and parent places."""
    ws = Workspace(spark, data_dir)
    claims = spark.read.schema(SCHEMAS["graph_claims"]).parquet(
        f"{data_dir}/graph_claims.parquet"
    )
    return semi_join(item_countries(claims, ws.lookups), claims, "item_id")
