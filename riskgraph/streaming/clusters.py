"""Incremental clustering of streamed judgements, with cluster IDs that survive later merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators.components import connected_components
from riskgraph.operators.joins import anti_join, skew_aware_join, semi_join, relabel
from riskgraph.operators.judgements import PAIR_COLUMNS, live
from riskgraph.plans.workspace import Workspace
from riskgraph.storage.scratch import materialize, run_concurrently
from riskgraph.streaming.batches import run_batches
from riskgraph.streaming.state import append_batch, newest, read_batches, with_keys

# A null `cluster` is a tombstone: the entity was removed from its cluster.
MEMBER_SCHEMA = """
    entity_id string, cluster string,
    oldest struct<is_undated: boolean, created_at: timestamp_ntz, judgement_id: bigint>
"""

DECISION_KEY = ["judgement_id", *PAIR_COLUMNS]


def changed_members(members: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return the membership rows (entity_id, `cluster`, `oldest` judgement) to upsert.

    Each existing cluster is contracted to one node, so connected components runs only on the new
    judgements. When clusters merge, the largest keeps its label so its rows need no relabeling.
    """
    merges = live(judgements, "positive").where(F.col("left_id") != F.col("right_id"))
    endpoints = merges.select(
        F.explode(F.array("left_id", "right_id")).alias("entity_id"),
        F.struct(
            F.col("created_at").isNull().alias("is_undated"),
            "created_at",
            "judgement_id",
        ).alias("oldest"),
        F.lit(None).cast("string").alias("cluster"),
    )
    endpoint_members = materialize(
        endpoints.unionByName(semi_join(members, endpoints, "entity_id"))
        .groupBy("entity_id")
        .agg(
            F.min("oldest").alias("oldest"),
            F.coalesce(F.max("cluster"), "entity_id").alias("cluster"),
        )
    )
    labels = endpoint_members.select("entity_id", "cluster")
    edges = relabel(
        relabel(merges.select(*PAIR_COLUMNS), labels, "left_id"), labels, "right_id"
    )
    components = connected_components(edges).toDF("cluster", "merged")

    other_members = anti_join(
        semi_join(members, components, "cluster"), endpoint_members, "entity_id"
    )
    cluster_sizes = (
        endpoint_members.unionByName(other_members)
        .groupBy("cluster")
        .count()
        .join(components, "cluster")
    )
    largest_clusters = cluster_sizes.groupBy("merged").agg(
        F.max_by("cluster", F.struct("count", "cluster")).alias("name")
    )
    new_labels = (
        skew_aware_join(components, largest_clusters, ["merged"])
        .where(F.col("cluster") != F.col("name"))
        .drop("merged")
    )
    new_labels = materialize(new_labels)
    return relabel(
        endpoint_members.unionByName(semi_join(other_members, new_labels, "cluster")),
        new_labels,
        "cluster",
    )


def standing_merges(judgements: DataFrame) -> DataFrame:
    """Return positive judgements with no soft-deleted copy, regardless of arrival order."""
    deleted = judgements.where(F.col("deleted_at").isNotNull())
    return live(judgements, "positive").join(
        deleted.select(*DECISION_KEY), DECISION_KEY, "left_anti"
    )


def apply_decisions(
    members: DataFrame, history: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the membership rows changed by `incoming`, given earlier judgements in `history`.

    A retraction rebuilds only the affected cluster, by reapplying its remaining merges.
    """
    prior_copies = with_keys(history, incoming, "judgement_id").select(
        *incoming.columns
    )
    active_merges = standing_merges(incoming.unionByName(prior_copies))
    retracted = standing_merges(prior_copies).join(
        active_merges, DECISION_KEY, "left_anti"
    )
    if retracted.isEmpty():
        return changed_members(members, active_merges)
    affected = semi_join(
        members, retracted.select(F.col("left_id").alias("entity_id")), "entity_id"
    )
    reset_ids = materialize(semi_join(members, affected, "cluster").select("entity_id"))
    to_replay = semi_join(history, reset_ids.toDF("left_id"), "left_id").select(
        *incoming.columns
    )
    merges = materialize(
        standing_merges(incoming.unionByName(prior_copies).unionByName(to_replay))
    )
    changes = materialize(
        changed_members(anti_join(members, reset_ids, "entity_id"), merges)
    )
    return changes.unionByName(
        anti_join(reset_ids, changes, "entity_id"), allowMissingColumns=True
    )


def stream_cluster_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an entity-to-cluster mapping, using the oldest judgement's ID as the cluster ID.

    Unlike the smallest member ID, this ID is stable as entities join, so consumers can store it.
    To retract a merge, resend its row with deleted_at set.
    """
    ws = Workspace(spark, data_dir, output_dir)
    clusters_path, decisions_path = (
        f"{ws.output_dir}/{name}" for name in ("live_clusters", "live_decisions")
    )

    def read_members(before: int | None = None) -> DataFrame:
        changelog = read_batches(
            spark.createDataFrame([], MEMBER_SCHEMA), clusters_path, before
        )
        return newest(changelog, "entity_id").where(F.col("cluster").isNotNull())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.where(F.col("verdict") == "positive")
        history = read_batches(incoming, decisions_path, before=batch_id)
        changes = apply_decisions(
            materialize(read_members(batch_id)), history, incoming
        )
        run_concurrently(
            spark,
            lambda: append_batch(incoming, decisions_path, "judgement_id", batch_id),
            lambda: append_batch(changes, clusters_path, "entity_id", batch_id),
        )

    run_batches(ws, "judgements", process_batch, clusters_path, files_per_batch)
    members = read_members()
    clusters = members.groupBy("cluster").agg(
        F.min("oldest")["judgement_id"].alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return skew_aware_join(members, clusters, ["cluster"]).select(
        "entity_id", *clusters.columns[1:]
    )
