"""Stable cluster ids that consumers can persist across merges and retractions.

Each version of the cluster map is built incrementally from the previous one. Every cluster stores a
checksum of its merge edges, so a single pass over the decisions detects which clusters changed.
Connected components are recomputed only for those, and their ids carry over to the new clusters
with the largest overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.operators.components import connected_components
from riskgraph.operators.joins import skew_aware_join
from riskgraph.operators.judgements import (
    PAIR_COLUMNS,
    judgements_as_of,
    live,
    ordered_pair,
    with_canonical_ends,
)
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.exports import Export
from riskgraph.storage.scratch import materialize

# A cluster's stable id, the map version that created it, and its canonical id in that version.
IDENTITY_COLUMNS = ("cluster_id", "minted_in", "founder_id")

MAP_SCHEMA = """
    entity_id string, canonical_id string, cluster_id string, minted_in int, founder_id string,
    checksum array<bigint>
"""


def build_next_cluster_map(
    previous_map: DataFrame, judgements: DataFrame, map_no: int
) -> DataFrame:
    """Build the next cluster map from the previous map and the active positive judgements."""
    merges = live(judgements, "positive").where(F.col("left_id") != F.col("right_id"))
    pairs = merges.select(*ordered_pair()).distinct()
    pairs = with_canonical_ends(pairs, previous_map.select("entity_id", "canonical_id"))
    endpoint_clusters = F.explode(
        F.array_distinct(F.array("left_canonical", "right_canonical"))
    )
    current_checksums = (
        pairs.withColumn("canonical_id", endpoint_clusters)
        .groupBy("canonical_id")
        .agg(_checksum())
    )
    canonical_rows = previous_map.where(F.col("entity_id") == F.col("canonical_id"))
    unchanged_ids = materialize(
        canonical_rows.join(
            current_checksums, ["canonical_id", "checksum"], "left_semi"
        ).select("canonical_id")
    )

    affected_pairs = pairs.join(
        unchanged_ids.toDF("left_canonical"), "left_canonical", "left_anti"
    )
    affected_pairs = materialize(affected_pairs.select(*PAIR_COLUMNS))
    members = connected_components(affected_pairs).toDF("entity_id", "canonical_id")
    stale_rows = previous_map.join(unchanged_ids, "canonical_id", "left_anti")
    new_identity = F.struct(
        F.concat(F.lit("cl-"), F.sha1(F.concat(F.lit(f"{map_no}:"), "canonical_id"))),
        F.lit(map_no),
        "canonical_id",
    ).cast(previous_map.select(*IDENTITY_COLUMNS).schema)
    clusters = (
        affected_pairs.join(
            members.withColumnRenamed("entity_id", "left_id"), "left_id"
        )
        .groupBy("canonical_id")
        .agg(_checksum())
        .join(inherited_ids(stale_rows, members), "canonical_id", "left")
        .withColumn("identity", F.coalesce("identity", new_identity))
    )
    recomputed_rows = skew_aware_join(members, clusters, ["canonical_id"])
    return recomputed_rows.select(
        "entity_id", "canonical_id", "identity.*", "checksum"
    ).unionByName(previous_map.join(unchanged_ids, "canonical_id", "left_semi"))


def inherited_ids(previous_map: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `identity` each new canonical_id inherits from a previous cluster, if any.

    Each previous cluster is matched to the new cluster that contains the most of its members. If
    several match the same new cluster, the one with the largest overlap is used. Ties are broken by
    the smallest canonical id.
    """
    previous_members = previous_map.select(
        "entity_id",
        F.col("canonical_id").alias("giver"),
        F.struct(*IDENTITY_COLUMNS).alias("identity"),
    )
    overlaps = (
        previous_members.join(members, "entity_id")
        .groupBy("giver", "identity", "canonical_id")
        .agg((-F.count("*")).alias("rank"))
    )
    best_matches = overlaps.groupBy("giver", "identity").agg(
        F.min(F.struct("rank", "canonical_id")).alias("best")
    )
    inherited_identity = F.min_by("identity", F.struct("best.rank", "giver")).alias(
        "identity"
    )
    return best_matches.groupBy("best.canonical_id").agg(inherited_identity)


def cluster_map_export(ws: Workspace, map_no: int) -> Export:
    """Return the Parquet export of a map version. Its first two columns are the input to `merge`."""
    return ws.export(f"cluster_maps/map_no={map_no}", "parquet")


def filter_judgements(
    judgements: DataFrame, at: str | None = None, without: Sequence[str] = ()
) -> DataFrame:
    """Return judgements as of `at` (default: current), excluding deciders listed in `without`."""
    snapshot = judgements_as_of(judgements, at) if at else judgements
    return snapshot.where(~F.col("decided_by").isin(list(without)))


def carry_cluster_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Sequence[Mapping[str, Any]] = defaults.CLUSTER_VERSIONS,
    after: int = 0,
) -> DataFrame:
    """Write new versions of the cluster map, keeping ids stable across merges and retractions.

    New versions build on the stored map number `after`. Each entry in `versions` holds keyword
    arguments for `filter_judgements`, so `[{}]` adds one map of the active decisions. When a merge
    is retracted, the larger part keeps the id and no other cluster changes. An id that no cluster
    inherits is never reused.
    """
    if not versions:
        raise ValueError("Name at least one version to make.")
    ws = Workspace(spark, data_dir, output_dir)
    judgements = spark.read.schema(SCHEMAS["judgements"]).parquet(
        f"{data_dir}/judgements.parquet"
    )
    empty_map = spark.createDataFrame([], MAP_SCHEMA).limit(0)
    latest_map = cluster_map_export(ws, after).read() if after else empty_map
    maps = []
    for map_no, version in enumerate(versions, after + 1):
        next_map = build_next_cluster_map(
            latest_map, filter_judgements(judgements, **version), map_no
        )
        latest_map = cluster_map_export(ws, map_no).write(next_map)
        maps.append(
            latest_map.select(
                F.lit(map_no).alias("map_no"), "entity_id", *IDENTITY_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, maps)


def _checksum() -> Column:
    """Aggregate distinct pairs into an order-independent 128-bit checksum."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *PAIR_COLUMNS)) for seed in (1, 2))
    return F.array(*hashes).alias("checksum")
