"""Match judgements on pairs of entity ids, and the clusters derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.components import connected_components
from riskgraph.operators.joins import anti_join, relabel
from riskgraph.operators.ordering import with_unused_ids

PAIR_COLUMNS = ["left_id", "right_id"]


def live(judgements: DataFrame, *verdicts: str) -> DataFrame:
    """Return the non-deleted judgements that have both ids and one of the given verdicts."""
    is_live = (
        F.col("deleted_at").isNull()
        & F.col("left_id").isNotNull()
        & F.col("right_id").isNotNull()
    )
    return judgements.where(is_live).where(F.col("verdict").isin(*verdicts))


def judgements_as_of(judgements: DataFrame, as_of: str) -> DataFrame:
    """Return a point-in-time snapshot of the judgements that were live at `as_of`."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    already_created = F.coalesce(F.col("created_at") <= as_of_ts, F.lit(True))
    not_yet_deleted = F.coalesce(F.col("deleted_at") > as_of_ts, F.lit(True))
    return judgements.where(already_created & not_yet_deleted).withColumn(
        "deleted_at", F.lit(None).cast("timestamp_ntz")
    )


def cluster_map(judgements: DataFrame) -> DataFrame:
    """Map each entity_id to its canonical_id, the smallest id in its cluster. Omit singletons."""
    components = connected_components(
        live(judgements, "positive").select(*PAIR_COLUMNS)
    )
    return components.toDF("entity_id", "canonical_id")


def with_canonical_ends(judgements: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the left_canonical and right_canonical columns."""
    judgements = relabel(judgements, clusters, "left_id", into="left_canonical")
    return relabel(judgements, clusters, "right_id", into="right_canonical")


def ordered_pair(left: str = "left_id", right: str = "right_id") -> list[Column]:
    """Return a pair's id columns in normalized order, with the greater id as left_id."""
    return [
        F.greatest(left, right).alias("left_id"),
        F.least(left, right).alias("right_id"),
    ]


def judged_clusters(
    judgements: DataFrame, clusters: DataFrame, *verdicts: str
) -> DataFrame:
    """Return the distinct, ordered canonical id pairs of live judgements with any of `verdicts`."""
    judged_pairs = with_canonical_ends(
        live(judgements, *verdicts).select(*PAIR_COLUMNS), clusters
    )
    return judged_pairs.select(
        *ordered_pair("left_canonical", "right_canonical")
    ).distinct()


def soft_delete(judgements: DataFrame, retracted: DataFrame, as_of: str) -> DataFrame:
    """Set deleted_at on the live rows whose judgement_id is in `retracted`."""
    tombstones = retracted.select(
        "judgement_id", F.lit(as_of).cast("timestamp_ntz").alias("_at")
    ).distinct()
    joined = judgements.join(tombstones, "judgement_id", "left")
    return joined.withColumn("deleted_at", F.coalesce("deleted_at", "_at")).drop("_at")


def record(
    judgements: DataFrame, decisions: DataFrame, decided_by: str, as_of: str
) -> DataFrame:
    """Upsert merges and suggestions, given as left_id, right_id, verdict and score.

    A merge is inserted unless it already exists, and soft-deletes its pair's suggestions and unsure
    decisions. A conflicting negative decision is kept for an analyst to resolve. A suggestion
    replaces an earlier one with a different score, and is skipped if the pair is already decided.
    """
    decisions = decisions.select(*ordered_pair(), "verdict", "score")
    existing = live(
        judgements, "positive", "negative", "unsure", "no_judgement"
    ).select(
        *ordered_pair(), "judgement_id", F.struct("verdict", "score").alias("stored")
    )
    to_skip = decisions.join(existing, PAIR_COLUMNS).where(
        F.when(
            F.col("verdict") == "positive", F.col("stored.verdict") == "positive"
        ).otherwise(
            (F.col("stored.verdict") != "no_judgement")
            | F.col("stored.score").eqNullSafe(F.col("score"))
        )
    )
    to_insert = anti_join(decisions, to_skip, *PAIR_COLUMNS)
    superseded = existing.where(F.col("stored.verdict") != "negative").join(
        to_insert, PAIR_COLUMNS, "left_semi"
    )
    new_judgements = with_unused_ids(
        to_insert, judgements, "judgement_id", PAIR_COLUMNS
    ).withColumns(
        {
            "decided_by": F.lit(decided_by),
            "created_at": F.lit(as_of).cast("timestamp_ntz"),
        }
    )
    return soft_delete(judgements, superseded, as_of).unionByName(
        new_judgements, allowMissingColumns=True
    )


def merges(pairs: DataFrame) -> DataFrame:
    """Convert a two-column DataFrame of id pairs to positive decisions, dropping self-pairs."""
    valid_pairs = pairs.toDF(*PAIR_COLUMNS).where(F.col("left_id") != F.col("right_id"))
    return valid_pairs.select(
        *PAIR_COLUMNS,
        F.lit("positive").alias("verdict"),
        F.lit(None).cast("double").alias("score"),
    )
