"""Streaming name screening of list rows against a static index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.functions.text import max_similarity, name_key
from riskgraph.operators.blocking import build_postings, tokenize
from riskgraph.operators.scoring import profiles
from riskgraph.operators.token_join import ProbeIndex
from riskgraph.plans.resolution.screening import (
    CANDIDATES,
    CUTOFF,
    MATCHES,
    best_matches,
)
from riskgraph.plans.workspace import Workspace
from riskgraph.storage.scratch import materialize, run_concurrently
from riskgraph.streaming.batches import update_table_from_stream


class NameScreener:
    """Matches names against an entity index that is built once and reused across batches."""

    def __init__(
        self, statements: DataFrame, cutoff: float = CUTOFF, limit: int = MATCHES
    ):
        self.cutoff, self.limit = cutoff, limit
        postings = build_postings(statements, types=["name"])
        name_profiles = profiles(
            statements.where(F.col("prop_type") == "name"), postings.select("entity_id")
        )
        self.index, self.names = run_concurrently(
            statements.sparkSession,
            lambda: ProbeIndex(postings, CANDIDATES),
            lambda: materialize(
                name_profiles.select(
                    F.col("entity_id").alias("candidate_id"), "profile.name_keys"
                )
            ),
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the top matches for each row_id, screening each distinct name key only once."""
        row_keys = (
            df.select("row_id", name_key("full_name").alias("subject_id"))
            .dropna()
            .distinct()
        )
        names = row_keys.select("subject_id").distinct()
        names = names.select(
            "*",
            F.col("subject_id").alias("prop_value"),
            F.lit("name").alias("prop_type"),
        )
        tokens = materialize(tokenize(names, "subject_id")).withColumn(
            "kind", F.lit("Thing")
        )
        candidates = self.index.best_candidates(tokens, lambda *kinds: F.lit(True))
        scored = candidates.join(self.names, "candidate_id").select(
            "subject_id",
            F.col("candidate_id").alias("match_id"),
            max_similarity(F.array("subject_id"), "name_keys", self.cutoff).alias(
                "match_score"
            ),
        )
        matched = row_keys.join(
            best_matches(scored, self.cutoff, self.limit), "subject_id"
        )
        return matched.select("row_id", "match_id", "match_score", "place")


def stream_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    against: str = defaults.SANCTIONS_COLLECTION,
    cutoff: float = CUTOFF,
    limit: int = MATCHES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Screen the names in incoming list rows against a collection and store all matches.

    The index is built once per call. Redelivered rows do not produce duplicate matches.
    """
    ws = Workspace(spark, data_dir, output_dir)
    screener = NameScreener(ws.statements(against), cutoff, limit)
    matches_table = ws.partitioned("screening/matches", ["batch"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = (str(batch_id),)
        if matches_table.exists():
            batch_df = batch_df.join(
                matches_table.read(F.col("batch") != partition[0]),
                "row_id",
                "left_anti",
            )
        matches_table.replace(
            screener.matches(batch_df).withColumn("batch", F.lit(partition[0])),
            [partition],
        )

    return update_table_from_stream(
        ws, "list_rows", process_batch, matches_table, files_per_batch
    ).drop("batch")
