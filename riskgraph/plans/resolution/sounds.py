"""Build the phonetic and symbol name index and measure its effect on blocking recall."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.schemata import compatible, is_a
from riskgraph.operators.blocking import (
    build_index,
    build_postings,
    name_sound_tokens,
    within_clusters,
)
from riskgraph.operators.entities import aggregate_entities
from riskgraph.operators.token_join import count_pairs
from riskgraph.plans.workspace import Workspace
from riskgraph.storage.scratch import materialize, run_concurrently


def recall_by_fields(
    base_postings: DataFrame,
    phonetic_postings: DataFrame,
    entities: DataFrame,
    clusters: DataFrame,
) -> DataFrame:
    """Compute recall of known duplicate pairs with and without phonetic and symbol tokens.

    Recall is reported for `all` base fields and for `names` alone, which simulates a list that
    provides only names. Pairs are counted by equivalence class rather than enumerated.
    """
    postings = within_clusters(base_postings.unionByName(phonetic_postings), clusters)
    cluster_sizes = entities.join(clusters, "entity_id").groupBy("canonical_id").count()
    true_pair_count = (
        cluster_sizes.agg(
            F.zeroifnull(F.sum(F.col("count") * (F.col("count") - 1)))
        ).first()[0]
        // 2
    )
    is_phonetic_or_symbol = F.col("field").isin("ph", "sy")
    is_name = F.col("field").isin("name", "np")

    def compute_recall(fields: str, with_sounds: bool) -> DataFrame:
        is_included = F.when(is_phonetic_or_symbol, with_sounds).otherwise(
            is_name | F.lit(fields == "all")
        )
        return count_pairs(
            postings.where(is_included).drop("field"), compatible
        ).select(
            F.lit(fields).alias("fields"),
            F.lit(with_sounds).alias("with_sounds"),
            F.lit(true_pair_count).cast("bigint").alias("true_pairs"),
            F.col("pairs").alias("found_pairs"),
            F.try_divide("pairs", F.lit(true_pair_count)).alias("pair_recall"),
        )

    tasks = (
        partial(compute_recall, fields, enabled)
        for fields in ("all", "names")
        for enabled in (False, True)
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(base_postings.sparkSession, *tasks)
    )


def _measure_phonetic_recall(
    ws: Workspace, statements: DataFrame, phonetic_postings: DataFrame
) -> DataFrame:
    base_postings, clusters = run_concurrently(
        ws.spark, lambda: build_postings(statements), lambda: ws.clusters
    )
    return recall_by_fields(
        base_postings,
        phonetic_postings,
        aggregate_entities(statements).where(is_a("Thing")),
        clusters,
    )


def index_name_sounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    phrases: str | None = None,
) -> DataFrame:
    """Index names by phonetic code and symbol to match transliterated and abbreviated variants.

    `phrases` is the path to a Parquet table mapping phrases to symbols. Stop-token removal and
    weighting follow `blocking_index`. The recall gain from the two fields is written to
    `index/sound_gain`. Enable them in duplicate search and screening with the `sounds` option.
    """
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.statements()
    index = build_index(name_sound_tokens(statements, ws.phrases(phrases)))
    postings = ws.table("index/sounds").write(index.postings)
    ws.table("index/sound_gain").write(
        _measure_phonetic_recall(ws, statements, postings)
    )
    return postings.select("entity_id", "token", "field", "weight")


def name_sound_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    phrases: str | None = None,
) -> DataFrame:
    """Measure the recall gain on confirmed duplicates from adding phonetic and symbol tokens."""
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.statements()
    index = build_index(name_sound_tokens(statements, ws.phrases(phrases)))
    return _measure_phonetic_recall(ws, statements, materialize(index.postings))
