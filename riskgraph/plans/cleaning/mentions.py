"""Classify free-text cells using match rules derived from entity names in the graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.text import present
from riskgraph.operators.entities import has_any_risk_topic, aggregate_entities
from riskgraph.operators.joins import skew_aware_join, semi_join
from riskgraph.operators.substring_join import winning_rules
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently


def name_rules(statements: DataFrame, min_length: int) -> DataFrame:
    """Build a `contains` rule per target name, ranked by longest name, then smallest entity ID."""
    targets = aggregate_entities(statements, is_target=has_any_risk_topic()).where(
        F.col("is_target")
    )
    names = (
        statements.where(F.col("prop_type") == "name")
        .select("entity_id", F.lower(present("prop_value")).alias("match_text"))
        .where(F.length("match_text") >= min_length)
        .distinct()
    )
    precedence = F.struct(-F.length("match_text"), "entity_id", "match_text").alias(
        "rule_id"
    )
    rules = semi_join(names, targets, "entity_id")
    return rules.select(precedence, "match_text", F.lit(True).alias("lowercase"))


def find_target_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = ("aliases", "parties", "notes"),
    min_length: int = 10,
) -> DataFrame:
    """Find cells in incoming lists that contain a target's name as a substring.

    Every target name of at least `min_length` characters becomes a rule, so the rule count grows
    with the graph. Matching is case-insensitive. Each matched cell is returned with its longest
    matching name, that name's entity ID and the total number of target names it contains.
    """
    ws = Workspace(spark, data_dir, output_dir)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    raw_cells = list_rows.unpivot("row_id", list(columns), "cell", "text")
    normalized_cells = raw_cells.withColumn("text", present("text"))
    cells, rules = run_concurrently(
        spark,
        lambda: materialize(normalized_cells.dropna().distinct()),
        lambda: materialize(name_rules(ws.statements(), min_length)),
    )
    return skew_aware_join(cells, winning_rules(cells, rules), ["text"]).select(
        "row_id",
        "cell",
        "rule_id.entity_id",
        F.col("rule_id.match_text").alias("name"),
        F.col("rules").alias("mentions"),
    )
