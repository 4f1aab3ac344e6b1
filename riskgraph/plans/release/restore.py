"""Restore point-in-time snapshots of a collection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import format_run_version
from riskgraph.functions.lists import collect_sorted
from riskgraph.operators.entities import (
    MergedStatements,
    has_any_risk_topic,
    aggregate_entities,
    build_entities,
    merge,
    value_for_props,
    value_for_type,
)
from riskgraph.operators.judgements import cluster_map, judgements_as_of
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.entity_files import document_fields
from riskgraph.sources.statement_archive import StatementArchive
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import run_concurrently


def merge_as_of(
    archive: StatementArchive, judgements: DataFrame, as_of: str, external: bool = False
) -> MergedStatements:
    """Merge entities from each dataset's latest run up to `as_of`, using judgements made by then.

    The `scope` column is set to `as_of`. Later runs and judgements do not affect the result.
    """
    statements, clusters = run_concurrently(
        judgements.sparkSession,
        archive.until(as_of).current,
        lambda: cluster_map(judgements_as_of(judgements, as_of)),
    )
    if not external:
        statements = statements.where(~F.col("is_external"))
    return merge(statements.withColumn("scope", F.lit(as_of)), clusters, ["scope"])


def outline_entities(merged: MergedStatements) -> DataFrame:
    """Summarise the names, target status and outgoing links of each entity from `merge_as_of`."""
    entities = aggregate_entities(
        merged.statements,
        by=["scope"],
        caption=F.min(value_for_props("name")),
        is_target=has_any_risk_topic(),
        names=collect_sorted(value_for_type("name")),
        links=collect_sorted(value_for_type("entity")),
        datasets=collect_sorted("dataset"),
        last_seen=F.max("run_at"),
    )
    return entities.select(
        F.col("scope").cast("timestamp_ntz").alias("as_of"),
        "entity_id",
        "schema_name",
        F.coalesce("caption", "schema_name").alias("caption"),
        "is_target",
        "names",
        "links",
        "datasets",
        "last_seen",
    )


def restore_collection_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str = defaults.MAIN_COLLECTION,
    moments: Sequence[str] = defaults.RESTORE_TIMESTAMPS,
    external: bool = False,
) -> DataFrame:
    """Rebuild past snapshots of a collection or dataset, showing who was listed and merged in each.

    `moments` are timestamps or version names, such as 20250623T021500. The collection's current
    leaf datasets are used, and crawled runs are treated the same as input runs. Full entities are
    written under `restored` without validation or consolidation; the archive and releases are not
    modified.
    """
    if not moments:
        raise ValueError("Name at least one time or version to restore.")
    ws = Workspace(spark, data_dir, output_dir)
    archive = ws.archive(scope)
    judgements = spark.read.schema(SCHEMAS["judgements"]).parquet(
        f"{data_dir}/judgements.parquet"
    )

    def restore_snapshot(as_of: str) -> DataFrame:
        merged = merge_as_of(archive, judgements, as_of, external)
        documents = build_entities(merged, consolidate=False).select(*document_fields())
        ws.export(f"restored/{scope}/{format_run_version(as_of)}", "json").write(
            documents
        )
        return outline_entities(merged)

    timestamps = sorted(
        {datetime.fromisoformat(as_of).isoformat() for as_of in moments}
    )
    summaries = run_concurrently(
        spark, *(partial(restore_snapshot, as_of) for as_of in timestamps)
    )
    return reduce(DataFrame.unionByName, summaries)
