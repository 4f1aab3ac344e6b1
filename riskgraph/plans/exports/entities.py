"""Export entities and statements to files, and import entity files as statements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.functions.facts import fact_prop, fact_value
from riskgraph.functions.ids import run_version
from riskgraph.functions.props import tidy_props
from riskgraph.functions.schemata import prop_type
from riskgraph.ontology import FILE_PROP_TYPES
from riskgraph.operators.consolidation import with_redundant_values
from riskgraph.operators.entities import (
    MergedStatements,
    build_entities,
    clash_issues,
    gather_facts,
    merge,
    with_dates,
)
from riskgraph.operators.joins import relabel
from riskgraph.operators.statements import deduplicate_by, with_previous_run
from riskgraph.plans.release.history import store_dated_runs
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.entity_files import (
    document_fields,
    from_documents,
    read_entity_files,
)
from riskgraph.sources.runs import in_runs
from riskgraph.storage.scratch import materialize, run_concurrently

# Statement file columns, in the tie-break order used to deduplicate statements.
STATEMENT_COLUMNS = (
    "dataset",
    "entity_id",
    "schema_name",
    "prop",
    "prop_value",
    "is_external",
    "original_value",
    "lang",
    "origin",
)


def unpivot_entities(entities: DataFrame) -> DataFrame:
    """Unpivot each entity into one statement per property value, plus an `id` statement."""
    props_with_id = F.array_append(
        "props", F.struct(F.lit("id").alias("prop"), F.array("entity_id").alias("vals"))
    )
    entity_cols = ["entity_id", "schema_name"]
    return (
        entities.withColumn("props", props_with_id)
        .select(*entity_cols, F.inline(tidy_props()), "first_seen")
        .select(
            *entity_cols,
            "prop",
            prop_type(FILE_PROP_TYPES).alias("prop_type"),
            F.explode("vals").alias("prop_value"),
            "first_seen",
        )
        .where(
            (F.col("prop_value") != "")
            | ((F.col("prop") == "id") & (F.col("entity_id") == ""))
        )
    )


def _merge_scope(
    ws: Workspace, scope: str, load_statements: Callable[[], DataFrame]
) -> MergedStatements:
    statements, clusters = run_concurrently(
        ws.spark, load_statements, lambda: ws.clusters
    )
    return merge(statements.withColumn("scope", F.lit(scope)), clusters, ["scope"])


def export_collection_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str = defaults.MAIN_COLLECTION,
) -> DataFrame:
    """Export the merged, consolidated entities of a collection or dataset, and read them back.

    In the file, an entity's `first_seen` and `last_change` are the earliest and latest `first_seen`
    of its statements.
    """
    ws = Workspace(spark, data_dir, output_dir)

    def build_merged_entities() -> tuple[MergedStatements, DataFrame]:
        merged = _merge_scope(ws, scope, partial(ws.statements, scope))
        return merged, build_entities(merged)

    (merged, entities), dated_statements = run_concurrently(
        spark, build_merged_entities, ws.archive(scope).dated
    )
    entities = with_dates(
        entities, dated_statements.where(~F.col("is_external")), merged.clusters
    )
    documents = entities.select(*document_fields())
    exported, _ = run_concurrently(
        spark,
        lambda: ws.export(f"exports/{scope}/entities", "json").write(documents),
        lambda: ws.log(f"export_{scope}", clash_issues(merged.clashes)),
    )
    return from_documents(exported).select(
        "entity_id",
        "schema_name",
        "caption",
        "props",
        "datasets",
        "referents",
        "is_target",
        "last_seen",
    )


def date_published_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str = defaults.MAIN_COLLECTION,
) -> DataFrame:
    """Export the entity file with each entity's `first_seen`, `last_change` and `last_seen`.

    Timestamped statements are stored per run, so each new run is computed incrementally from the
    previous stored run. The input can omit older runs and datasets that have no new run.
    """
    ws = Workspace(spark, data_dir, output_dir)
    leaf_datasets = ws.catalog.leaves(scope)
    dated_table = ws.partitioned("dated_statements")
    archive = ws.archive(scope).history().drop("original_value", "lang", "origin")

    def refresh_dated_statements() -> DataFrame:
        stored_runs = dated_table.manifest().select(
            "dataset", "version", F.lit(True).alias("is_stored")
        )
        runs = with_previous_run(archive).withColumn("version", run_version())
        runs = runs.join(stored_runs, ["dataset", "version"], "left")
        # Reprocess each dataset's latest run even if it is stored, as it may have gained rows.
        pending_runs = runs.where(
            F.col("is_stored").isNull() | F.col("next_run").isNull()
        )
        store_dated_runs(dated_table, in_runs(archive, pending_runs))
        latest_runs = dated_table.latest(F.col("dataset").isin(list(leaf_datasets)))
        return dated_table.read(latest_runs).where(~F.col("is_external"))

    merged = _merge_scope(ws, scope, refresh_dated_statements)
    documents = build_entities(merged).select(*document_fields())
    exported, _ = run_concurrently(
        spark,
        lambda: ws.export(f"exports/{scope}/entities", "json").write(documents),
        lambda: ws.log(f"export_{scope}", clash_issues(merged.clashes)),
    )
    return exported.select(
        F.col("id").alias("entity_id"), "first_seen", "last_change", "last_seen"
    )


def consolidate_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str = defaults.MAIN_COLLECTION,
) -> DataFrame:
    """Return the redundant names and dates that the entity export drops, each with a `reason`.

    The reason is `weak` for a name that a source marks as a weak alias, `case` for a
    case-insensitive duplicate, and `vague_date` for a date superseded by a more precise one.
    """
    ws = Workspace(spark, data_dir, output_dir)
    merged = _merge_scope(ws, scope, partial(ws.statements, scope))
    return (
        with_redundant_values(gather_facts(merged))
        .select("entity_id", F.explode("redundant").alias("reason", "facts"))
        .withColumn("fact", F.explode("facts"))
        .select("entity_id", fact_prop("fact"), fact_value("fact"), "reason")
        .toDF("entity_id", "prop", "prop_value", "reason")
    )


def dump_statement_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str = defaults.MAIN_COLLECTION,
    formats: Sequence[str] = ("csv", "json"),
    external: bool = True,
) -> DataFrame:
    """Export a scope's statements with canonical IDs in each format, and read the first back."""
    ws = Workspace(spark, data_dir, output_dir)
    statements, clusters = ws.statements_and_clusters(scope, external)
    deduplicated = deduplicate_by(statements, ["statement_id"], STATEMENT_COLUMNS)
    resolved = relabel(deduplicated, clusters, "entity_id", into="canonical_id")
    output_df = resolved.select("statement_id", "canonical_id", *STATEMENT_COLUMNS)
    if len(formats) > 1:
        output_df = materialize(output_df)
    tables = (ws.export(f"exports/{scope}/statements_{fmt}", fmt) for fmt in formats)
    return run_concurrently(
        spark, *(partial(table.write, output_df) for table in tables)
    )[0]


def import_entity_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Import the JSON Lines entity files at `files`, or else the latest release, as statements."""
    ws = Workspace(spark, data_dir, output_dir)
    if files:
        statements = unpivot_entities(read_entity_files(spark, files)).distinct()
    else:
        statements = unpivot_entities(ws.release())
    return ws.table("imported_statements").write(statements)
