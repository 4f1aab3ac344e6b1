"""Build the index of all datasets and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.functions.ids import run_version
from riskgraph.functions.lists import collect_sorted
from riskgraph.functions.schemata import common_schema
from riskgraph.ontology import RISK_TOPICS
from riskgraph.operators.joins import relabel
from riskgraph.operators.ordering import top_per_group
from riskgraph.operators.reachability import spread
from riskgraph.plans.release.publish import Archive
from riskgraph.plans.workspace import Workspace
from riskgraph.session import apply_defaults
from riskgraph.sources.config import Catalog
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently

MAX_LISTED_VERSIONS = 100

SIZE_COLUMNS = ["statement_count", "entity_count", "target_count"]


def collection_leaves(datasets: DataFrame) -> DataFrame:
    """Return one row per collection and reachable `leaf` dataset, with its minimum depth."""
    collections = datasets.where(F.col("kind") == "collection")
    dataset = F.col("dataset")
    reachable = spread(
        collections.select(
            dataset.alias("node"), dataset.alias("label"), F.lit(0).alias("cost")
        ),
        collections.select(
            dataset.alias("source"),
            F.explode("children").alias("target"),
            F.lit(1).alias("step"),
        ),
    )
    leaves = datasets.where(F.col("kind") != "collection").select(dataset.alias("node"))
    return reachable.join(leaves, "node", "left_semi").select(
        F.col("label").alias("collection_name"),
        F.col("node").alias("leaf"),
        F.col("cost").cast("int").alias("depth"),
    )


def statement_counts(statements: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the distinct statements in each scope.

    Statements are pre-aggregated by the set of datasets that contain them, so the large table is
    shuffled once rather than once per collection.
    """
    scopes = F.flatten(F.array_compact(F.transform("datasets", catalog.scopes)))
    return (
        statements.groupBy("statement_id")
        .agg(collect_sorted("dataset").alias("datasets"))
        .groupBy("datasets")
        .count()
        .withColumn("scope", F.explode(F.array_distinct(scopes)))
        .groupBy("scope")
        .agg(F.sum("count").alias("statement_count"))
    )


def entity_counts(
    statements: DataFrame, clusters: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count the merged entities and targets in each scope.

    To limit shuffling, entities are pre-aggregated by their set of (dataset, schema, risk flag).
    """
    is_risk = (F.col("prop") == "topics") & F.col("prop_value").isin(*RISK_TOPICS)
    entity_attrs = statements.select(
        "entity_id", "dataset", "schema_name", is_risk.alias("is_risk")
    )
    pattern_counts = (
        relabel(entity_attrs.distinct(), clusters, "entity_id")
        .groupBy("entity_id")
        .agg(
            collect_sorted(F.struct("dataset", "schema_name", "is_risk")).alias(
                "pattern"
            )
        )
        .groupBy("pattern")
        .count()
    )
    return (
        pattern_counts.select("*", F.inline("pattern"))
        .withColumn("scope", F.explode(catalog.scopes()))
        .groupBy("scope", "pattern", "count")
        .agg(
            F.collect_set("schema_name").alias("declared"),
            F.bool_or("is_risk").alias("is_risk"),
        )
        .where(common_schema("declared").isNotNull())
        .groupBy("scope")
        .agg(
            F.sum("count").alias("entity_count"),
            F.sum(F.when(F.col("is_risk"), F.col("count")).otherwise(0)).alias(
                "target_count"
            ),
        )
    )


def run_summaries(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the run count, last update time and latest `versions` for each scope."""
    runs = history.select("dataset", "run_at").distinct()
    runs = materialize(runs.withColumn("scope", F.explode(catalog.scopes())))
    latest_runs = top_per_group(
        runs, ["scope"], [F.desc("run_at"), "dataset"], MAX_LISTED_VERSIONS, "place"
    )
    versions = latest_runs.groupBy("scope").agg(
        F.reverse(collect_sorted(run_version())).alias("versions")
    )
    totals = runs.groupBy("scope").agg(
        F.count("*").alias("run_count"), F.max("run_at").alias("updated_at")
    )
    return totals.join(versions, "scope")


def published_details(archive: Archive) -> list[DataFrame]:
    """Return each scope's last release attempt `issues` and live release `files`, if available."""
    details = []
    if archive.files("index").exists():
        attempts = archive.files("index").read().groupBy("scope")
        details.append(attempts.agg(F.max_by("issues", "version").alias("issues")))
    if live_versions := archive.in_service().items():
        files = collect_sorted(F.struct("name", "path", "size", "checksum")).alias(
            "files"
        )
        details.append(archive.list_files(live_versions).groupBy("scope").agg(files))
    return details


def expand_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested collections to the datasets they contain."""
    apply_defaults(spark)
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{data_dir}/datasets.parquet"
    )
    return collection_leaves(datasets)


def release_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an index document per dataset and a catalogue per collection, and return their counts.

    If releases have been published to the output directory, their issues and files are included.
    """
    ws = Workspace(spark, data_dir, output_dir)
    catalog = ws.catalog
    all_statements = ws.archive().history()
    statements, clusters, runs = run_concurrently(
        spark,
        ws.statements,
        lambda: ws.clusters,
        lambda: run_summaries(all_statements, catalog),
    )
    source_counts = {name: len(catalog.leaves(name)) for name in catalog.entries}
    entries = (
        spark.read.schema(SCHEMAS["datasets"])
        .parquet(f"{data_dir}/datasets.parquet")
        .select("dataset", "title", "kind", "publisher")
    )
    entries = entries.withColumn(
        "source_count", map_lookup("dataset", source_counts, "bigint")
    )
    for summary in (
        runs,
        statement_counts(statements, catalog),
        entity_counts(statements, clusters, catalog),
        *published_details(Archive(ws)),
    ):
        entries = entries.join(
            summary.withColumnRenamed("scope", "dataset"), "dataset", "left"
        )
    index = ws.export("catalog/index", "json").write(
        entries.fillna(0, ["run_count", *SIZE_COLUMNS])
    )

    sorted_entries = F.array_sort(
        F.collect_list("entry"),
        lambda a, b: F.when(a["dataset"] < b["dataset"], -1).otherwise(1),
    )
    members = (
        index.select(
            F.explode(catalog.scopes()).alias("scope"), F.struct("*").alias("entry")
        )
        .groupBy(F.col("scope").alias("dataset"))
        .agg(sorted_entries.alias("datasets"))
    )
    collections = index.where(F.col("kind") == "collection").join(
        members, "dataset", "left"
    )
    ws.export("catalog/collections", "json").write(collections)
    return index.select(
        "dataset",
        "title",
        "kind",
        "source_count",
        "run_count",
        "updated_at",
        *SIZE_COLUMNS,
    )
