"""Streaming jobs that compute deltas and publish releases for runs arriving in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.functions.ids import run_version
from riskgraph.ontology import STATEMENT_PROP_TYPES
from riskgraph.operators.entities import build_entities, merge
from riskgraph.operators.statements import FACT_COLUMNS, with_previous_run
from riskgraph.plans.release.deltas import entity_delta, entity_state
from riskgraph.plans.release.history import store_dated_runs
from riskgraph.plans.release.publish import (
    BULKY_FILES,
    DEFAULT_EXPORTS,
    Archive,
    entity_export,
    release_index,
    validate,
    with_status,
)
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently
from riskgraph.storage.tables import Partition
from riskgraph.streaming.batches import update_table_from_stream

STATEMENTS = "history/statements"
DELTAS = "history/deltas"
LATEST = "history/latest"
ARRIVED_PATH = "releases/arrived"

DELTA_COUNT_COLUMNS = ("added", "modified", "deleted")


def run_deltas(statements: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the entities added, modified or deleted in each run relative to the previous run.

    `runs` is the output of `with_previous_run`. Content is compared using an order-independent
    128-bit checksum, which avoids collecting each entity's statements.
    """
    facts = (
        statements.where(~F.col("is_external"))
        .select("dataset", "run_at", *FACT_COLUMNS)
        .distinct()
    )
    checksum = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *FACT_COLUMNS)) for seed in (1, 2))
    )
    checksums = facts.groupBy("dataset", "run_at", "entity_id").agg(
        checksum.alias("content")
    )
    null = F.lit(None)
    stacked = F.stack(F.lit(2), "run_at", "content", null, "next_run", null, "content")
    current, previous = F.col("now"), F.col("before")
    op = F.when(previous.isNull(), "ADD").when(current.isNull(), "DEL").otherwise("MOD")
    return (
        checksums.join(runs, ["dataset", "run_at"])
        .select("dataset", "entity_id", stacked.alias("run", "now", "before"))
        .where(F.col("run").isNotNull())
        .groupBy("dataset", F.col("run").alias("run_at"), "entity_id")
        .agg(F.max(current).alias("now"), F.max(previous).alias("before"))
        .where(~current.eqNullSafe(previous))
        .select("dataset", "run_at", "entity_id", op.alias("op"))
    )


def stream_release_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Record the entities added, modified and deleted by each incoming run.

    A run may arrive late or span several batches, so each batch reprocesses the earliest affected
    run and those after it. Stored statements include first_seen, and the `history/latest` table
    tracks each dataset's latest run.
    """
    ws = Workspace(spark, data_dir, output_dir)
    statements_table = ws.partitioned(STATEMENTS)
    deltas_table = ws.partitioned(DELTAS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updated_runs = store_dated_runs(statements_table, batch_df)
        min_versions = dict(reversed(updated_runs))
        baseline_runs = statements_table.latest(
            F.col("version") < map_lookup("dataset", min_versions)
        )
        statements = statements_table.read([*baseline_runs, *updated_runs])
        runs = materialize(with_previous_run(statements))
        changes = run_deltas(statements, runs).withColumn("version", run_version())
        deltas_table.replace(
            changes.where(F.col("version") >= map_lookup("dataset", min_versions)),
            updated_runs,
        )
        latest_runs = runs.where(F.col("next_run").isNull()).select("dataset", "run_at")
        ws.table(LATEST).upsert(latest_runs, "dataset")

    return update_table_from_stream(
        ws, "statements", process_batch, deltas_table, files_per_batch
    ).drop("version")


def publish_runs(
    archive: Archive,
    statements: DataFrame,
    releases: list[Partition],
    datasets: DataFrame,
    clusters: DataFrame,
) -> None:
    """Validate and publish `releases`, a sorted list of each dataset's runs from some version on.

    Each run is processed as a separate scope, so a backlog of many runs per dataset takes the same
    number of Spark jobs as a single run.
    """
    spark = archive.ws.spark
    index_table = archive.files("index")
    run_scope = F.concat_ws(" ", "version", "dataset").alias("scope")
    partition_columns = {
        "version": F.substring_index("scope", " ", 1),
        "scope": F.substr("scope", F.instr("scope", " ") + 1),
    }

    def write_output(name: str, df: DataFrame) -> None:
        output_df = df.withColumns(partition_columns)
        archive.files(name).replace(
            output_df, releases, rebalance=name not in BULKY_FILES
        )

    internal_statements = statements.where(~F.col("is_external")).select("*", run_scope)
    incoming_runs = statements.select(
        run_scope, "dataset", "version", "run_at"
    ).distinct()
    dataset_configs = datasets.select("dataset", "is_disabled", "assertions")
    runs, merged = run_concurrently(
        spark,
        lambda: materialize(incoming_runs.join(dataset_configs, "dataset")),
        lambda: merge(internal_statements, clusters, ["scope"], reused=True),
    )
    issues = validate(merged, runs)
    runs = materialize(with_status(runs, issues))
    valid_runs = runs.where(F.col("status") == "published")

    # Link each valid run to the previous valid run, which may come from an earlier batch.
    last_published = archive.published_before(dict(reversed(releases)))
    valid_versions = valid_runs.select("dataset", "version", "run_at")
    if last_published:
        previous_df = index_table.read(last_published.items()).withColumnRenamed(
            "scope", "dataset"
        )
        valid_versions = valid_versions.unionByName(
            previous_df.select(*valid_versions.columns)
        )
    run_window = Window.partitionBy("dataset").orderBy("run_at")
    run_lineage = valid_versions.select(
        run_scope,
        "dataset",
        F.lag("version").over(run_window).alias("previous_version"),
        F.lag("run_at").over(run_window).alias("previous_run"),
    )
    valid_entities = build_entities(merged).join(valid_runs, "scope", "left_semi")
    run_lineage, entities = run_concurrently(
        spark,
        partial(materialize, run_lineage),
        partial(materialize, valid_entities, compact=True),
    )

    def read_previous_state() -> DataFrame:
        return (
            archive.files("state")
            .read([*last_published.items(), *releases])
            .withColumnsRenamed({"scope": "dataset", "version": "previous_version"})
            .join(run_lineage, ["dataset", "previous_version"])
        )

    def compute_delta() -> DataFrame:
        """Compute entity deltas. First versions have no baseline, so they skip the state join."""
        state = read_previous_state()
        subsequent_runs = run_lineage.dropna(subset="previous_version")
        subsequent_df, initial_df = (
            entities.join(subsequent_runs, "scope", how) for how in ("semi", "anti")
        )
        return entity_delta(state, subsequent_df).unionByName(
            entity_delta(state.limit(0), initial_df)
        )

    def write_export(name: str) -> None:
        if name == "delta":
            write_output("state", entity_state(entities))
            write_output(name, compute_delta())
        else:
            write_output(
                name,
                entity_export(name, entities, archive.ws.catalog, STATEMENT_PROP_TYPES),
            )

    export_tasks = (partial(write_export, name) for name in DEFAULT_EXPORTS)
    run_concurrently(spark, partial(write_output, "issues", issues), *export_tasks)

    # The index counts changes in the source data, even those that consolidation hides.
    current = F.col("stated")
    previous = F.col("before")
    previous_df = read_previous_state().select(
        "scope", "entity_id", current.alias("before")
    )
    count_conditions = zip(
        DELTA_COUNT_COLUMNS, (previous.isNull(), previous != current, current.isNull())
    )
    change_counts = (
        entity_state(entities)
        .join(previous_df, ["scope", "entity_id"], "full")
        .groupBy("scope")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in count_conditions)
        )
    )
    delta_stats = (
        run_lineage.select("scope", "previous_run")
        .join(change_counts, "scope", "left")
        .fillna(0)
    )
    index_df = release_index(
        runs,
        internal_statements.join(valid_runs, "scope", "left_semi"),
        entities,
        issues,
    )
    write_output("index", index_df.join(delta_stats, "scope", "left").drop("dataset"))

    # Only valid runs have state, and each has at least one entity, so its partition is non-empty.
    state_partitions = archive.files("state").partitions(releases)
    published = {release for release in releases if state_partitions[release]["folder"]}
    archive.mark_published(published, withdrawn=set(releases) - published)


def stream_publish_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and publish each incoming run of the datasets in the catalog.

    For a failed or disabled run, only the issues and index are written, and the last published
    version stays current. Deltas are relative to the previous published run. When more rows arrive
    for a run, it and all later runs are revalidated. Output files match `run_dataset_release`.
    """
    ws = Workspace(spark, data_dir, output_dir)
    archive = Archive(ws)
    statements_table = ws.partitioned(ARRIVED_PATH)
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{data_dir}/datasets.parquet"
    )
    clusters, catalog = run_concurrently(spark, lambda: ws.clusters, lambda: ws.catalog)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        catalogued_df = batch_df.where(F.col("dataset").isin(list(catalog.entries)))
        updated_runs = store_dated_runs(
            statements_table, catalogued_df.drop("original_value", "lang", "origin")
        )
        publish_runs(
            archive,
            statements_table.read(updated_runs),
            updated_runs,
            datasets,
            clusters,
        )

    index_df = update_table_from_stream(
        ws, "statements", process_batch, archive.files("index"), files_per_batch
    )
    latest_versions = archive.latest.read().select(
        "scope", F.col("version").alias("latest_version")
    )
    return index_df.join(latest_versions, "scope", "left").select(
        F.col("scope").alias("dataset"),
        "run_at",
        "status",
        "entity_count",
        "target_count",
        "statement_count",
        F.col("version").eqNullSafe(F.col("latest_version")).alias("is_latest"),
        "previous_run",
        *DELTA_COUNT_COLUMNS,
    )
