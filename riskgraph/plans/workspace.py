"""Access to the input and output tables of a job run."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.clock import format_run_version
from riskgraph.functions.lookups import Lookups
from riskgraph.operators.entities import MergedStatements, canonicalize, merge
from riskgraph.operators.judgements import cluster_map, record
from riskgraph.operators.name_sounds import phrase_table
from riskgraph.operators.statements import FACT_COLUMNS, to_run_statements
from riskgraph.session import apply_defaults
from riskgraph.sources import runs
from riskgraph.sources.config import Catalog, config_rows, load_lookups
from riskgraph.sources.files import latest_files
from riskgraph.sources.statement_archive import StatementArchive
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.exports import Export
from riskgraph.storage.folders import Folder
from riskgraph.storage.scratch import get_checkpoint_dir, run_concurrently
from riskgraph.storage.tables import PartitionedTable, Table

RUN_COLUMNS = ("dataset", "version")

CLUSTERS_TABLE = "clusters"


class IngestResult(NamedTuple):
    """The output of ingesting a source: the job's result, its statements and its issues."""

    result: DataFrame
    statements: DataFrame
    issues: DataFrame | None = None


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows, for change detection."""
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    return str(df.agg(checksum).first()[0])


def _matches_run(run_at: str, datasets: Sequence[str] | None) -> Column:
    matches_version = F.col("version") == format_run_version(run_at)
    return (
        matches_version
        if datasets is None
        else matches_version & F.col("dataset").isin(list(datasets))
    )


class Workspace:
    """The input tables under `data_dir` and the output tables under `output_dir`.

    If `output_dir` is not set, output goes to a new subdirectory of the shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.is_reusable = bool(output_dir)
        self.output_dir = str(
            output_dir
            or f"{get_checkpoint_dir(spark)}/riskgraph-output-{uuid.uuid4().hex}"
        )

    @cached_property
    def catalog(self) -> Catalog:
        datasets = self.spark.read.schema(SCHEMAS["datasets"]).parquet(
            f"{self.data_dir}/datasets.parquet"
        )
        return Catalog(config_rows(datasets.drop("assertions")))

    @cached_property
    def lookups(self) -> Lookups:
        lookup_rules = self.spark.read.schema(SCHEMAS["lookup_rules"]).parquet(
            f"{self.data_dir}/lookup_rules.parquet"
        )
        return load_lookups(lookup_rules)

    @cached_property
    def clusters(self) -> DataFrame:
        """The mapping from entity_id to canonical_id.

        The stored mapping is reused if its fingerprint matches the current input judgements.
        """
        stored = self._if_current(self.table(CLUSTERS_TABLE))
        judgements = self.spark.read.schema(SCHEMAS["judgements"]).parquet(
            f"{self.data_dir}/judgements.parquet"
        )
        if stored is None:
            return cluster_map(judgements)
        return stored.select("entity_id", "canonical_id")

    @cached_property
    def judgements_fingerprint(self) -> str:
        judgements = self.spark.read.schema(SCHEMAS["judgements"]).parquet(
            f"{self.data_dir}/judgements.parquet"
        )
        return compute_fingerprint(judgements)

    def _if_current(self, table: Table) -> DataFrame | None:
        is_current = (
            table.exists() and table.fingerprint() == self.judgements_fingerprint
        )
        return table.read() if is_current else None

    def revised_judgements(self) -> DataFrame:
        """Return the stored judgements, which accumulate changes across jobs.

        Falls back to the input judgements if nothing is stored or the input has since changed.
        """
        stored = self._if_current(self.table("judgements"))
        judgements = self.spark.read.schema(SCHEMAS["judgements"]).parquet(
            f"{self.data_dir}/judgements.parquet"
        )
        return judgements if stored is None else stored

    def revise_judgements(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the stored judgements and write the result as a new version."""
        revised = transform(self.revised_judgements())
        return self.table("judgements").write(revised, self.judgements_fingerprint)

    def record_decisions(
        self, decisions: DataFrame, decided_by: str, as_of: str
    ) -> DataFrame:
        """Upsert merges or suggestions into the stored judgements."""
        return self.revise_judgements(
            lambda stored: record(stored, decisions, decided_by, as_of)
        )

    def phrases(self, path: str | None = None) -> DataFrame:
        """Load phrases and symbols from `path`, falling back to `data_dir`, then the defaults."""
        if path is None and not Folder(self.spark, self.data_dir).exists(
            "phrases.parquet"
        ):
            return phrase_table(self.spark)
        reader = self.spark.read.schema("phrase string, symbol string")
        return reader.parquet(path or f"{self.data_dir}/phrases.parquet")

    def archive(self, scope: str | None = None) -> StatementArchive:
        """Open the archive of input and crawled runs, optionally for one dataset or collection."""
        archive_dir = f"{self.output_dir}/archive"
        full_archive = StatementArchive.open(
            self.spark, self.data_dir, archive_dir, self.is_reusable
        )
        return (
            full_archive
            if scope is None
            else full_archive.of(self.catalog.leaves(scope))
        )

    def statements(self, scope: str | None = None, external: bool = False) -> DataFrame:
        """Return the current statements, optionally for one dataset or collection."""
        current = self.archive(scope).current()
        return current if external else current.where(~F.col("is_external"))

    def statements_and_clusters(
        self, scope: str | None = None, external: bool = False
    ) -> Sequence[DataFrame]:
        return run_concurrently(
            self.spark, partial(self.statements, scope, external), lambda: self.clusters
        )

    def canonical(self, scope: str | None = None, external: bool = False) -> DataFrame:
        """Return the current statements with all IDs canonicalized."""
        return canonicalize(*self.statements_and_clusters(scope, external))

    def merged(
        self, scope: str | None = None, external: bool = False
    ) -> MergedStatements:
        """Return the merged entities built from the current statements."""
        return merge(*self.statements_and_clusters(scope, external))

    def release(self) -> DataFrame:
        """Return the entities in the latest release."""
        releases = self.spark.read.schema(SCHEMAS["entity_releases"]).parquet(
            f"{self.data_dir}/entity_releases.parquet"
        )
        return runs.get_release_entities(releases, runs.release_dates(releases, 1)[0])

    def files(self, dataset: str) -> DataFrame:
        source_files = self.spark.read.schema(SCHEMAS["source_files"]).parquet(
            f"{self.data_dir}/source_files.parquet"
        )
        return latest_files(source_files, dataset)

    def table(self, name: str, file_format: str = "parquet") -> Table:
        return Table(self.spark, f"{self.output_dir}/{name}", file_format)

    def export(self, name: str, file_format: str) -> Export:
        return Export(self.spark, f"{self.output_dir}/{name}", file_format)

    def partitioned(
        self,
        name: str,
        partition_cols: Sequence[str] = RUN_COLUMNS,
        file_format: str = "parquet",
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.output_dir}/{name}", partition_cols, file_format
        )

    def log(self, job: str, issues: DataFrame) -> DataFrame:
        """Overwrite a job's issue log."""
        return self.table(f"issues/{job}").write(issues)

    def replace_run(
        self,
        name: str,
        df: DataFrame,
        run_at: str,
        datasets: Sequence[str] | None = None,
    ) -> None:
        """Write a run's rows, overwriting only the partitions from earlier attempts at that run."""
        table = self.partitioned(name)
        versioned = df.withColumn("version", F.lit(format_run_version(run_at)))
        table.replace(versioned, table.partitions(_matches_run(run_at, datasets)))

    def stored_run(
        self, name: str, run_at: str, datasets: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows that `replace_run` wrote for a run."""
        return (
            self.partitioned(name).read(_matches_run(run_at, datasets)).drop("version")
        )

    def store(
        self,
        job: str,
        ingested: IngestResult,
        run_at: str,
        datasets: Sequence[str] | None = None,
        dry_run: bool = False,
    ) -> DataFrame:
        """Write the statements and issues of a run, and return its result."""
        outputs = {}
        if not dry_run:
            outputs[f"statements/{job}"] = to_run_statements(
                ingested.statements, run_at
            )
        if ingested.issues is not None:
            outputs[f"issues/{job}"] = ingested.issues
        run_concurrently(
            self.spark,
            *(
                partial(self.replace_run, name, df, run_at, datasets)
                for name, df in outputs.items()
            ),
        )
        return ingested.result

    def store_values(
        self, job: str, ingested: IngestResult, run_at: str, dataset: str
    ) -> DataFrame:
        """Write a run of one dataset and read back its property values, excluding `id` statements."""
        self.store(job, ingested, run_at, [dataset])
        stored = self.stored_run(f"statements/{job}", run_at, [dataset])
        return stored.where(F.col("prop") != "id").select(*FACT_COLUMNS)
