"""Plain Parquet storage for complete dataset runs, indexed by a manifest table.

Rows are stored under `rows/dataset=.../run=...`, and `manifest` maps each dataset and run_at to its
`run` partition. Both are append-only and the manifest is written last, so an interrupted write has
no visible effect. Readers select runs from the manifest and join them to the rows, letting dynamic
partition pruning skip all other partitions. The list of runs is never held in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgraph.functions.ids import run_version
from riskgraph.storage.folders import Folder
from riskgraph.storage.formats import create_writer

RUN_KEY = ["dataset", "run_at"]

MANIFEST_SCHEMA = (
    "dataset string, run_at timestamp_ntz, run string, size bigint, attempt int"
)

# Sentinel `run` value for a run that has no stored partition.
NO_FOLDER = ""


class RunStore:
    """A single-writer store of runs. The schema must include `dataset` and `run_at`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return self.folder.exists("manifest")

    def runs(self) -> DataFrame:
        """Return each dataset and run_at with its latest attempt's `run` partition and `size`."""
        latest = F.max_by(F.struct("run", "size"), "attempt").alias("last")
        return (
            self._read("manifest", MANIFEST_SCHEMA)
            .groupBy(*RUN_KEY)
            .agg(latest)
            .select(*RUN_KEY, "last.*")
        )

    def scan(self, runs_df: DataFrame) -> DataFrame:
        """Read the given `run` partitions. Spark prunes the rest if it knows `runs_df` is small."""
        rows_df = self._read("rows", f"{self.schema}, run string")
        # Dynamic partition pruning requires a filter on `runs_df` that Spark considers selective.
        filtered_df = rows_df.join(
            runs_df.where(F.col("run") > NO_FOLDER), "run", "left_semi"
        )
        return filtered_df.select(*StructType.fromDDL(self.schema).names)

    def add(self, rows_df: DataFrame, runs_df: DataFrame) -> None:
        """Write runs, superseding any earlier attempts. A listed run may have no rows.

        `runs_df` provides each run's dataset, run_at and a `size` used to detect source changes.
        Rows are not shuffled, so each task writes one file per run it has rows for.
        """
        salted_hash = F.sha1(F.concat(F.lit(uuid.uuid4().hex), "dataset"))
        run_id = F.concat(run_version(), F.lit("-"), F.left(salted_hash, F.lit(16)))
        output_df = rows_df.select(
            *StructType.fromDDL(self.schema).names, run_id.alias("run")
        )
        writer = create_writer(output_df, "parquet").partitionBy("dataset", "run")
        writer.save(f"{self.folder.path}/rows", mode="append")

        last_attempt = 0
        if self.exists():
            last_attempt = (
                self._read("manifest", MANIFEST_SCHEMA).agg(F.max("attempt")).first()[0]
            )
        attempt = F.lit((last_attempt or 0) + 1).alias("attempt")
        manifest_df = runs_df.select(
            *RUN_KEY, run_id.alias("run"), F.col("size").cast("bigint"), attempt
        )
        manifest_df.repartition(1).write.parquet(
            f"{self.folder.path}/manifest", mode="append"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.folder.path}/{name}")
