"""A unified view of all dataset runs, combining the input table (`given`) with crawled runs.

Jobs select runs from the manifest DataFrame and scan only those runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph.operators.joins import skew_aware_join
from riskgraph.operators.statements import first_seen_by_run, with_previous_run
from riskgraph.sources.runs import current, in_runs, with_run_age
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.folders import Folder
from riskgraph.storage.runs import NO_FOLDER, RUN_KEY, RunStore
from riskgraph.storage.scratch import materialize

STATEMENT_KEY = ["dataset", "statement_id"]

CRAWLED_SCHEMA = f"{SCHEMAS['statements']}, first_seen timestamp_ntz"
DATES_SCHEMA = """
    dataset string, statement_id string, run_at timestamp_ntz, is_external boolean,
    first_seen timestamp_ntz
"""


@dataclass(frozen=True)
class StatementArchive:
    """Runs matching a filter condition. A crawled run overrides an input run with the same key."""

    given: DataFrame
    crawled: RunStore
    dates: RunStore | None
    """Optional cache of the first_seen values computed for input runs."""
    condition: Column

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        archive_dir: str,
        cache_dates: bool = True,
    ) -> StatementArchive:
        """Open the archive. The statements table is optional if `data_dir` has raw source files."""
        crawled = RunStore(spark, f"{archive_dir}/statements", CRAWLED_SCHEMA)
        input_folder = Folder(spark, data_dir)
        if not input_folder.exists("statements.parquet") and input_folder.exists(
            "source_files.parquet"
        ):
            input_df = spark.createDataFrame([], SCHEMAS["statements"]).limit(0)
        else:
            reader = spark.read.schema(SCHEMAS["statements"])
            input_df = reader.parquet(f"{data_dir}/statements.parquet")
        dates = (
            RunStore(spark, f"{archive_dir}/first_seen", DATES_SCHEMA)
            if cache_dates
            else None
        )
        return cls(input_df, crawled, dates, F.lit(True))

    def where(self, condition: Column) -> StatementArchive:
        """Return the archive with an additional filter on dataset and run_at."""
        return replace(self, condition=self.condition & condition)

    def of(self, datasets: Sequence[str] | None) -> StatementArchive:
        return (
            self
            if datasets is None
            else self.where(F.col("dataset").isin(list(datasets)))
        )

    def until(self, timestamp: str) -> StatementArchive:
        """Return the archive as of the given timestamp."""
        return self.where(F.col("run_at") <= F.lit(timestamp).cast("timestamp_ntz"))

    def runs(self) -> DataFrame:
        """Return each dataset and run_at with its row count (`size`) and `run` folder, if any."""
        input_df = (
            self.given.where(self.condition)
            .groupBy(*RUN_KEY)
            .agg(F.count("*").alias("size"))
        )
        crawled_df = self.crawled.runs().where(self.condition)
        input_only_df = input_df.join(crawled_df, RUN_KEY, "left_anti").withColumn(
            "run", F.lit(NO_FOLDER)
        )
        return input_only_df.unionByName(crawled_df)

    def history(self) -> DataFrame:
        """Return the statements from all runs."""
        if not self.crawled.exists():
            return self.given.where(self.condition)
        return self.scan(materialize(self.runs()))

    def current(self) -> DataFrame:
        """Return the statements from each dataset's latest run."""
        if not self.crawled.exists():
            return current(self.history())
        return self.scan(
            materialize(with_run_age(self.runs()).where(F.col("age") == 0))
        )

    def scan(self, runs_df: DataFrame) -> DataFrame:
        """Read the statements for a subset of the rows returned by `runs()`."""
        return self._scan_given(runs_df).unionByName(
            self.crawled.scan(runs_df).drop("first_seen")
        )

    def dated(self) -> DataFrame:
        """Return the current statements with their `first_seen` timestamp.

        Crawled runs already store first_seen. Input runs carry it forward from the previous run,
        so two runs are read. Older runs are read only once, to backfill values not yet cached.
        """
        runs_df = materialize(self._runs_to_date())
        latest_df = runs_df.where(F.col("age") == 0)
        age = F.col("age")
        undated_df = runs_df.where(~F.col("is_dated"))
        baseline_df = runs_df.where(F.col("is_dated") & (age > 0))

        occurrence_cols = [*STATEMENT_KEY, "run_at", "is_external"]
        previous_df = self.crawled.scan(baseline_df).select(
            *occurrence_cols, "first_seen"
        )
        if self.dates:
            cached_runs_df = baseline_df.where(F.col("run") == NO_FOLDER).select(
                F.col("dates").alias("run")
            )
            previous_df = previous_df.unionByName(self.dates.scan(cached_runs_df))
        occurrences_df = self._scan_given(undated_df).select(*occurrence_cols)
        occurrences_df = occurrences_df.unionByName(
            previous_df, allowMissingColumns=True
        )
        # Cache the previous run too, since the latest run may grow and need recomputing.
        target_runs_df = undated_df.where(age <= (1 if self.dates else 0))
        dates_df = first_seen_by_run(
            occurrences_df, with_previous_run(runs_df), "is_external"
        )
        dates_df = materialize(dates_df.join(target_runs_df, RUN_KEY, "left_semi"))
        if self.dates and not target_runs_df.isEmpty():
            self.dates.add(dates_df, target_runs_df)

        dates_df = dates_df.where(F.col("next_run").isNull()).select(
            *STATEMENT_KEY, "first_seen"
        )
        input_df = skew_aware_join(self._scan_given(latest_df), dates_df, STATEMENT_KEY)
        return self.crawled.scan(latest_df).unionByName(input_df)

    def _scan_given(self, runs_df: DataFrame) -> DataFrame:
        return in_runs(
            self.given.where(self.condition), runs_df.where(F.col("run") == NO_FOLDER)
        )

    def _runs_to_date(self) -> DataFrame:
        """Return each dataset's runs with `age`, back to the most recent one with `is_dated` set.

        Cached `dates` are valid if the run's size is unchanged or the run is no longer in the
        input table.
        """
        runs_df = self.runs()
        dataset_window = Window.partitionBy("dataset")
        is_dated = F.col("run") != NO_FOLDER
        if self.dates:
            runs_df = (
                runs_df.join(
                    self.dates.runs().toDF(*RUN_KEY, "dates", "dated_size"),
                    RUN_KEY,
                    "full",
                )
                .withColumn(
                    "newest",
                    F.max(F.nvl2("run", "run_at", F.lit(None))).over(dataset_window),
                )
                .where(F.col("run_at") <= F.col("newest"))
                .fillna({"run": NO_FOLDER})
            )
            is_cache_valid = F.coalesce("size", "dated_size") == F.col("dated_size")
            is_dated |= (F.col("age") > 0) & is_cache_valid.eqNullSafe(True)
        cutoff_age = F.min(F.when(F.col("is_dated"), F.col("age"))).over(dataset_window)
        ranked_df = (
            with_run_age(runs_df)
            .withColumn("is_dated", is_dated)
            .withColumn("oldest", cutoff_age)
        )
        return ranked_df.where(F.col("age") <= F.coalesce("oldest", "age"))
