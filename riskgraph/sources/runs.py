"""Select runs from the statement archive and releases from the entity files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.storage.scratch import materialize

# Maximum number of runs to inline in the scan filter. Above this, a semi join is used instead.
MAX_LISTED_RUNS = 500


def recent_runs(statements: DataFrame, count: int = 1) -> DataFrame:
    """Return each dataset's latest `count` runs as dataset, run_at and age (0 for the latest)."""
    if count == 1:
        latest_df = statements.groupBy("dataset").agg(F.max("run_at").alias("run_at"))
        return latest_df.withColumn("age", F.lit(0))
    runs_df = statements.select("dataset", "run_at").distinct()
    return with_run_age(runs_df).where(F.col("age") < count)


def with_run_age(runs_df: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("dataset").orderBy(F.desc("run_at"))
    return runs_df.withColumn("age", F.row_number().over(recency_window) - 1)


def in_runs(statements: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Filter statements to the given runs.

    A small set of runs is inlined as a literal filter, so predicate pushdown skips the files and
    row groups of all other runs.
    """
    run_keys_df = runs_df.select("dataset", F.col("run_at").cast("string"))
    run_keys = run_keys_df.limit(MAX_LISTED_RUNS + 1).collect()
    if len(run_keys) > MAX_LISTED_RUNS:
        filtered_df = statements.join(
            materialize(runs_df), ["dataset", "run_at"], "left_semi"
        )
        return filtered_df.select(*statements.columns)
    if not run_keys:
        return statements.limit(0)
    times_by_dataset: dict[str, list[str]] = {}
    for dataset, run_at in run_keys:
        times_by_dataset.setdefault(dataset, []).append(run_at)
    all_times = [
        F.lit(time).cast("timestamp_ntz")
        for time in sorted({key[1] for key in run_keys})
    ]
    dataset_times = map_lookup("dataset", times_by_dataset, "array<timestamp_ntz>")
    return statements.where(F.col("run_at").isin(*all_times)).where(
        F.array_contains(dataset_times, F.col("run_at"))
    )


def current(statements: DataFrame) -> DataFrame:
    """Return the statements from each dataset's latest run."""
    return in_runs(statements, recent_runs(statements))


def release_dates(
    releases_df: DataFrame, count: int, until: str | None = None
) -> list[str | None]:
    """Return the latest `count` release dates, newest first, padded with None if too few exist."""
    if until:
        releases_df = releases_df.where(
            F.col("release_date") <= F.lit(until).cast("date")
        )
    dates_df = (
        releases_df.select("release_date").distinct().orderBy(F.desc("release_date"))
    )
    dates = [row["release_date"].isoformat() for row in dates_df.limit(count).collect()]
    return dates + [None] * (count - len(dates))


def get_release_entities(releases_df: DataFrame, date: str | None) -> DataFrame:
    """Return the entities of one release. `scope` identifies the graph their ids belong to."""
    entities_df = releases_df.where(F.col("release_date") == F.lit(date).cast("date"))
    return entities_df.withColumnRenamed("release_date", "scope")
