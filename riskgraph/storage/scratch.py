"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also
has accurate size statistics, which Spark uses to decide whether to broadcast it in later joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskgraph.storage.folders import TemporaryFolder
from riskgraph.storage.formats import COMPACT_PARQUET_OPTIONS

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, defaulting to a temp directory in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskgraph-"))
    return sc.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, as long-running streams must."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using the `reader` session if given.

    Setting `compact` uses stronger compression, which saves space but takes slightly longer.
    """
    spark = reader or frame.sparkSession
    folder = _scoped_folder.get() or _get_session_folder(
        spark, get_checkpoint_dir(spark)
    )
    return _write_and_reload(
        frame, folder, spark, **(COMPACT_PARQUET_OPTIONS if compact else {})
    )


@contextmanager
def materialized_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame and delete its files on exit.

    Any results that depend on it must be written inside the context.
    """
    folder = TemporaryFolder(frame.sparkSession, get_checkpoint_dir(frame.sparkSession))
    try:
        yield _write_and_reload(frame, folder, frame.sparkSession)
    finally:
        folder.remove()


def _write_and_reload(
    frame: DataFrame, folder: TemporaryFolder, spark: SparkSession, **options: str
) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    writer = frame.write.options(**options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
