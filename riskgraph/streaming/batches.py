"""Helpers for processing a file stream in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS, stream_table
from riskgraph.storage.scratch import materialize, scratch_scope
from riskgraph.storage.tables import PartitionedTable, Table

BatchHandler = Callable[[DataFrame, int], None]


def run_batches(
    ws: Workspace,
    source: str,
    update: BatchHandler,
    path: str,
    files_per_batch: int | None = None,
) -> None:
    """Run `update` on each micro-batch of source files added since the last call.

    The checkpoint is stored next to the output path. After a restart, the interrupted batch is
    replayed with the same batch ID, so `update` must be idempotent.
    """
    query = (
        stream_table(ws.spark, ws.data_dir, source, files_per_batch)
        .writeStream.foreachBatch(partial(_process_batch, ws, update))
        .option("checkpointLocation", f"{path}_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_table_from_stream(
    ws: Workspace,
    source: str,
    update: BatchHandler,
    target: Table | PartitionedTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending batches and read `target`, creating it empty if there is no input yet."""
    run_batches(ws, source, update, target.folder.path, files_per_batch)
    if not target.exists():
        _process_batch(ws, update, no_rows(ws, source), -1)
    return target.read()


def no_rows(ws: Workspace, source: str) -> DataFrame:
    return ws.spark.createDataFrame([], SCHEMAS[source]).limit(0)


def _process_batch(
    ws: Workspace, update: BatchHandler, batch: DataFrame, number: int
) -> None:
    with scratch_scope(ws.spark):
        update(materialize(batch, reader=ws.spark, compact=True), number)
