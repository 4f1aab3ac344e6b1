"""Connected components by iterative graph contraction.

Each pass computes local components within every partition, contracts each node into one of the
local components it appears in, and continues with the edges between contracted nodes. The graph
shrinks by a constant factor per pass regardless of its diameter, and a high-degree node costs one
row per partition. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.joins import relabel
from riskgraph.storage.scratch import materialize, materialize_with_metrics

MAX_PASSES = 200

# Salting spreads a single node's edges over up to this many tasks.
HUB_SALT_BUCKETS = 4_096


class NotConvergedError(RuntimeError):
    """Raised when an iterative job reaches its pass limit, to avoid returning a partial result."""


def connected_components(
    pairs: DataFrame, max_passes: int = MAX_PASSES, edges_per_task: int | None = None
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, labeled by its smallest node.

    Self-loops and edges with a null endpoint are ignored. Spark sizes the partitions unless
    `edges_per_task` is given; larger partitions contract more of the graph in each pass.
    """
    edges = pairs.toDF("a", "b").where(F.col("a") != F.col("b"))
    id_type = dict(edges.dtypes)["a"]
    levels = []
    for level in range(max_passes):
        if level or edges_per_task:
            edges, edge_metrics = materialize_with_metrics(
                edges.distinct(), edges=F.count("*")
            )
        if edges_per_task:
            num_tasks = math.ceil(edge_metrics["edges"] / edges_per_task)
            partitioned = (
                edges.repartition(num_tasks, "a", _hub_salt())
                if num_tasks > 1
                else edges.coalesce(1)
            )
        else:
            partitioned = edges.hint("rebalance", "a")
        local_roots = partitioned.mapInArrow(
            _local_stars, f"node {id_type}, root {id_type}"
        )
        # Pick a root pseudo-randomly so that paths of ascending ids contract as fast as any other.
        # The smallest node is always its own root, so it ends up as the component label.
        assignments = local_roots.groupBy("node").agg(
            F.min_by("root", F.xxhash64("root", F.lit(level))).alias("component"),
            (F.min("root") != F.max("root")).alias("is_split"),
        )
        parents, split_metrics = materialize_with_metrics(
            assignments, splits=F.count_if("is_split")
        )
        levels.append(parents.drop("is_split"))
        if not split_metrics["splits"]:
            return _compose_levels(levels)
        edges = relabel(relabel(edges, levels[-1], "a"), levels[-1], "b").where(
            F.col("a") != F.col("b")
        )
    raise NotConvergedError(
        f"The components were not complete after {max_passes} passes."
    )


def _hub_salt() -> Column:
    return F.pmod(F.xxhash64("b"), F.lit(HUB_SALT_BUCKETS))


def _compose_levels(levels: list[DataFrame]) -> DataFrame:
    components = levels[-1]
    for parents in reversed(levels[:-1]):
        components = materialize(relabel(parents, components, "component"))
    return components


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the smallest node of its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, value_set=nodes).to_numpy(), 2)
    roots = merge_roots(np.arange(len(nodes), dtype=src.dtype), src, dst)
    yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each index points to the smallest in its tree."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
