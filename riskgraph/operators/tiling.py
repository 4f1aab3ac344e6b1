"""Tiled self-join for jobs that need pairwise comparison of the rows within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.joins import skew_aware_join, over_all_tasks
from riskgraph.storage.scratch import materialize

TILE_ROWS = 256


def matching_pairs(
    df: DataFrame, keys: Sequence[str], condition: Column, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return row pairs within each group that satisfy `condition` on the structs `a` and `b`.

    Single-row groups are dropped first. Large groups are split into tiles of bounded size that are
    compared in separate tasks, and pairs are filtered in the task that generates them.
    """
    df = materialize(df)
    group_sizes = df.groupBy(*keys).count().where(F.col("count") > 1)
    tiled = skew_aware_join(df, group_sizes, keys).select(
        *keys,
        F.struct(*(name for name in df.columns if name not in keys)).alias("row"),
        F.ceil(F.col("count") / tile_rows).alias("tiles"),
    )
    tiled = materialize(tiled)
    tile_id = F.pmod(F.xxhash64("row"), "tiles")
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = tiled.select(
        *keys,
        F.col("row").alias("a"),
        tile_id.alias("tile_a"),
        all_tile_ids.alias("tile_b"),
    )
    right = tiled.select(
        *keys,
        F.col("row").alias("b"),
        all_tile_ids.alias("tile_a"),
        tile_id.alias("tile_b"),
    )
    join_keys = [*keys, "tile_a", "tile_b"]
    pairs = over_all_tasks(left, *join_keys).join(right.hint("merge"), join_keys)
    return pairs.where(condition).select(*keys, "a", "b")
