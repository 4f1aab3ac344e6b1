"""Skew-tolerant ranking and window operations.

A plain window processes each group in a single task. These operators range-partition rows into
blocks instead, so a large group spans many blocks. Windows run within a block, and one summary row
per group and block carries counts and values across block boundaries. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName
from riskgraph.storage.scratch import materialize

BLOCK_COLUMN = "_block"

# Spark only pushes a top-N limit below the shuffle up to this N; larger limits are salted here.
WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
SALT_BUCKETS = 128

# New IDs are assigned in parallel across this many hash buckets to avoid a single-task window.
ID_BUCKETS = 1_024


def assign_ordered_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows and add a block ID that follows the sort order within each group."""
    blocks = df.repartitionByRange(*keys, *order_by)
    return materialize(blocks.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_previous(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's value within each group, or null for the group's first row."""
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    boundary_values = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.max_by(value, F.struct(*order_by)).alias("_last"))
        .select(
            *keys, BLOCK_COLUMN, F.lag("_last").over(group_window).alias("_carried")
        )
    )
    lagged = blocks.withColumns(
        {
            output_col: F.lag(value).over(block_window),
            "_no": F.row_number().over(block_window),
        }
    )
    previous = F.when(F.col("_no") == 1, F.col("_carried")).otherwise(F.col(output_col))
    return (
        lagged.join(boundary_values, [*keys, BLOCK_COLUMN])
        .withColumn(output_col, previous)
        .drop("_carried", "_no")
    )


def with_running_sum(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    `keys` may be more granular than the keys used to assign the blocks.
    """
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            BLOCK_COLUMN,
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_carried"),
        )
    )
    partial_sums = blocks.withColumn(output_col, F.sum(value).over(block_window))
    total = F.col(output_col) + F.col("_carried")
    return (
        partial_sums.join(offsets, [*keys, BLOCK_COLUMN])
        .withColumn(output_col, total)
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group using a single sort, and optionally the group size."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    blocks = materialize(
        sorted_df.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys)
    running_count = F.sum("_rows").over(group_window.orderBy(BLOCK_COLUMN))
    offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .withColumns(
            {
                "_offset": running_count - F.col("_last"),
                "_size": F.sum("_rows").over(group_window),
            }
        )
    )
    new_cols = [(F.col("_serial") + F.col("_offset")).alias(output_col)]
    if group_size_col:
        new_cols.append(F.col("_size").alias(group_size_col))
    return blocks.join(offsets, [*keys, BLOCK_COLUMN]).select(*df.columns, *new_cols)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, numbered from 1. No task gets a whole large group."""

    def take_top_n(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(output_col, row_number).where(
            F.col(output_col) <= limit
        )

    if limit > WINDOW_GROUP_LIMIT_THRESHOLD:
        df = take_top_n(df, *keys, F.pmod(F.hash(*df.columns), F.lit(SALT_BUCKETS)))
    return take_top_n(df, *keys)


def top(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, output_col: str
) -> DataFrame:
    """Return the global top `limit` rows, numbered from 1. Only those rows enter the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn(output_col, row_number)


def with_unused_ids(
    df: DataFrame, existing_df: DataFrame, id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Assign deterministic IDs greater than every ID in `existing_df`."""
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    bucket = F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn(id_col, (row_number - 1) * ID_BUCKETS + bucket + (max_id + 1))


def mark_most_frequent(
    counts: DataFrame, group_col: str, item_col: str, per_mille: Column
) -> DataFrame:
    """Add `is_stop`, flagging the top `per_mille` thousandths of each group's items by `holders`.

    The number of flagged items is rounded down, and ties are broken by ascending item value.
    """
    ranked = with_row_number(
        counts, [group_col], [F.desc("holders"), item_col], "_rank", "_items"
    )
    is_stop = F.col("_rank") * 1000 <= F.col("_items") * per_mille
    return ranked.withColumn("is_stop", is_stop).drop("_rank", "_items")
