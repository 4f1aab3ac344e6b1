"""Streaming state stored as plain Parquet, tagged with a `batch` ID and hash-bucketed by key.

Each batch is append-only and depends only on earlier batches. A batch replayed after a restart
therefore appends the same rows again, which leaves the resulting state unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgraph.storage.folders import Folder

NUM_BUCKETS = 16


def append_batch(df: DataFrame, path: str, key: str, batch_id: int) -> None:
    bucketed_df = df.withColumns(
        {"batch": F.lit(batch_id), "bucket": _hash_bucket(key)}
    )
    bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
        path, mode="append"
    )


def read_batches(
    template_df: DataFrame, path: str, before: int | None = None
) -> DataFrame:
    """Read all batches, or those `before` an ID, as the template columns, `batch` and `bucket`."""
    spark = template_df.sparkSession
    schema = StructType(list(template_df.schema)).add("batch", "integer")
    if not Folder(spark, path).exists(""):
        return (
            template_df.limit(0)
            .withColumn("batch", F.lit(0))
            .withColumn("bucket", F.lit(0))
        )
    state_df = spark.read.schema(schema.add("bucket", "integer")).parquet(path)
    return state_df if before is None else state_df.where(F.col("batch") < before)


def with_keys(state_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the state rows whose key is in `keys_df`, pruning the buckets that cannot match."""
    buckets = keys_df.agg(F.collect_set(_hash_bucket(key))).first()[0]
    return state_df.where(F.col("bucket").isin(buckets)).join(
        keys_df.select(key), key, "left_semi"
    )


def newest(state_df: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, by batch ID."""
    row = F.struct(*state_df.drop(key, "batch", "bucket").columns)
    return (
        state_df.groupBy(key)
        .agg(F.max_by(row, "batch").alias("row"))
        .select(key, "row.*")
    )


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int")
