"""Helpers for joining large, possibly skewed DataFrames to lookup tables with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.storage.scratch import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 18


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions.

    AQE only does so if both sides come directly from a shuffle. A lookup table just aggregated by
    the join keys would reuse its partitioning, so a no-op expression on the keys forces a shuffle.
    """
    reshuffled = lookup.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(reshuffled, list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose keys appear in `other`, which may contain duplicates."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose keys do not appear in `other`."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, *keys: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where any key may be in `lookup_keys` and rows where none is.

    Neither output is shuffled, so a join that changes few rows can skip the rest. Membership is
    tested with a Bloom filter: a very large key set adds false positives to the first output, but
    there are no false negatives. `lookup_keys` must have one column, of the same type as `keys`.
    """
    word_index, mask = _bloom_word_and_mask(F.col("key"))
    bloom_filter = materialize(
        lookup_keys.toDF("key")
        .groupBy(word_index)
        .agg(F.bit_or(mask))
        .toDF("word", "bits")
    )
    joined, might_match = df, F.lit(False)
    for i, key in enumerate(keys):
        (word_index, mask), column_names = _bloom_word_and_mask(key), (
            f"_word{i}",
            f"_bits{i}",
        )
        joined = joined.join(
            F.broadcast(bloom_filter.toDF(*column_names)),
            word_index == F.col(column_names[0]),
            "left",
        )
        might_match |= key.isNotNull() & mask.bitwiseAND(
            F.col(column_names[1])
        ).eqNullSafe(mask)
    return tuple(
        joined.where(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (52, 58)
    )
    return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1), first_bit.bitwiseOR(second_bit)


def over_all_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Fix the partition count for CPU-bound comparisons, which Spark would coalesce by size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def relabel(
    df: DataFrame, mapping: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Remap `column` using a two-column (old, new) mapping. Unmapped values are unchanged."""
    joined = df.join(mapping.toDF(column, "_label"), column, "left")
    relabeled = joined.withColumn(into or column, F.coalesce("_label", column))
    return relabeled.select(*dict.fromkeys([*df.columns, into or column]))
