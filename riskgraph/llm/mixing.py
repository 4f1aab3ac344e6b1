"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its
documents are counted by exact length. Most of the remainder is allocated proportionally across
lengths, and a bounded knapsack over the counts fills what is left. Finally, the allocated number
of documents of each length is sampled by seeded hash. The solver only ever gathers aggregated
counts, never documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riskgraph.llm.corpus import other_columns
from riskgraph.operators.joins import skew_aware_join
from riskgraph.storage.scratch import materialize

# Tokens of each budget reserved for the knapsack solver. Budgets up to this size are fit optimally.
KNAPSACK_TOKENS = 1 << 16

# Documents of the same source and length are ranked within 2**LANE_BITS hash buckets (`lane`).
LANE_BITS = 8


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of `copies` in the mix, plus its source's `source_size` and `target`.

    `docs` must have `doc_id`, `source` and `size` (in tokens). `weight_fn` adds a `weight` column
    to a DataFrame of the distinct `source` values. The budget, `budget_share` of all tokens, is
    split across sources by weight. Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed to the other sources.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or
    non-positive size get zero copies. Duplicate rows count as separate documents. The result is
    deterministic for the same rows and seed, regardless of partitioning. Documents are never
    split, so one far larger than its source's target is excluded. Empty input returns no rows.
    """
    keyed_df = docs.select(
        F.struct(*other_columns(docs, "source_size", "target", "copies")).alias("row"),
        # Wrap the join key in a struct to make the comparison null-safe.
        F.struct(F.col("source").alias("source")).alias("key"),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).withColumn("lane", F.shiftright("draw", 64 - LANE_BITS))
    buckets_df = materialize(keyed_df.groupBy("key", "size", "lane").count())
    quotas_df = _quotas(
        buckets_df, _targets(buckets_df, weight_fn, budget_share, max_epochs), seed
    )

    # Allocate each length's quota to its buckets in hash order.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("key", "size").orderBy("lane")
    )
    buckets_df = buckets_df.join(quotas_df, ["key", "size"]).withColumn(
        "drawn", F.col("drawn") - cumulative_count + F.col("count")
    )
    fields = keyed_df.schema["row"].dataType.fields
    tiebreakers = [
        F.col("row")[field.name]
        for field in fields
        if isinstance(field.dataType, AtomicType)
    ]
    rank = F.row_number().over(
        Window.partitionBy("key", "size", "lane").orderBy("draw", *tiebreakers)
    )
    copies = F.col("epochs") + (rank <= F.col("drawn")).cast("int")
    return keyed_df.join(materialize(buckets_df), ["key", "size", "lane"]).select(
        "row.*",
        "source_size",
        "target",
        (copies * F.sign("size")).cast("int").alias("copies"),
    )


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and add a zero-based `copy` index."""
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed_df.where(F.col("copies") > 0).select(
        *other_columns(mixed_df, "copy"), copy_index.alias("copy")
    )


def _targets(
    buckets_df: DataFrame, weight_fn: Callable, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until no new source is capped."""
    sizes_df = buckets_df.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weights_df = (
        weight_fn(sizes_df.select("key.source"))
        .groupBy(F.struct("source").alias("key"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    sources_df = materialize(
        sizes_df.join(weights_df, "key", "left").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        )
    )
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (budget_share * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources_df.withColumn(
                "target", F.least(weight * tokens_per_weight, cap)
            ).drop("weight")
        tokens_per_weight = next_tokens_per_weight


def _quotas(buckets_df: DataFrame, targets_df: DataFrame, seed: int) -> DataFrame:
    """Compute full `epochs` and the number of extra documents (`drawn`) per source and size."""
    passthrough_cols = ["key", "size", "source_size", "target"]

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        source_size, target = (
            histogram[name][0].as_py() for name in ("source_size", "target")
        )
        epochs, remainder = divmod(round(target), max(source_size, 1))
        sample_counts = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
        )
        columns = {name: histogram[name] for name in passthrough_cols}
        return pa.table(
            {
                **columns,
                "epochs": np.full(len(sample_counts), epochs),
                "drawn": sample_counts,
            }
        )

    histogram_df = buckets_df.groupBy("key", "size").agg(F.sum("count").alias("count"))
    histogram_df = skew_aware_join(histogram_df, targets_df, ["key"])
    schema = (
        histogram_df.select(*passthrough_cols)
        .schema.add("epochs", "long")
        .add("drawn", "long")
    )
    return histogram_df.groupBy("key").applyInArrow(compute_source_quotas, schema)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length (sorted descending) to select to approximate `budget`."""
    selected = np.zeros_like(counts)
    fraction = max(budget - KNAPSACK_TOKENS, 0) / max(lengths @ counts, 1)
    carry = 0.0
    for idx in np.flatnonzero(lengths):
        # Carry the rounding remainder to the next length so that rare lengths are sampled too.
        carry += fraction * lengths[idx] * counts[idx]
        selected[idx] = min(carry // lengths[idx], counts[idx])
        carry -= selected[idx] * lengths[idx]
    return selected + _nearest_subset_sum(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def _nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum for the counts totaling closest to `budget`; ties go to the lower total."""
    # Binary splitting: items of 1, 2, 4, ... documents of one length can represent any count.
    items = [
        (idx, min(1 << power, counts[idx] - (1 << power) + 1))
        for idx in np.flatnonzero((lengths > 0) & (lengths < 2 * budget))
        for power in range(int(counts[idx]).bit_length())
    ]
    items = [items[i] for i in np.random.default_rng(seed).permutation(len(items))]
    length_gcd = math.gcd(*(lengths[idx] for idx, _ in items)) or 1
    item_sizes = [lengths[idx] * n_docs // length_gcd for idx, n_docs in items]
    target_sum = math.ceil(budget / length_gcd - 0.5)
    # Record the item that first reached each sum. Sums of twice the budget or more never beat 0.
    backpointers = np.full(2 * budget // length_gcd + 1, -1, np.int32)
    backpointers[0] = len(items)
    for item_idx, item_size in enumerate(item_sizes):
        if backpointers[target_sum] >= 0:
            break
        backpointers[item_size:][
            (backpointers[:-item_size] >= 0) & (backpointers[item_size:] < 0)
        ] = item_idx
    reachable_sums = np.flatnonzero(backpointers >= 0)
    total = reachable_sums[np.abs(reachable_sums * length_gcd - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        idx, n_docs = items[backpointers[total]]
        selected[idx] += n_docs
        total -= item_sizes[backpointers[total]]
    return selected
