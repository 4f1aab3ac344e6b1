"""Exact string similarity join based on edit distance.

If two strings are at most k edits apart and one is split into k + 1 segments, at least one segment
occurs unchanged, and at nearly the same position, in the other (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Only strings that share a segment therefore need to be compared. With that
segment removed they are still at most k edits apart, so a very frequent segment, such as a common
given name, is removed and the rule applied recursively. No match is missed, and large blocks are
split instead of being cross joined.

Rows are small but CPU-intensive, so tasks are sized by counted work rather than by bytes. Within a
block, a character bitmask filter prunes pairs before the edit distance is computed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.text import similarity
from riskgraph.storage.scratch import materialize, materialize_with_metrics

# A block is split further while it needs more than this many comparisons per string. The limit
# scales with the replication caused by earlier splits, because similar strings stay in the same
# block however often it is split. As a result, splitting never costs more than comparing would.
COMPARISONS_PER_TEXT = 48

# Approximate number of pairs per tile, the unit in which a block is compared.
PAIRS_PER_TILE = 4_000_000

# Approximate workload per task: pairs compared, rows sorted for the comparison, or rows split.
PAIRS_PER_TASK = 50_000_000
ROWS_PER_TASK = 1_000_000
CUTS_PER_TASK = 50_000

# Columns holding the two halves of a string's character bitmask.
MASK_COLUMNS = ("low_bits", "high_bits")

# Similarities are rounded to six decimals, so a slightly smaller one still meets the threshold.
ROUNDING_TOLERANCE = 1e-6


def similar_texts(
    queries: DataFrame,
    listed: DataFrame,
    threshold: float,
    comparisons_per_text: float = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return all (`query`, `listed`) string pairs whose `similarity` is at least `threshold`.

    Each input must have a single column of distinct strings.
    """
    if not ROUNDING_TOLERANCE < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    rows = _length_blocks(
        _with_masks(queries), _with_masks(listed), threshold - ROUNDING_TOLERANCE
    )
    rows = materialize(rows)
    is_oversized = F.col("is_crowded")
    num_rows = F.col("m") + F.col("n")
    num_pairs = F.col("m").cast("double") * F.col("n")
    small_blocks, tasks = [], 0
    while True:
        blocks, metrics = materialize_with_metrics(
            _shared_blocks(rows, comparisons_per_text),
            crowded=F.sum(F.when(is_oversized, num_rows)),
            tasks=F.sum(
                F.when(
                    ~is_oversized, num_pairs / PAIRS_PER_TASK + num_rows / ROWS_PER_TASK
                )
            ),
        )
        small_blocks.append(rows.join(blocks.where(~is_oversized), "block"))
        tasks += metrics["tasks"] or 0
        if not metrics["crowded"]:
            break
        oversized = rows.join(blocks.where(is_oversized), "block", "left_semi")
        rows = materialize(
            _split_blocks_by_segment(
                _repartition_for_tasks(
                    oversized, metrics["crowded"] / CUTS_PER_TASK, "text"
                )
            )
        )

    # Materialize the pairs, or Spark pushes the full edit distance down into the block join.
    candidates = materialize(
        _near_pairs(reduce(DataFrame.unionByName, small_blocks), tasks).distinct()
    )
    scored = candidates.withColumn("similarity", similarity("query", "listed"))
    return scored.where(F.col("similarity") >= threshold)


def _repartition_for_tasks(rows: DataFrame, tasks: float, *keys: str) -> DataFrame:
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(default_parallelism, round(tasks)), *keys)


def _with_masks(texts: DataFrame) -> DataFrame:
    """Add a 128-bit mask to each `text`, hashing each occurrence of each character to one bit.

    An edit removes at most one occurrence, so it clears at most one bit.
    """

    def hash_to_bit(character: Column, index: Column) -> Column:
        occurrence = index - F.call_function(
            "array_position", F.col("characters"), character
        )
        return F.hash(character, occurrence).bitwiseAND(127)

    def build_mask(half: int) -> Column:
        positions = F.filter(
            "places", lambda position: F.shiftright(position, 6) == half
        )
        zero, one = (F.lit(number).cast("bigint") for number in (0, 1))
        bits = F.transform(
            positions, lambda position: F.call_function("shiftleft", one, position % 64)
        )
        return F.aggregate(bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return (
        _repartition_for_tasks(texts.toDF("text"), 1, "text")
        .withColumn("characters", F.sort_array(F.split("text", "")))
        .withColumn("places", F.transform("characters", hash_to_bit))
        .select(
            "text",
            *(build_mask(half).alias(name) for half, name in enumerate(MASK_COLUMNS)),
        )
    )


def _near_pairs(rows: DataFrame, tasks: float) -> DataFrame:
    """Return the (`query`, `listed`) pairs in each block that are at most `edits` apart.

    The larger side of a block is hash-partitioned into tiles; the smaller is replicated to each.
    """
    num_queries = F.col("m")
    num_listed = F.col("n")
    max_edits = F.col("edits")
    num_tiles = F.ceil(num_queries.cast("double") * num_listed / PAIRS_PER_TILE)
    hashed_tile = F.array(F.pmod(F.xxhash64("text"), num_tiles))
    all_tiles = F.sequence(F.lit(0), num_tiles - 1)
    tile = F.explode(
        F.when(F.col("is_query") == (num_queries >= num_listed), hashed_tile).otherwise(
            all_tiles
        )
    ).alias("tile")

    def build_join_side(
        name: str, condition: Column, *extra_columns: Column
    ) -> DataFrame:
        masks = (F.col(mask).alias(f"{name}_{mask}") for mask in MASK_COLUMNS)
        tiled = rows.where(condition).select(
            "block", tile, F.col("text").alias(name), *masks, *extra_columns
        )
        return _repartition_for_tasks(tiled, tasks, "block", "tile")

    def count_missing_bits(source: str, target: str) -> Column:
        return sum(
            F.bit_count(
                F.col(f"{source}_{mask}").bitwiseAND(F.bitwise_not(f"{target}_{mask}"))
            )
            for mask in MASK_COLUMNS
        )

    queries = build_join_side("query", F.col("is_query"), max_edits)
    listed = build_join_side("listed", ~F.col("is_query"))
    is_within_distance = F.when(
        (count_missing_bits("query", "listed") <= max_edits)
        & (count_missing_bits("listed", "query") <= max_edits),
        F.call_function("levenshtein", F.col("query"), F.col("listed"), max_edits) >= 0,
    )
    pairs = queries.join(listed.hint("merge"), ["block", "tile"])
    return pairs.where(is_within_distance).select("query", "listed")


def _length_blocks(
    queries: DataFrame, listed: DataFrame, threshold: float
) -> DataFrame:
    """Block listed strings by length, adding each query to every block of a compatible length."""
    lengths = F.sequence(
        F.ceil(F.length("text") * threshold), F.floor(F.length("text") / threshold)
    )
    rows = queries.select(
        F.lit(True).alias("is_query"), "*", F.explode(lengths).alias("block")
    ).unionByName(
        listed.select(
            F.lit(False).alias("is_query"),
            "*",
            F.length("text").cast("bigint").alias("block"),
        )
    )
    block = F.col("block")
    return rows.select(
        "*",
        F.col("text").alias("rest"),
        F.lit(1.0).alias("copies"),
        block.cast("int").alias("size"),
        (F.floor(block / threshold) - block).cast("int").alias("edits"),
    )


def _shared_blocks(rows: DataFrame, comparisons_per_text: float) -> DataFrame:
    sizes = rows.groupBy("block").agg(
        F.count_if("is_query").alias("m"),
        F.count_if(~F.col("is_query")).alias("n"),
        F.max("copies").alias("copies"),
        F.bool_and(F.col("size") > F.col("edits")).alias("can_cut"),
    )
    num_queries, num_listed = F.col("m"), F.col("n")
    is_oversized = (
        F.col("can_cut")
        & (
            num_queries.cast("double") * num_listed
            > comparisons_per_text * F.col("copies") * (num_queries + num_listed)
        )
    ).alias("is_crowded")
    return sizes.where((num_queries > 0) & (num_listed > 0)).select(
        "block", "m", "n", is_oversized
    )


def _split_blocks_by_segment(rows: DataFrame) -> DataFrame:
    """Assign each string to a sub-block per candidate segment, removing that segment from `rest`.

    `size` is the length of `rest` for the listed strings. In a query, segment i is shifted by at
    most i edits before it, and must leave at most `edits - i` edits after it.
    """
    i = F.col("i")
    size = F.col("size")
    max_edits = F.col("edits")
    segments = rows.select(
        "*", F.explode(F.sequence(F.lit(0), "edits")).alias("i")
    ).withColumns(
        {
            "start": F.call_function(
                "div", i.cast("bigint") * size, max_edits + 1
            ).cast("int"),
            "end": F.call_function(
                "div", (i + 1).cast("bigint") * size, max_edits + 1
            ).cast("int"),
            "least_shift": F.greatest(-i, F.length("rest") - size - (max_edits - i)),
            "most_shift": F.least("i", F.length("rest") - size + (max_edits - i)),
        }
    )
    shifts = F.explode(
        F.when(F.col("is_query"), F.sequence("least_shift", "most_shift")).otherwise(
            F.array(F.lit(0))
        )
    ).alias("shift")
    start = F.col("start")
    shift = F.col("shift")
    end = F.col("end")
    return (
        segments.where(F.col("least_shift") <= F.col("most_shift"))
        .select("*", shifts)
        .where((start + shift >= 0) & (end + shift <= F.length("rest")))
        .select(
            "is_query",
            "text",
            *MASK_COLUMNS,
            F.xxhash64(
                "block", "i", F.substr("rest", start + shift + 1, end - start)
            ).alias("block"),
            F.concat(
                F.left("rest", start + shift), F.substr("rest", end + shift + 1)
            ).alias("rest"),
            (F.col("copies") * (max_edits + 1) * (max_edits / 2 + 1)).alias("copies"),
            (size - (end - start)).alias("size"),
            "edits",
        )
        .distinct()
    )
