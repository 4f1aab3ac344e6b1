"""Near-duplicate embedding detection with random-hyperplane locality-sensitive hashing (LSH).

Two vectors at angle a lie on the same side of a random hyperplane with probability 1 - a/pi
(Charikar, 2002). Each hash table buckets a vector by the signs of a few random projections.
Candidates that share a bucket are verified by exact cosine similarity, and the resulting links
form connected components. Links are then counted per component without materializing an edge list.

Real embeddings cluster in narrow cones, where non-duplicates often collide. The LSH parameters are
therefore tuned on the pairwise angles of a bounded sample: the more false positives are expected,
the more hyperplanes each table uses, and the more tables are needed to maintain recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import slices
from riskgraph.llm.tiles import (
    BLOCK_ROWS,
    block_load,
    components_within_groups,
    map_tiles,
    open_tiles,
    tile_bounds,
)
from riskgraph.operators.joins import skew_aware_join
from riskgraph.storage.scratch import materialize, materialize_with_metrics

# Each table has about 2**EXTRA_BITS buckets per vector, which keeps random collisions rare.
EXTRA_BITS = 6
MIN_BITS, MAX_BITS = 8, 40
MAX_TABLES = 256

# High collision estimates can raise the hyperplanes per table up to what fits in a bucket ID.
COLLISION_ESTIMATE_BITS = 62

# Limits on the sample used to tune the LSH parameters, in vectors and in total elements.
SAMPLE_ROWS = 1000
SAMPLE_VALUES = 1 << 22

MAX_VALUES_PER_BATCH = 1 << 21

# For tiles with at least this many rows, matrix multiplication is faster than per-pair comparison.
MATRIX_ROWS = 12


@dataclass(frozen=True)
class HashTables:
    """An LSH index of `tables` hash tables, each using `bits` seeded random hyperplanes."""

    bits: int
    tables: int
    seed: int = 0

    def codes(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors' bucket IDs for each table, salted so tables do not share IDs."""
        rng = np.random.default_rng([self.seed, matrix.shape[1]])
        for _ in range(self.tables):
            sign_bits = matrix @ rng.standard_normal((matrix.shape[1], self.bits)) > 0
            yield sign_bits @ (1 << np.arange(self.bits)) ^ rng.integers(1 << 63)

    def postings(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and `table`, adding its `bucket` and dropping `embedding`."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (chunk for batch in batches for chunk in slices(batch)):
                for indices, matrix in _group_by_dimension(rows):
                    subset = rows.drop_columns("embedding").take(indices)
                    for table, codes in enumerate(self.codes(matrix)):
                        with_table = subset.append_column(
                            "table", pa.repeat(table, len(subset))
                        )
                        yield with_table.append_column("bucket", pa.array(codes))

        schema = (
            vectors.drop("embedding").schema.add("table", "long").add("bucket", "long")
        )
        return vectors.mapInArrow(assign_buckets, schema)


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (its component's min ID) and `kept`.

    Two rows are linked if they have the same `label` and the double-precision cosine similarity of
    their `embedding` is at least `min_cosine`. The index is sized for a false negative rate of
    `miss_rate` at that threshold. Pairs below it are never linked. A sample of up to `SAMPLE_ROWS`
    vectors tunes the LSH parameters, which affects cost but not that rate; all vectors are indexed.

    A row has no links, and is kept, if its ID or label is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite value. Vectors of different dimensions are never
    linked. Duplicate rows count as separate vectors, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1.")
    vec_id = F.col("vec_id")
    is_valid = (
        vec_id.isNotNull()
        & F.col("label").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    rows = embeddings.select(
        vec_id.cast("bigint"),
        F.xxhash64("label").alias("scope"),
        "embedding",
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
    )
    distinct, metrics = materialize_with_metrics(
        rows.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "scope", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("load", block_load(8 * F.size("embedding"))),
        vectors=F.count("*"),
        length=F.max(F.size("embedding")),
    )
    sample_size = min(SAMPLE_ROWS, SAMPLE_VALUES // (metrics["length"] or 1))
    sample = (
        distinct.orderBy("fingerprint").limit(sample_size).select("scope", "embedding")
    )
    collisions = _crowding(sample.toArrow(), metrics["vectors"], min_cosine)
    index = HashTables(
        *choose_lsh_params(metrics["vectors"], min_cosine, miss_rate, collisions), seed
    )
    postings = index.postings(distinct.select("node", "load", "scope", "embedding"))
    components = components_within_groups(
        postings.select(F.xxhash64("scope", "bucket").alias("group"), "node", "load"),
        distinct.select("node", "embedding"),
        lambda tiles: _cosine_test(tiles, min_cosine),
        screen=lambda tiles: _with_close_partners(tiles, min_cosine),
    )
    members = distinct.drop("fingerprint", "scope").join(
        components.toDF("node", "group"), "node"
    )
    link_counts = _count_links(
        _flag_peripheral_vectors(materialize(members), min_cosine), index, min_cosine
    )
    results = distinct.join(link_counts, "node", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + F.coalesce("neighbours", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return (
        skew_aware_join(rows, results, ["fingerprint"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", vec_id.eqNullSafe(F.col("component_id")))
    )


def choose_lsh_params(
    vectors: int,
    min_cosine: float,
    miss_rate: float,
    collisions: np.ndarray | None = None,
) -> tuple[int, int]:
    """Return the hyperplanes per table and the number of tables needed for the target recall.

    `collisions[bits]` is the expected number of false positives per vector in a table with `bits`
    hyperplanes. Each table and each block of false positives requires a copy of the vector, so the
    parameters with the lowest replication factor are chosen.
    """

    def required_tables(bits: int) -> int:
        return math.ceil(math.log(miss_rate) / math.log1p(-(same_side_prob**bits)))

    def replication_factor(bits: int) -> float:
        return required_tables(bits) * (1 + collisions[bits] / BLOCK_ROWS)

    same_side_prob = min(1 - math.acos(min_cosine) / math.pi, 1 - 1e-6)
    bits = min(max(vectors.bit_length() + EXTRA_BITS, MIN_BITS), MAX_BITS)
    while bits > 1 and required_tables(bits) > MAX_TABLES:
        bits -= 1
    if collisions is not None:
        bits = min(range(bits, COLLISION_ESTIMATE_BITS + 1), key=replication_factor)
    return bits, required_tables(bits)


def _crowding(sample: pa.Table, vectors: int, min_cosine: float) -> np.ndarray:
    """Estimate the mean false-positive collisions per vector for each number of hyperplanes."""
    collisions = np.zeros(COLLISION_ESTIMATE_BITS + 1)
    scopes = sample["scope"].to_numpy()
    for indices, matrix in _group_by_dimension(sample):
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = (normalized @ normalized.T)[scopes[indices, None] == scopes[indices]]
        same_side_prob = 1 - np.arccos(cosines[cosines < min_cosine].clip(-1)) / np.pi
        pair_counts, bin_edges = np.histogram(same_side_prob, 1000, (0, 1))
        collisions += pair_counts @ bin_edges[1:, None] ** np.arange(
            COLLISION_ESTIMATE_BITS + 1
        )
    return collisions * vectors / max(len(sample), 1) ** 2


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct vector dimension.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow on squaring.
    """
    vectors = pa.chunked_array(rows["embedding"]).combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim).astype(float)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _with_close_partners(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Drop rows of large tiles that have no in-tile match at `min_cosine`, within a tolerance."""
    is_candidate = np.ones(len(rows), bool)
    for indices, matrix in _group_by_dimension(rows):
        subset = rows.select(["tile", "side"]).take(indices)
        normalized = matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
        sides = subset["side"].to_numpy()
        bounds = tile_bounds(subset)
        for tile in np.flatnonzero(np.diff(bounds) >= MATRIX_ROWS):
            start, end = bounds[tile : tile + 2]
            middle = start + np.count_nonzero(sides[start:end] < 0)
            left = slice(start, middle if sides[start] else end)
            right = slice(middle, end)
            is_close = normalized[left] @ normalized[right].T >= min_cosine - 1e-9
            if not sides[start]:
                np.fill_diagonal(is_close, False)
            is_candidate[indices[left]] = is_close.any(axis=1)
            is_candidate[indices[right]] = is_close.any(axis=0)
    return rows.filter(is_candidate)


def _cosine_test(rows: pa.Table, min_cosine: float) -> Callable:
    matrices = [
        (indices, mat, (mat * mat).sum(axis=1))
        for indices, mat in _group_by_dimension(rows)
    ]

    def are_linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_linked = np.zeros(len(a), bool)
        for indices, matrix, sq_norms in matrices:
            pairs = np.flatnonzero(np.isin(a, indices) & np.isin(b, indices))
            for batch in np.array_split(
                pairs, len(pairs) * matrix.shape[1] // MAX_VALUES_PER_BATCH + 1
            ):
                i = indices.searchsorted(a[batch])
                j = indices.searchsorted(b[batch])
                dot_products = np.einsum("ij,ij->i", matrix[i], matrix[j])
                is_linked[batch] = (
                    dot_products / np.sqrt(sq_norms[i] * sq_norms[j]) >= min_cosine
                )
        return is_linked

    return are_linked


def _flag_peripheral_vectors(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add `is_open`, which is false within half the threshold angle of the group's centroid.

    These core vectors are all linked to each other, so they are only compared with peripheral ones.
    """
    centroids = (
        members.select("group", F.posexplode("embedding"))
        .groupBy("group", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    norms = F.sqrt(
        _dot_product("embedding", "embedding") * _dot_product("centre", "centre")
    )
    centroid_cosine = F.try_divide(_dot_product("embedding", "centre"), norms)
    is_core = centroid_cosine.between(
        math.cos(math.acos(min_cosine) / 2) + 1e-9, 1 + 1e-9
    )
    with_centroids = skew_aware_join(members, centroids, ["group"])
    is_open = (~is_core.eqNullSafe(True)).alias("is_open")
    return materialize(with_centroids.select(*members.columns, is_open))


def _block_counts() -> list[Column]:
    """Return aggregates for a group's peripheral and core block counts and its tiling `cost`."""
    is_open, load = F.col("is_open"), F.col("load")
    return [
        F.ceil(F.sum(F.when(is_open, load).otherwise(0))).alias("open_blocks"),
        F.ceil(F.sum(F.when(is_open, 0).otherwise(load))).alias("settled_blocks"),
        (F.ceil(F.sum(F.when(is_open, load).otherwise(0))) * F.sum("load")).alias(
            "cost"
        ),
    ]


def _counting_tiles(
    members: DataFrame, group_stats: DataFrame, index: HashTables
) -> DataFrame:
    """Build tiles per group, or per LSH bucket where that is cheaper, such as for long chains."""
    block_cols = ["group", "open_blocks", "settled_blocks"]
    by_group = members.join(group_stats.select(*block_cols), "group").withColumn(
        "table", F.lit(0)
    )
    large_groups = group_stats.where(F.col("open_blocks") > index.tables).select(
        "group", F.col("cost").alias("whole")
    )
    if large_groups.isEmpty():
        return open_tiles(by_group, "node", "table")
    large_group_rows = members.join(large_groups, "group", "left_semi")
    postings = index.postings(
        large_group_rows.select("group", "node", "load", "is_open", "embedding")
    )
    postings = materialize(postings)
    bucket_stats = materialize(
        postings.groupBy("group", "bucket").agg(*_block_counts())
    )
    costs = (
        bucket_stats.groupBy("group")
        .agg(F.sum("cost").alias("cost"))
        .join(large_groups, "group")
    )
    groups_to_split = materialize(costs.where(F.col("cost") < F.col("whole")))
    by_bucket = postings.join(groups_to_split, "group", "left_semi").join(
        bucket_stats, ["group", "bucket"]
    )
    combined = by_group.join(groups_to_split, "group", "left_anti").unionByName(
        by_bucket.withColumn("group", F.xxhash64("group", "bucket")),
        allowMissingColumns=True,
    )
    return open_tiles(combined, "node", "table")


def _count_links(members: DataFrame, index: HashTables, min_cosine: float) -> DataFrame:
    """Return the linked row count (`neighbours`) and `component_id` of each `node` in a `group`."""
    group_stats = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.sum(F.when(F.col("is_open"), 0).otherwise(F.col("copies"))).alias(
            "settled_rows"
        ),
        *_block_counts(),
    )
    group_stats = materialize(group_stats)
    vectors = members.select("node", "copies", "embedding")
    tile_counts = map_tiles(
        _counting_tiles(members, group_stats, index).join(vectors, "node"),
        lambda tiles: _neighbours(tiles, index, min_cosine),
        "node long, neighbours long",
    )
    core_counts = members.join(group_stats, "group").select(
        "node",
        F.when(F.col("is_open"), 0)
        .otherwise(F.col("settled_rows") - F.col("copies"))
        .alias("neighbours"),
        "component_id",
    )
    return (
        core_counts.unionByName(tile_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.max("component_id").alias("component_id"),
        )
    )


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _neighbours(rows: pa.Table, index: HashTables, min_cosine: float) -> pa.RecordBatch:
    """Count each row's links within its tile, omitting rows that have none.

    To avoid double counting, a pair is only counted in the first `table` where it shares a bucket.
    """
    counts = np.zeros(len(rows), np.int64)
    for indices, matrix in _group_by_dimension(rows):
        subset = rows.take(indices)
        sq_norms = (matrix * matrix).sum(axis=1)
        sides = subset["side"].to_numpy()
        copies = subset["copies"].to_numpy()
        bounds = tile_bounds(subset)
        tables = subset["table"].to_numpy()
        codes = list(islice(index.codes(matrix), tables.max()))
        for tile in map(slice, bounds, bounds[1:]):
            norms = np.sqrt(np.outer(sq_norms[tile], sq_norms[tile]))
            cosines = matrix[tile] @ matrix[tile].T / norms
            is_linked = (cosines >= min_cosine) & (sides[tile, None] == -sides[tile])
            a, b = np.nonzero(np.triu(is_linked, 1))
            for earlier_codes in codes[: tables[tile.start]]:
                buckets_differ = earlier_codes[tile][a] != earlier_codes[tile][b]
                a, b = a[buckets_differ], b[buckets_differ]
            np.add.at(counts, indices[tile][a], copies[tile][b])
            np.add.at(counts, indices[tile][b], copies[tile][a])
    result = pa.record_batch(
        [rows["node"].to_numpy(), counts], names=["node", "neighbours"]
    )
    return result.filter(counts > 0)
