"""Test embedding near-duplicate detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskgraph.llm import hyperplanes, tiles
from riskgraph.llm.hyperplanes import find_similar_vectors, choose_lsh_params
from riskgraph.llm.jobs import near_duplicate_embeddings
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_df,
    reference_connected_components,
    with_extras,
    write_corpus,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def clouds(seed, cluster_specs):
    """Generate embedding rows around random centres, given a (size, spread) pair per cluster."""
    rng = np.random.default_rng(seed)
    vectors = [
        rng.normal(size=32) + spread * rng.normal(size=(n, 32))
        for n, spread in cluster_specs
    ]
    vectors = rng.permutation(np.concatenate(vectors)).astype(np.float32)
    return [
        (n, vector.tolist(), int(rng.random() < 0.2))
        for n, vector in enumerate(vectors)
    ]


def by_all_pairs(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    groups = reference_connected_components(
        ids.tolist(), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), group, n == group) for n, group in groups.items()
    ]


def test_job_finds_all_similar_pairs(spark, tmp_path):
    rows = clouds(1, [(2, 0.14)] * 300 + [(30, 0.15), (700, 0.08), (5, 0), (200, 9)])
    result = near_duplicate_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(result, by_all_pairs(rows))


def test_multi_block_clusters_count_each_edge_once(like_a_cluster, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    rows = clouds(2, [(120, 0.17), (100, 0.1), (50, 0.01), (40, 0)])
    assert_same_rows(
        find_similar_vectors(make_df(like_a_cluster, rows, SCHEMA)), by_all_pairs(rows)
    )


def test_long_chain_edges_are_counted_per_bucket(spark, monkeypatch):
    rng = np.random.default_rng(3)
    chain = [np.ones(32)]
    tile_inputs = []
    while len(chain) < 1500:
        chain.append(chain[-1] / np.linalg.norm(chain[-1]) + 0.02 * rng.normal(size=32))
    rows = clouds(4, [(20, 0.15)])
    rows += [
        (n, vector.astype(np.float32).tolist(), 0) for n, vector in enumerate(chain, 20)
    ]
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    monkeypatch.setattr(
        hyperplanes,
        "map_tiles",
        lambda *args: tile_inputs.append(args[0]) or tiles.map_tiles(*args),
    )
    assert_same_rows(
        find_similar_vectors(make_df(spark, rows, SCHEMA)), by_all_pairs(rows)
    )
    assert tile_inputs[0].count() < len(chain) * (len(chain) / 8) / 2


def test_high_dimensional_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    comparison_count = spark.sparkContext.accumulator(0)
    original_cosine_test = hyperplanes._cosine_test

    def counting_cosine_test(rows, min_cosine):
        are_similar = original_cosine_test(rows, min_cosine)
        return lambda a, b: comparison_count.add(len(a)) or are_similar(a, b)

    # Any two vectors in the cluster have a cosine similarity of about 0.9.
    cluster = rng.normal(size=512) + rng.normal(size=(1000, 512)) / 3
    vectors = np.concatenate([cluster, cluster[:20] + 0.1 * rng.normal(size=(20, 512))])
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate(vectors.astype(np.float32))
    ]
    monkeypatch.setattr(hyperplanes, "_cosine_test", counting_cosine_test)
    assert_same_rows(
        find_similar_vectors(make_df(spark, rows, SCHEMA)), by_all_pairs(rows)
    )
    assert comparison_count.value < 50 * len(rows)


def test_handles_invalid_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (22, [1.0], 0),
    ]
    expected_singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [(30, [1e30, 0.0], 0), (31, [1e-30, 0.0], 0), (31, [1e-30, 0.0], 0)]
    rows += [(40, [1.0, 7.0, 0.0], 0), (41, [0.0, 7.0, 1.0], 0)]
    expected_matches = [
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    embeddings = with_extras(
        make_df(spark, rows, SCHEMA), "node", "group", "kept", "fingerprint"
    )
    assert_same_rows(
        find_similar_vectors(embeddings), expected_singletons + expected_matches
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**11])
@pytest.mark.parametrize("cosine", [0.5, 0.98, 1])
def test_lsh_params_meet_recall_target_at_any_scale(vectors, cosine):
    num_bits, num_tables = choose_lsh_params(vectors, cosine, 1e-6)
    assert (1 - (1 - math.acos(cosine) / math.pi) ** num_bits) ** num_tables <= 1e-6


def generate_dense_cluster(size, spread):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    return 8 * centre / np.linalg.norm(centre) + spread * rng.normal(size=(size, 64))


def estimate_table_shape(sample, num_vectors):
    sample_table = pa.table({"scope": [0] * len(sample), "embedding": sample.tolist()})
    return choose_lsh_params(
        num_vectors, 0.98, 1e-6, hyperplanes._crowding(sample_table, num_vectors, 0.98)
    )


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_bucket_size_stays_bounded_as_dense_cluster_grows(size):
    cluster = generate_dense_cluster(size, 1 / 3)
    num_bits, num_tables = estimate_table_shape(cluster[:500], size)
    codes_by_table = hyperplanes.HashTables(num_bits, 20).codes(cluster)
    collisions_per_vector = [
        (np.unique(codes, return_counts=True)[1] ** 2).sum() / size
        for codes in codes_by_table
    ]
    assert np.mean(collisions_per_vector) < 2 * tiles.BLOCK_ROWS
    assert (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-6


@pytest.mark.parametrize("spread", [0.01, 100])
def test_near_duplicate_and_uniform_vectors_need_no_extra_tables(spread):
    assert estimate_table_shape(
        generate_dense_cluster(500, spread), 10**6
    ) == choose_lsh_params(10**6, 0.98, 1e-6)


def test_lsh_tuned_for_dense_cluster_finds_all_similar_pairs(spark, monkeypatch):
    collision_estimates = 50_000 * 0.85 ** np.arange(
        hyperplanes.COLLISION_ESTIMATE_BITS + 1
    )
    monkeypatch.setattr(hyperplanes, "_crowding", lambda *_: collision_estimates)
    rows = clouds(7, [(2, 0.14)] * 100 + [(200, 0.2)])
    assert_same_rows(
        find_similar_vectors(make_df(spark, rows, SCHEMA)), by_all_pairs(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_df(spark, [], SCHEMA)).isEmpty()
