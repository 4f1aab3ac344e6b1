"""Test MinHash near-duplicate detection against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskgraph.llm import tiles
from riskgraph.llm.jobs import near_duplicate_documents
from riskgraph.llm.minhash import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_documents,
    make_df,
    make_numbered_df,
    generate_prose,
    reference_connected_components,
    with_extras,
    split_words,
    write_corpus,
)


def by_all_pairs(texts, min_jaccard):
    shingles = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]
    groups = reference_connected_components(range(len(shingles)), edges)
    return [(n, len(shingles[n]), group, n == group) for n, group in groups.items()]


def families(seed, cluster_sizes):
    """Generate clusters of texts, each differing by up to three words from an earlier member."""
    rng, texts = random.Random(seed), []
    for size in cluster_sizes:
        cluster = [generate_prose(rng, rng.randint(60, 160)).split()]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = generate_prose(rng, 1)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "index", [HammingIndex(12), HammingIndex(4, 6, 2), HammingIndex(7, 3, 0)]
)
def test_signatures_within_hamming_radius_share_a_key(index):
    rng = np.random.default_rng(1)
    signatures = rng.integers(1 << 16, size=(2000, index.length), dtype=np.uint16)
    # Evenly spread mismatches are the worst case: they leave the fewest chunks intact.
    worst_case_positions = np.argsort(
        np.arange(index.length) % index.width, kind="stable"
    )[: index.radius]
    perturbed = signatures.copy()
    perturbed[0, worst_case_positions] += 1
    for row in perturbed[1:]:
        row[rng.choice(index.length, index.radius, replace=False)] += 1
    assert (index.keys(signatures) == index.keys(perturbed)).any(axis=1).all()
    assert len(np.unique(index.keys(signatures))) == index.keys(signatures).size


def test_job_matches_pairs_at_or_above_threshold(spark, tmp_path):
    words = [f"w{n}" for n in range(208)]
    boundary_texts = [
        " ".join(part) for part in (words[:104], words[:89], words[104:], words[120:])
    ]
    long_text = generate_prose(random.Random(1), 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE\n",
        "É",
        "é",
        *boundary_texts,
        *families(2, [1, 2, 5, 20] * 3),
    ]
    expected = by_all_pairs(texts, Fraction("0.85"))
    long_texts = [long_text, long_text[1000:], long_text[:200_000]]
    data_dir = write_corpus(tmp_path, documents=as_documents(texts + long_texts))
    result = sorted(near_duplicate_documents(spark, data_dir).collect())
    assert_same_rows(result[:-3], expected)
    assert [row.kept for row in result[17:21] + result[-3:]] == [1, 0, 1, 1, 1, 0, 1]


def test_multi_block_groups_match_brute_force(like_a_cluster, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    monkeypatch.setattr(tiles, "EDGES_PER_TASK", 200)
    texts = families(3, [150, 40, 3])
    result = find_near_duplicates(make_numbered_df(like_a_cluster, texts))
    assert_same_rows(result, by_all_pairs(texts, Fraction("0.8")))


def test_shared_boilerplate_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    boilerplate = generate_prose(rng, 150)
    texts = [f"{boilerplate} {generate_prose(rng, 60)}" for _ in range(6000)]
    texts += [f"{text} more" for text in texts[:1000]]
    monkeypatch.setattr(tiles, "open_tiles", None)
    result = find_near_duplicates(make_numbered_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, n % 6000) for n in range(7000)])


def form_letters(seed, count, num_names):
    """Generate texts from a 200-word template, filling four slots from `num_names` possible names."""
    rng = random.Random(seed)
    words, texts = [f"w{n}" for n in range(200)], []
    for _ in range(count):
        words[20::50] = (f"name{rng.randrange(num_names)}" for _ in range(4))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("names", [10**12, 2000])
def test_templated_texts_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch, names
):
    texts = form_letters(6, 3000, names)
    texts += [f"{text} more" for text in texts[:100]]
    # Texts matching in two of the four slots share 186 of 206 shingles; in one slot, 181 of 211.
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for slot_and_name in enumerate(text.split()[20::50]):
            inverted_index.setdefault(slot_and_name, []).append(doc_id)
    match_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [pair for pair, count in match_counts.items() if count >= 2]
    monkeypatch.setattr(tiles, "open_tiles", None)
    result = find_near_duplicates(make_numbered_df(spark, texts), similarity=0.86)
    expected = reference_connected_components(range(len(texts)), edges).items()
    assert_same_rows(result.select("doc_id", "component_id"), expected)


def test_variable_length_templated_texts_match_brute_force(like_a_cluster, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    rng = random.Random(7)
    tokenized_texts = [text.split() for text in form_letters(8, 250, 400)]
    texts = [
        " ".join(words[rng.randint(0, 12) : rng.randint(188, 200)])
        for words in tokenized_texts
    ]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (170, 200, 230)]
    result = find_near_duplicates(
        make_numbered_df(like_a_cluster, texts), similarity=0.82
    )
    expected = by_all_pairs(texts, Fraction("0.82"))
    assert 20 < sum(is_kept for *_, is_kept in expected) < 230
    assert_same_rows(result, expected)


def test_deduplication_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_prose(random.Random(4), 100)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, ""),
        (5, ""),
    ]
    docs = with_extras(make_df(spark, rows), "row", "kept", "count", "node", "rank")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])
