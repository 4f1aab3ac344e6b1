"""Test budget fitting against exhaustive subset search, and source mixing against its targets."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgraph.llm.jobs import source_mix
from riskgraph.llm.mixing import fit_budget, mix_sources, repeat_rows
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_df, with_extras, write_corpus

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint"


def test_small_budgets_match_optimal_subset_sum():
    rng = random.Random(1)
    for seed in range(500):
        lengths = np.array(sorted(rng.sample(range(30), 4), reverse=True)) * rng.choice(
            [1, 6]
        )
        counts = np.array(rng.choices(range(1, 5), k=4))
        budget = rng.randint(0, lengths @ counts)
        selected_counts = fit_budget(lengths, counts, budget, seed)
        subset_sums = (
            lengths @ subset
            for subset in product(*(range(count + 1) for count in counts))
        )
        assert abs(lengths @ selected_counts - budget) == min(
            abs(total - budget) for total in subset_sums
        )
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(20_000, 0, -1)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.05)


def test_job_redistributes_budget_from_capped_sources(spark, tmp_path):
    rng = random.Random(2)
    doc_counts = {"B": 900, "a": 5, "é": 130, "￿": 200, "😀": 300, None: 200}
    sources = [
        source for source, num_docs in doc_counts.items() for _ in range(num_docs)
    ]
    sizes = [rng.randint(0, 60) for _ in sources]
    rows = [
        (n, "x\t" * sizes[n] or None, "en", source) for n, source in enumerate(sources)
    ]
    result = source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        source_sizes[row.source] += sizes[row.doc_id]
        sampled_sizes[row.source] += row.taken
    weights, capped = dict(zip(doc_counts, [1, 2, 3] * 2)), {}
    for _ in doc_counts:
        uncapped_weight = sum(weights[source] for source in weights.keys() - capped)
        budget_per_weight = (sum(sizes) - sum(capped.values())) / uncapped_weight
        capped |= {
            s: 3 * source_sizes[s]
            for s in weights
            if weights[s] * budget_per_weight > 3 * source_sizes[s]
        }
    assert capped.keys() == {"a", "é"} and len(result) == len(rows)
    for row in result:
        assert (row.size, row.source_size) == (
            sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(
            capped.get(row.source, weights[row.source] * budget_per_weight)
        )
        assert sampled_sizes[row.source] == round(row.target)
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1


def test_sample_depends_on_seed_but_not_on_partitioning(like_a_cluster):
    docs = like_a_cluster.range(6000).selectExpr(
        "id AS doc_id", "'hot' AS source", "7 AS size"
    )

    def with_equal_weights(sources):
        return sources.withColumn("weight", F.lit(1))

    def sample_doc_ids(df, seed):
        mixed = mix_sources(df, with_equal_weights, budget_share=0.25, seed=seed)
        return {row.doc_id for row in repeat_rows(mixed).collect()}

    baseline_ids = sample_doc_ids(docs, 0)
    assert len(baseline_ids) == 1500
    assert (
        baseline_ids
        == sample_doc_ids(docs.repartition(5), 0)
        != sample_doc_ids(docs, 1)
    )


def test_handles_nulls_duplicates_unweighted_sources_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 5),
        (2, None, None),
        (3, "a", -1),
        (4, "b", 10),
    ]
    weights = make_df(
        spark, [("a", 3), (None, 2), ("absent", 9)], "source string, weight int"
    )
    docs = with_extras(
        make_df(spark, rows, SIZED_DOC_SCHEMA),
        "row",
        "key",
        "draw",
        "lane",
        "count",
        "target",
    )
    mixed = mix_sources(docs, lambda sources: weights).cache()
    assert_same_rows(
        mixed.select("doc_id", "target", "copies"),
        [(1, 15, 2), (1, 15, 1), (None, 10, 2), (2, 10, 0), (3, 15, 0), (4, 0, 0)],
    )
    exploded = repeat_rows(mixed).select("copy", "lane")
    assert_same_rows(exploded, [(0, "extra")] * 3 + [(1, "extra")] * 2)


def test_long_document_is_fully_counted_and_excluded_when_far_above_target(
    spark, tmp_path
):
    rows = [(0, "word " * 400_000, "en", "a"), (1, "word " * 100, "en", "a")]
    rows += [(n, "word " * 1000, "en", "bc"[n % 2]) for n in range(2, 202)]
    long_doc, short_doc = sorted(
        source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    )[:2]
    assert (long_doc.size, long_doc.taken, short_doc.taken) == (400_000, 0, 100)
    assert long_doc.target < long_doc.size / 3
