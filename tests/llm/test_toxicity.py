"""Test positive-unlabelled (PU) learning by held-out accuracy. The toxic words are synthetic."""

import math
import random
import re
import string
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from riskgraph.llm import toxicity
from riskgraph.llm.jobs import toxicity_scores
from riskgraph.llm.toxicity import (
    PURisk,
    ToxicityModel,
    fit_toxicity_model,
    score_sums,
    score_toxicity,
    term_buckets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_documents,
    make_df,
    collect_sorted,
    make_numbered_df,
    generate_prose,
    with_extras,
    write_corpus,
)

TOXIC_WORDS = ["blorg", "Zwump!", "(QUIBBLY)", "grüxx"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    true_labels = [int(rng.random() < 0.15) for _ in range(2000)]
    texts = [
        f"{generate_prose(rng, 20)} {rng.choice(TOXIC_WORDS) * is_toxic} {generate_prose(rng, 20)}"
        for is_toxic in true_labels
    ]
    return true_labels, texts


def test_job_detects_unlabelled_toxic_texts_and_ignores_held_out_labels(
    spark, tmp_path, corpus
):
    true_labels, texts = corpus
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(len(true_labels))]
    label_rows = [
        (n, None, true_labels[n] ^ held_out[n]) for n in range(0, len(true_labels), 2)
    ] + [(1, 1, None)]
    data_dir = write_corpus(
        tmp_path, documents=as_documents(texts + EDGE_CASE_TEXTS), labels=label_rows
    )
    result = collect_sorted(toxicity_scores(spark, data_dir))
    assert [row.predicted for row in result] == true_labels + [0] * len(EDGE_CASE_TEXTS)
    assert [row.held_out for row in result[: len(true_labels)]] == held_out
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, corpus):
    true_labels, texts = corpus
    toxic_ids = [(n,) for n, is_toxic in enumerate(true_labels) if is_toxic] * 2 + [
        (None,),
        (-1,),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    docs = with_extras(make_df(spark, rows), "digest", "terms", "score")
    model = fit_toxicity_model(docs, make_df(spark, toxic_ids, "doc_id bigint"), 0.15)
    assert [
        row.score > 0.5 for row in collect_sorted(score_toxicity(docs, model))[1:-1]
    ] == true_labels


def test_learns_toxic_term_when_one_text_makes_up_a_third_of_rows(spark, corpus):
    true_labels, texts = corpus
    true_labels, texts = (
        true_labels + [1] * 1000,
        texts + [texts[true_labels.index(1)]] * 1000,
    )
    docs = make_numbered_df(spark, texts)
    toxic_ids = [(n,) for n, is_toxic in enumerate(true_labels) if is_toxic][::2]
    model = fit_toxicity_model(
        docs,
        make_df(spark, toxic_ids, "doc_id bigint"),
        sum(true_labels) / len(true_labels),
    )
    assert [
        row.score > 0.5 for row in collect_sorted(score_toxicity(docs, model))
    ] == true_labels


def generate_random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def test_learns_rare_toxic_terms_despite_duplicated_long_texts(spark, corpus):
    filler_words = [generate_random_words(seed, 1000) for seed in (1, 2)]
    duplicates = [
        " ".join([TOXIC_WORDS[0], *words]) for words in filler_words for _ in range(300)
    ]
    true_labels = corpus[0] + [1] * len(duplicates)
    texts = corpus[1] + duplicates
    toxic_ids = make_df(
        spark,
        [(n,) for n, is_toxic in enumerate(true_labels) if is_toxic][::2],
        "doc_id bigint",
    )
    model = fit_toxicity_model(
        make_numbered_df(spark, texts), toxic_ids, sum(true_labels) / len(true_labels)
    )
    scored = score_toxicity(
        make_numbered_df(spark, [*texts, " ".join(filler_words[0])]), model
    )
    assert [row.score > 0.5 for row in collect_sorted(scored)] == [*true_labels, 0]


def test_learns_all_discriminative_terms_in_large_vocabulary(spark):
    toxic_words = generate_random_words(3, 30_000)
    rng = random.Random(4)
    toxic_passages = [" ".join(toxic_words[start::100]) for start in range(100)]
    toxic_texts = [
        f"{passage} {generate_prose(rng, 10)}"
        for passage in toxic_passages
        for _ in range(10)
    ]
    clean_texts = [generate_prose(rng, 10) for _ in range(9000)]
    docs = make_numbered_df(spark, toxic_texts + clean_texts)
    model = fit_toxicity_model(
        docs, spark.range(len(toxic_texts)).toDF("doc_id"), 0.1, penalty=0
    )
    # The few toxic words whose hash bucket collides with a clean term are not discriminative.
    clean_words = re.findall("[a-z]+", " ".join(clean_texts))
    clean_terms = [
        term
        for word in clean_words
        for term in (f"{word}$", word[:4], word[:5], word[:6])
    ]
    discriminative_buckets = set(
        term_buckets(pa.array([f"{word}$" for word in toxic_words]))
    )
    discriminative_buckets -= set(term_buckets(pa.array(clean_terms)))
    assert len(discriminative_buckets) > 29_000 and discriminative_buckets <= set(
        model.buckets
    )


def test_term_counts_once_regardless_of_position(spark):
    model = ToxicityModel(
        term_buckets(pa.array(["blorg$", "zwum"])), np.array([6.0, 6.0]), -3.0
    )
    texts = ["calm " * 800_000 + "BLORG", "blorg,blorg", "a/zwumpish", "blorgs", None]
    scores = [
        row.score
        for row in collect_sorted(score_toxicity(make_numbered_df(spark, texts), model))
    ]
    assert scores == pytest.approx([0.9526] * 3 + [0.0474] * 2, abs=1e-4)


@pytest.mark.parametrize("toxic_ids", [[], [(99,), (None,)]])
def test_scores_equal_prior_without_positive_examples(spark, toxic_ids):
    docs = make_numbered_df(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(docs, make_df(spark, toxic_ids, "doc_id bigint"), 0.05)
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([0.05] * 7)


@pytest.mark.parametrize(("example", "highest"), [(0, range(7)), (3, [3])])
def test_learns_from_single_example_only_if_it_contains_a_word(spark, example, highest):
    docs = make_numbered_df(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs, make_df(spark, [(example,)], "doc_id bigint"), 0.14
    )
    scores = [row.score for row in collect_sorted(score_toxicity(docs, model))]
    assert [n for n, score in enumerate(scores) if score == max(scores)] == list(
        highest
    )


def test_ten_examples_are_enough_to_rank_toxic_texts_first(spark, corpus):
    true_labels, texts = (values[:200] for values in corpus)
    toxic_ids = make_df(
        spark,
        [(n,) for n, is_toxic in enumerate(true_labels) if is_toxic][:10],
        "doc_id bigint",
    )
    docs = make_numbered_df(spark, texts)
    scored = collect_sorted(
        score_toxicity(docs, fit_toxicity_model(docs, toxic_ids, fmean(true_labels)))
    )
    toxic_scores, clean_scores = (
        [row.score for row in scored if true_labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert fmean(toxic_scores[:10]) > 0.5 and fmean(toxic_scores[10:]) > 5 * fmean(
        clean_scores
    )


@pytest.mark.parametrize(("prior", "is_negative"), [(0.2, False), (0.9, True)])
def test_pu_risk_and_gradient_match_reference_in_both_branches(prior, is_negative):
    groups = [([0], 5, 3), ([0, 2], 2, 1), ([1], 7, 0), ([1, 2], 3, 1), ([], 20, 0)]

    def reference_risks(weights):
        """Return the risk on toxic texts and the estimated risk on clean texts."""
        group_odds = [
            math.exp(weights[-1] + sum(weights[terms])) for terms, _, _ in groups
        ]
        mean_score, mean_toxic_score = (
            fmean(
                [odds / (1 + odds) for odds in group_odds],
                [group[count_idx] for group in groups],
            )
            for count_idx in (1, 2)
        )
        return np.array(
            [prior * (1 - mean_toxic_score), mean_score - prior * mean_toxic_score]
        )

    weights = np.array([3.0, 0.5, 1.0, -2.0])
    score_sums_fn = score_sums(
        pa.table(list(map(list, zip(*groups))), names=["terms", "rows", "toxic"])
    )
    risk, gradient = PURisk(prior, 37, 5).with_gradient(score_sums_fn(weights))
    toxic_risk, clean_risk = reference_risks(weights)
    assert (clean_risk < 0) == is_negative
    assert risk == pytest.approx(toxic_risk + max(clean_risk, 0))
    numerical_grads = [
        (reference_risks(weights + delta) - reference_risks(weights - delta)) / 2e-6
        for delta in np.eye(4) * 1e-6
    ]
    assert gradient == pytest.approx(
        np.dot(numerical_grads, [0, -1] if is_negative else [1, 1])
    )


def test_distributed_training_matches_local_training(spark, corpus, monkeypatch):
    true_labels, texts = (values[:300] for values in corpus)
    toxic_ids = make_df(
        spark,
        [(n,) for n, is_toxic in enumerate(true_labels) if is_toxic],
        "doc_id bigint",
    )
    monkeypatch.setattr(toxicity, "ROUNDS", 1)
    monkeypatch.setattr(toxicity, "STEPS", 4)
    local_model = fit_toxicity_model(make_numbered_df(spark, texts), toxic_ids, 0.15)
    monkeypatch.setattr(toxicity, "LOCAL_TERMS", 0)
    distributed_model = fit_toxicity_model(
        make_numbered_df(spark, texts), toxic_ids, 0.15
    )
    assert len(local_model.weights) > 0
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*local_model.weights, local_model.bias]
    )
