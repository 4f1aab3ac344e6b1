"""Test text metrics against a pure-Python reference, and the label model on votes of known accuracy."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskgraph.llm import quality
from riskgraph.llm.corpus import read_corpus_table
from riskgraph.llm.jobs import quality_verdicts
from riskgraph.llm.quality import (
    LabelingRule,
    fit_label_model,
    measure_texts,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_documents,
    make_df,
    collect_sorted,
    generate_random_texts,
    generate_prose,
    with_extras,
    split_words,
    write_corpus,
)


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_job_computes_metrics_over_full_text(spark, tmp_path):
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "ab ",
        "\n",
        "\r",
        "#| ",
        "😀\xa0",
        " ",
        "a b a b a ",
    ]
    long_text = generate_prose(random.Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1, fragments, 1000, 40),
        long_text + " " + long_text[:500],
    ]
    result = quality_verdicts(
        spark, write_corpus(tmp_path, documents=as_documents(texts))
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        assert row[1:7] == measures(text)
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


def test_label_model_recovers_accuracies_and_outvotes_weak_rule(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    rows = [
        [
            rng.choices([label, -label, 0], [accuracy, 1 - accuracy, 0.3])[0]
            for accuracy in accuracies.values()
        ]
        for label in true_labels
    ]
    votes = make_df(spark, rows, "a int, b int, c int, d int")
    rules = [
        LabelingRule(name, F.col(name) < 0, F.col(name) > 0) for name in accuracies
    ]
    model = fit_label_model(votes, rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    disputed_row = (
        score_quality(votes, model)
        .where("a = 1 AND b = 1 AND c = 0 AND d = -1")
        .first()
    )
    assert disputed_row.quality > 0.9 and disputed_row.objections == ["d"]


def test_posteriors_match_row_wise_reference_after_each_em_iteration(
    spark, monkeypatch
):
    rng = random.Random(5)
    rows = [
        tuple(rng.choices([-1, 0, 1], vote_weights, k=3))
        for vote_weights in [[1, 2, 6], [5, 3, 1]] * 40
    ]
    votes = make_df(spark, rows, "a int, b int, c int")
    rules = [LabelingRule(name, F.col(name) < 0, F.col(name) > 0) for name in "abc"]
    pseudo_counts = {
        1: quality.PRIOR_RIGHT,
        0: quality.PRIOR_ABSTAINED,
        -1: quality.PRIOR_WRONG,
    }

    def joint_probability(row, label, posteriors):
        class_probs = [
            posteriors[other] if label == 1 else 1 - posteriors[other] for other in rows
        ]
        smoothed_counts = [
            pseudo_counts[vote * label]
            + sum(p for p, other in zip(class_probs, rows) if other[rule_idx] == vote)
            for rule_idx, vote in enumerate(row)
        ]
        likelihoods = [
            count / (sum(class_probs) + sum(pseudo_counts.values()))
            for count in smoothed_counts
        ]
        return (sum(class_probs) + 1) / (len(rows) + 2) * math.prod(likelihoods)

    posteriors = {row: 0.25 ** row.count(-1) for row in rows}
    for num_iterations in (1, 2, 3):
        posteriors = {
            row: 1
            / (
                1
                + joint_probability(row, -1, posteriors)
                / joint_probability(row, 1, posteriors)
            )
            for row in posteriors
        }
        monkeypatch.setattr(quality, "MAX_ITERATIONS", num_iterations)
        scored = score_quality(votes, fit_label_model(votes, rules)).collect()
        assert {row[:3]: row.quality for row in scored} == pytest.approx(posteriors)


def test_predictions_agree_with_unseen_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS truth"
    )
    predictions = (
        quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    keep_rate_by_label = dict(
        predictions.groupBy("truth").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.1


def test_clean_corpus_has_few_false_rejections(spark):
    rng = random.Random(4)
    texts = [
        generate_prose(rng, rng.randint(12, 200), rng.choice(["en", "ru"]))
        for _ in range(2000)
    ]
    metrics = measure_texts(make_df(spark, enumerate(texts))).cache()
    assert (
        score_quality(metrics, fit_label_model(metrics)).where("quality < 0.5").count()
        < 20
    )


def test_handles_duplicate_rows_and_conflicting_columns_without_python_udfs(spark):
    text = generate_prose(random.Random(3), 80)
    docs = make_df(spark, [(1, text), (1, text), (None, None)])
    metrics = measure_texts(with_extras(docs, "n_words", "quality", "count"))
    scored = score_quality(metrics, fit_label_model(metrics))
    assert not re.search(
        "Python|Arrow", scored._jdf.queryExecution().executedPlan().toString()
    )
    actual = [
        (row.n_words, row.quality > 0.5, row["count"]) for row in collect_sorted(scored)
    ]
    assert actual == [(80, True, "extra")] * 2 + [(0, False, "extra")]
