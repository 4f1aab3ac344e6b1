"""Test the corpus pipeline stages in sequence, and every job on empty input tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from riskgraph.llm import jobs
from riskgraph.llm.corpus import SCHEMAS
from riskgraph.storage.scratch import materialize
from tests.llm.corpora import (
    make_df,
    collect_sorted,
    generate_prose,
    with_extras,
    split_words,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 100), "en", "small" if n < 10 else "big", None)
        for n in range(60)
    ]
    rows += [
        rows[0],
        (60, rows[1][1] + " er", "en", "small", 0),
        # The email address is synthetic test data.
        (61, generate_prose(rng, 100) + " ann@example.org", None, None, 0),
        (None, generate_prose(rng, 3000), "en", "big", 0),
        (62, generate_prose(rng, 100, "ru"), None, "big", 0),
        (63, None, "en", "big", None),
        (64, "", "en", "big", 0),
    ]
    docs = make_df(spark, rows, SCHEMAS["documents"])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = with_extras(docs, "rejected", "kept", "size", "copies", "token_ids")
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert id_counts["language_id"] == Counter([*range(62), 0, None])
    assert (
        id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(60), 61, None])
    )
    redacted_texts = {row.text for row in outputs["pii"]} - {
        row.text for row in outputs["near_dedup"]
    }
    assert [text[-8:] for text in redacted_texts] == [" [EMAIL]"]
    assert all(
        row.n_chars == len(row.text) and row.lang == "en" for row in outputs["pii"]
    )
    word_counts = Counter()
    for row in outputs["mix"]:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"small": 3000, None: 303, "big": 5800}
    assert id_counts["bpe"] == id_counts["mix"]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in outputs["bpe"]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [2, 3, 3]),
        ("near_dedup", [0, 1, 2, 3]),
        ("pii", [0, 1, 2, 3, 3]),
        ("mix", [2, 3, 3]),
        ("bpe", [0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_texts(spark, name, kept):
    rng = random.Random(2)
    texts = [None, "", generate_prose(rng, 100_000), generate_prose(rng, 2000)]
    docs = make_df(
        spark, [(n, texts[n], "en") for n in (0, 1, 2, 3, 3)], SCHEMAS["documents"]
    )
    result = collect_sorted(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert [row.doc_id for row in result] == kept
    for row in result:
        assert row.round_trips if name == "bpe" else row.text == texts[row.doc_id]


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.repeated_passages,
        jobs.personal_data_report,
        jobs.toxicity_scores,
        jobs.license_report,
        jobs.language_predictions,
        jobs.token_round_trip,
        jobs.near_duplicate_documents,
        jobs.quality_verdicts,
        jobs.near_duplicate_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
