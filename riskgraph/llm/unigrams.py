"""A unigram model with additive smoothing, used as the baseline for language models.

The vocabulary is a table that grows with the corpus. Frequent words make up most of any text and
would be hot keys in a join, so they are broadcast to each task; only rare words are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    preaggregate_counts,
    lists_by_row,
    slices,
    split_words,
    with_computed_columns,
)
from riskgraph.llm.corpus import frequent_rows, other_columns, sanitized_text
from riskgraph.storage.scratch import materialize, materialize_with_metrics

# End-of-text token. It cannot collide with a word, since words are never empty.
END_TOKEN = ""

SMOOTHING = 0.1

# Limits for the broadcast vocabulary: number of words and bytes per word.
FREQUENT_WORDS = 1_000_000
FREQUENT_WORD_BYTES = 32


class Vocabulary(NamedTuple):
    """The `count` of each `word`, with the total token count and the number of distinct words."""

    counts: DataFrame
    tokens: int
    size: int


def count_words(docs: DataFrame) -> Vocabulary:
    """Count the ASCII-lowercased words of all full texts, plus one end token per row."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for texts in slices(batch["text"]):
                distinct_words, token_ids, _ = _tokens(texts)
                yield pa.table(
                    {"word": distinct_words, "count": np.bincount(token_ids)}
                )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        lambda batches: preaggregate_counts(count_batches(batches), ["word"]),
        "word string, count long",
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        size=F.count("*"),
    )
    return Vocabulary(counts, metrics["tokens"] or 0, metrics["size"])


def score_words(
    docs: DataFrame, vocabulary: Vocabulary, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Compute `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` per distinct `document`.

    `base_score` is the sum of the tokens' log10 probabilities. A null or empty text has only the
    end token. `max_frequent_words` affects only the query plan, never the result.
    """
    short_words = vocabulary.counts.where(F.octet_length("word") <= FREQUENT_WORD_BYTES)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        frequent_rows(short_words, vocabulary.tokens, max_frequent_words)
    )

    def score_frequent_words(texts: pa.Array) -> tuple:
        distinct_words, token_ids, rows = _tokens(texts)
        vocab_idx = pc.index_in(distinct_words, value_set=frequent_bc.value["word"])
        counts = frequent_bc.value["count"].take(vocab_idx).fill_null(0).to_numpy()
        is_rare = (counts == 0)[token_ids]
        return (
            np.bincount(rows),
            np.bincount(rows, np.log10(1 + counts / SMOOTHING)[token_ids]),
            lists_by_row(
                distinct_words.take(token_ids[is_rare]), rows[is_rare], len(texts)
            ),
        )

    # A token's lift is the log10 ratio of its probability to that of an out-of-vocabulary token.
    schema = "n_tokens long, lift double, rare array<string>"
    partial_scores = with_computed_columns(
        docs.select(_document_key(), "text"),
        sanitized_text(),
        score_frequent_words,
        schema,
    )
    partial_scores = materialize(partial_scores.drop("text"))
    frequent_scores = partial_scores.withColumns(
        {"rows": F.lit(1), "n_known": F.col("n_tokens") - F.size("rare")}
    )
    rare_scores = (
        partial_scores.select("document", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .withColumns(
            {"n_known": F.lit(1), "lift": F.log10(1 + F.col("count") / SMOOTHING)}
        )
    )
    oov_log_prob = math.log10(
        SMOOTHING / (vocabulary.tokens + SMOOTHING * (vocabulary.size + 1))
    )
    sum_columns = ("n_tokens", "n_known", "lift")
    return materialize(
        frequent_scores.unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("document")
        .agg(*((F.sum(name) / F.sum("rows")).alias(name) for name in sum_columns))
        .select(
            "document",
            F.col("n_tokens").cast("long"),
            F.col("n_known").cast("long"),
            (F.col("lift") + F.col("n_tokens") * oov_log_prob).alias("base_score"),
        )
    )


def with_word_scores(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Join the output of `score_words` back to `docs`, preserving duplicate and null-id rows."""
    score_columns = scores.columns[1:]
    keyed_docs = docs.select(
        F.struct(*other_columns(docs, *score_columns)).alias("row"), _document_key()
    )
    return keyed_docs.join(scores, "document").select("row.*", *score_columns)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in `texts`, each token's index into them, and each token's row."""
    words, rows = split_words(pc.ascii_lower(texts))
    distinct_words = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    row_ends = np.searchsorted(rows, np.arange(len(texts)), "right")
    token_ids = np.insert(words.indices.to_numpy(), row_ends, len(distinct_words) - 1)
    return distinct_words, token_ids, np.insert(rows, row_ends, np.arange(len(texts)))
