"""Importance resampling to select documents from a raw corpus that resemble a target corpus.

Both corpora are modelled as counts of hashed word n-grams. A document's weight is its
log-likelihood ratio under the two models, and the Gumbel top-k trick turns the ranking into a sample
without replacement. See Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via
Importance Resampling" (2023).

Weights are fixed-point integers (thousandths of a nat), so sums are exact and reproducible across
clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    byte_view,
    cut_bytes,
    factorize_keys,
    lengths_to_offsets,
    slices,
    with_computed_columns,
)
from riskgraph.llm.corpus import other_columns, sanitized_text
from riskgraph.llm.crc import crc32_of_ranges
from riskgraph.operators.ordering import with_row_number
from riskgraph.storage.scratch import materialize, run_concurrently

STEPS_PER_NAT = 1000

# After ASCII lowercasing, a word is a sequence of digits, a-z and non-ASCII characters.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Features:
    """N-gram features of up to `longest` words, space-joined and hashed into buckets by CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hash buckets of all unigrams, then all bigrams, and so on.

        Each distinct n-gram is hashed only once, regardless of how often it occurs in `texts`.
        """
        data, offsets, row_ids = _spaced_words(texts)
        word_ids = cut_bytes(data, offsets).dictionary_encode().indices.to_numpy()
        ngram_ids = np.zeros(len(word_ids) + 1, np.int64)
        for n in range(1, min(self.longest, len(word_ids)) + 1):
            unique_indices, ngram_ids = factorize_keys(
                ngram_ids[:-1] << 32 | word_ids[n - 1 :]
            )
            starts = offsets[unique_indices]
            checksums = crc32_of_ranges(
                data, starts, offsets[unique_indices + n] - starts - 1
            )
            in_same_row = row_ids[: len(ngram_ids)] == row_ids[n - 1 :]
            yield row_ids[n - 1 :][in_same_row], (checksums % self.buckets)[
                ngram_ids[in_same_row]
            ]


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios of the target corpus to the raw corpus."""

    features: Features
    gains: np.ndarray


def count_features(docs: DataFrame, features: Features = Features()) -> np.ndarray:
    """Count n-grams per bucket over all untruncated texts. Each task shuffles one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                for _, buckets in features.of(texts):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_buckets, counts[nonzero_buckets]], ["bucket", "count"]
        )

    partial = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def fit_importance_model(
    raw: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit per-bucket log-likelihood ratios on the `text` of both corpora, with add-one smoothing.

    Null and empty texts contribute nothing, and duplicate rows are each counted. An empty corpus
    has a uniform distribution over buckets.
    """
    raw_counts, target_counts = run_concurrently(
        raw.sparkSession,
        lambda: count_features(raw, features) + 1.0,
        lambda: count_features(target, features) + 1.0,
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    log_ratios = [math.floor(STEPS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios))


def weigh_documents(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` columns, all 0 for a text with no words."""

    def compute_weights(texts: pa.Array) -> tuple[np.ndarray, ...]:
        ngram_counts = np.zeros((model.features.longest, len(texts)), np.int64)
        weights = np.zeros(len(texts), np.int64)
        for counts, (row_ids, buckets) in zip(ngram_counts, model.features.of(texts)):
            counts += np.bincount(row_ids, minlength=len(texts))
            weights += np.diff(
                lengths_to_offsets(model.gains[buckets])[lengths_to_offsets(counts)]
            )
        return ngram_counts[0], ngram_counts.sum(axis=0), weights

    return with_computed_columns(
        docs,
        sanitized_text(),
        compute_weights,
        "n_words long, n_features long, weight long",
    )


def resample(
    weighted_docs: DataFrame, percent: float = 5, *, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and a 1-based `rank`, which is null for unsampled rows.

    Samples the top `percent` (rounded down) of rows with at least `min_words` words by score,
    breaking ties by smallest `doc_id`. Duplicate rows are ranked individually. Rows with a null ID
    have a null score and are ineligible. All rows are sorted, so drop wide columns first and join
    them back on the sampled IDs.
    """
    scored = materialize(
        weighted_docs.select(
            F.struct(*other_columns(weighted_docs, "score", "rank")).alias("row"),
            "doc_id",
            (F.col("weight") + _gumbel_noise(seed)).alias("score"),
            (F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)).alias(
                "takes_part"
            ),
        )
    )
    ranked = with_row_number(
        scored, ["takes_part"], [F.desc("score"), "doc_id"], "place", "field"
    )
    is_sampled = F.col("takes_part") & (
        F.col("place") * 100 <= F.col("field") * percent
    )
    return ranked.select(
        "row.*", "score", F.when(is_sampled, F.col("place")).alias("rank")
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-STEPS_PER_NAT * F.log(-F.log(uniform)))


def _spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of lowercased, space-terminated words, their offsets and their row indices."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, text_offsets = byte_view(pc.binary_join_element_wise(lowercased, b" ", b""))
    keep_mask = _IS_WORD_BYTE.take(data)
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    buffer = data[keep_mask]
    word_offsets = lengths_to_offsets(ends - starts + 1)
    buffer[word_offsets[1:] - 1] = ord(" ")
    return (
        buffer,
        word_offsets,
        np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(text_offsets))),
    )
