"""Toxicity scoring by positive-unlabelled (PU) learning, which needs no clean examples.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The loss on clean
text can therefore be estimated as the loss on unlabelled text minus the prior times the loss on
toxic text. Training keeps this estimate non-negative to avoid overfitting. See Kiryo, Niu, du
Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The classifier is linear over binary hashed features: lower-case words and their prefixes. One
insult thus counts as much in a long text as in a short one. An L1 penalty keeps most weights at
zero, so training alternates between two steps: Spark aggregates the full gradient over all rows to
select the features whose gradient exceeds the penalty, and these are then fitted on all rows with a
reduced penalty. See Meinshausen, "Relaxed Lasso" (2007).
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    byte_view,
    cut_bytes,
    lists_by_row,
    lengths_to_offsets,
    slices,
    sorted_distinct,
    split_words,
    with_computed_columns,
)
from riskgraph.llm.corpus import broadcast_if_small, sanitized_text
from riskgraph.operators.joins import skew_aware_join
from riskgraph.storage.scratch import materialize_with_metrics, materialized_briefly

# Number of feature hashing buckets, which bounds the model size regardless of the corpus.
BUCKETS = 1 << 22
BUCKET_BYTES = 3

STEM_LENGTHS = (4, 5, 6)

# Longer runs of letters are split into several words.
MAX_WORD_LENGTH = 40

ROUNDS = 2
STEPS = 200
LEARNING_RATE = 0.2

# Fraction of the L1 penalty applied when fitting the selected features.
RELAXATION = 0.03

# A partial gradient is large even for a few texts, so each task processes several files.
FILES_PER_GRADIENT = 8

# Up to this many terms in total, grouped rows are summed on the driver. The result is the same.
LOCAL_TERMS = 2_000_000

# Maps weights to the summed scores of all rows and of the toxic rows; see `score_sums`.
Sums = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log odds are `bias` plus the `weights` of its terms' `buckets`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def widened(self, buckets: np.ndarray) -> ToxicityModel:
        """Return an equivalent model over the positive-weight buckets plus the given `buckets`."""
        is_active = self.weights > 0
        new_buckets = np.setdiff1d(buckets, self.buckets[is_active])
        weights = np.append(self.weights[is_active], np.zeros(len(new_buckets)))
        return ToxicityModel(
            np.append(self.buckets[is_active], new_buckets), weights, self.bias
        )


@dataclass(frozen=True)
class PURisk:
    """Sigmoid-loss PU risk for `rows` texts with class prior `prior` and `confirmed` positives."""

    prior: float
    rows: float
    confirmed: float

    def with_gradient(self, sums: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the non-negative risk and the gradient for the next descent step.

        While the estimated loss on clean text is negative, the step pushes it back towards zero.
        """
        unlabelled_loss = sums[0] / self.rows
        toxic_loss = sums[1] * (self.prior / self.confirmed)
        clean_loss = unlabelled_loss - toxic_loss
        risk = self.prior - toxic_loss[-1] + max(clean_loss[-1], 0)
        return (
            risk,
            (clean_loss - toxic_loss if clean_loss[-1] >= 0 else -clean_loss)[:-1],
        )


def fit_toxicity_model(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, *, penalty: float = 1.0
) -> ToxicityModel:
    """Fit a model with the `doc_id`s in `toxic_ids` as positives and all `docs` as unlabelled.

    `prior` is the fraction of toxic rows in `docs`. All rows and terms are used, without sampling.
    With n confirmed texts, a feature is selected if its net benefit exceeds that of `penalty` times
    log n of them, since the strongest spurious feature also improves with n.

    Null texts are treated as empty, and long texts are not truncated. Duplicate texts share a total
    weight of one in both the positive and unlabelled sets, so they add no evidence. Null or unknown
    ids are ignored. With no confirmed rows, as in an empty table, there is no risk to minimise and
    the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("The class prior must lie between 0 and 1.")
    log_odds = math.log(prior / (1 - prior))
    model = ToxicityModel(np.zeros(0, int), np.zeros(0), log_odds)
    weighted, risk = _weighted_texts(docs, toxic_ids, prior)
    if risk is None:
        return model
    gradient_per_example = risk.prior / risk.confirmed * prior * (1 - prior)
    cost = penalty * max(math.log(risk.confirmed), 0) * gradient_per_example
    hashed = with_computed_columns(
        weighted, sanitized_text(), _packed_buckets, "buckets binary"
    )
    with materialized_briefly(hashed.drop("text")) as texts:
        for _ in range(ROUNDS):
            # Reset the bias: at its fitted value, the gradient of false negatives would vanish.
            model = replace(model, bias=log_odds)
            model = model.widened(_growing_buckets(texts, model, risk, cost))
            model = minimise_risk(
                grouped_sums(texts, model), model, risk, RELAXATION * cost
            )
    return model.widened(np.zeros(0, int))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text; 0.5 or above means more likely toxic than not.

    Null or empty texts get the lowest score. Rows are scored independently, including duplicates.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array, places: np.ndarray) -> list[np.ndarray]:
        rows, terms = _row_bucket_pairs(texts, places)
        totals = np.bincount(rows, model_bc.value["weights"][terms], len(texts))
        return [_sigmoid(model_bc.value["bias"] + totals)]

    return with_computed_columns(
        docs,
        sanitized_text(),
        score_batch,
        "score double",
        lambda: (_places(model_bc),),
    )


def term_buckets(terms: pa.Array) -> np.ndarray:
    """Hash each term to its bucket. Whole words have a trailing `$`; stems do not."""
    encoded = terms.dictionary_encode()
    distinct_terms = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, distinct_terms), np.int64, len(distinct_terms)
    )
    return (hashes % BUCKETS)[encoded.indices.to_numpy()]


def score_sums(groups: pa.Table | pa.RecordBatch) -> Sums:
    """Build a function that sums scores over groups of rows with identical `terms`.

    Each group has a total weight (`rows`) and a confirmed weight (`toxic`). The function takes the
    model weights followed by the bias. For all rows and for the confirmed rows, it returns the
    gradient of the summed scores, followed by the sum itself.
    """
    term_lists = pa.chunked_array(groups["terms"]).combine_chunks()
    group_idx = term_lists.value_parent_indices().to_numpy()
    terms = term_lists.flatten().to_numpy().astype(int)
    counts = [groups[name].to_numpy() for name in ("rows", "toxic")]

    def compute_sums(weights: np.ndarray) -> np.ndarray:
        scores = _sigmoid(
            np.bincount(group_idx, weights[terms], len(term_lists)) + weights[-1]
        )
        totals = np.zeros((2, len(weights) + 1))
        for total, count in zip(totals, counts):
            gradients = count * scores * (1 - scores)
            total[:-2] = np.bincount(terms, gradients[group_idx], len(weights) - 1)
            total[-2:] = gradients.sum(), (count * scores).sum()
        return totals

    return compute_sums


def minimise_risk(
    sums_fn: Sums, start: ToxicityModel, risk: PURisk, cost: float
) -> ToxicityModel:
    """Fit the weights and bias with Adam, constraining term weights to be non-negative."""
    weights = np.append(start.weights, start.bias)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        gradient = risk.with_gradient(sums_fn(weights))[1]
        gradient[:-1] += cost
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        update = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-18)
        weights -= LEARNING_RATE * (1 - step / STEPS) * update
        weights[:-1] = weights[:-1].clip(min=0)
    return ToxicityModel(start.buckets, weights[:-1], float(weights[-1]))


def grouped_sums(texts: DataFrame, model: ToxicityModel) -> Sums:
    """Build a `Sums` over all hashed texts, grouped by the model buckets they contain."""
    sc = texts.sparkSession.sparkContext
    model_bc = sc.broadcast(vars(model))

    def select_model_terms(packed: pa.Array, places: np.ndarray) -> list[pa.Array]:
        rows, buckets = _unpack_buckets(packed)
        terms = places[buckets]
        return [
            lists_by_row(pa.array(terms[terms >= 0]), rows[terms >= 0], len(packed))
        ]

    features = with_computed_columns(
        texts,
        F.col("buckets"),
        select_model_terms,
        "terms array<int>",
        lambda: (_places(model_bc),),
    )
    groups, metrics = materialize_with_metrics(
        features.groupBy("terms").agg(
            F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")
        ),
        terms=F.sum(F.size("terms")),
    )
    if metrics["terms"] <= LOCAL_TERMS:
        return score_sums(groups.toArrow())

    def compute_distributed_sums(weights: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum((score_sums(batch)(weights_bc.value) for batch in batches), 0.0)
            )
            nonzero_idx = np.flatnonzero(sums)
            yield pa.record_batch(
                [nonzero_idx, sums[nonzero_idx]], names=["place", "sum"]
            )

        weights_bc = sc.broadcast(weights)
        totals = np.zeros((2, len(weights) + 1))
        partial_sums = groups.mapInArrow(compute_partial_sums, "place long, sum double")
        indices, sums = (
            partial_sums.groupBy("place").agg(F.sum("sum")).toArrow().columns
        )
        weights_bc.destroy()
        totals.flat[indices.to_numpy()] = sums.to_numpy()
        return totals

    return compute_distributed_sums


def _weighted_texts(
    docs: DataFrame, toxic_ids: DataFrame, prior: float
) -> tuple[DataFrame, PURisk | None]:
    """Return each `text` with its unlabelled (`rows`) and `toxic` weights, and the PU risk."""
    texts = docs.select("doc_id", "text", F.xxhash64(sanitized_text()).alias("digest"))
    confirmed_ids = toxic_ids.select("doc_id", F.lit(1).alias("hit")).distinct()
    counts = skew_aware_join(
        texts.drop("text"), confirmed_ids, ["doc_id"], "left"
    ).groupBy("digest")
    confirmed_fraction = F.col("hits") / F.col("copies")
    counts, metrics = materialize_with_metrics(
        counts.agg(F.count("*").alias("copies"), F.count("hit").alias("hits")),
        rows=F.sum("copies"),
        hits=F.sum("hits"),
        texts=F.count("*"),
        confirmed=F.sum(confirmed_fraction),
        unusual=F.count_if(
            is_duplicate_or_toxic := F.col("copies") + F.col("hits") > 1
        ),
    )
    non_default_counts = broadcast_if_small(
        counts.where(is_duplicate_or_toxic), metrics["unusual"]
    )
    weighted = texts.join(non_default_counts, "digest", "left").fillna(
        {"copies": 1, "hits": 0}
    )
    weighted = weighted.select(
        "text",
        (1 / F.col("copies")).alias("rows"),
        (confirmed_fraction / F.col("copies")).alias("toxic"),
    )
    if not metrics["hits"]:
        return weighted, None
    # The fraction of toxic rows that are confirmed does not depend on the row weights.
    n_toxic_texts = metrics["confirmed"] * prior * metrics["rows"] / metrics["hits"]
    return weighted, PURisk(
        n_toxic_texts / metrics["texts"], metrics["texts"], metrics["confirmed"]
    )


def _growing_buckets(
    texts: DataFrame, model: ToxicityModel, risk: PURisk, cost: float
) -> np.ndarray:
    """Return the buckets where a larger weight would lower the risk by more than the L1 `cost`."""
    model_bc = texts.sparkSession.sparkContext.broadcast(vars(model))

    def compute_partial_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        gradient = np.zeros(BUCKETS)
        weights[model_bc.value["buckets"]], bias = (
            model_bc.value["weights"],
            model_bc.value["bias"],
        )
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            rows, buckets = _unpack_buckets(chunk["buckets"])
            scores = _sigmoid(np.bincount(rows, weights[buckets], len(chunk)) + bias)
            loss_weights = chunk["rows"].to_numpy() / risk.rows
            loss_weights -= 2 * risk.prior / risk.confirmed * chunk["toxic"].to_numpy()
            np.add.at(gradient, buckets, (loss_weights * scores * (1 - scores))[rows])
        nonzero_idx = np.flatnonzero(gradient)
        yield pa.record_batch(
            [nonzero_idx, gradient[nonzero_idx]], names=["bucket", "slope"]
        )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(len(texts.inputFiles()) // FILES_PER_GRADIENT, parallelism)
    partial_gradients = texts.coalesce(n_partitions).mapInArrow(
        compute_partial_gradient, "bucket long, slope double"
    )
    gradient = partial_gradients.groupBy("bucket").agg(F.sum("slope").alias("slope"))
    candidates = gradient.where(F.col("slope") < -float(cost)).select("bucket")
    return candidates.toArrow()["bucket"].to_numpy()


def _places(model_bc: Broadcast) -> np.ndarray:
    """Build a lookup array from each bucket to its index in the model, or -1 if absent."""
    buckets = model_bc.value["buckets"]
    positions = np.full(BUCKETS, -1, np.int32)
    positions[buckets] = np.arange(len(buckets))
    return positions


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased runs of letters in `tokens` and the source token index of each."""
    lowered = pc.ascii_trim(pc.utf8_lower(tokens), string.punctuation)
    is_word = pc.and_(
        pc.utf8_is_alpha(lowered), pc.less(pc.binary_length(lowered), MAX_WORD_LENGTH)
    )
    is_word = is_word.to_numpy(zero_copy_only=False)
    word_pattern = rf"([\pL\pM]{{1,{MAX_WORD_LENGTH}}})"
    matches = [
        regex.findall(word_pattern, token)
        for token in lowered.filter(~is_word).to_pylist()
    ]
    matches = pa.array(matches, pa.list_(pa.string()))
    token_idx = (
        np.flatnonzero(is_word),
        np.flatnonzero(~is_word)[matches.value_parent_indices()],
    )
    return pa.concat_arrays(
        [lowered.filter(is_word), matches.flatten()]
    ), np.concatenate(token_idx)


def _row_bucket_pairs(
    texts: pa.Array, places: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs, mapping buckets through `places` if it is given."""
    tokens, rows = split_words(texts)
    words, token_of_word = _extract_words(tokens.dictionary.cast(pa.string()))
    terms = [pc.binary_join_element_wise(words, "$", "")]
    token_idx = [token_of_word]
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        terms.append(
            pc.utf8_slice_codeunits(words, 0, length).filter(lengths >= length)
        )
        token_idx.append(token_of_word[lengths >= length])
    buckets = term_buckets(pa.concat_arrays(terms))
    features = buckets if places is None else places[buckets]
    token_idx = np.concatenate(token_idx)[features >= 0]
    features = features[features >= 0]
    features_by_token = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(token_idx, minlength=len(tokens.dictionary))),
        features[np.argsort(token_idx, kind="stable")],
    ).take(tokens.indices)
    feature_rows = rows[features_by_token.value_parent_indices().to_numpy()]
    pairs = sorted_distinct(feature_rows << 32 | features_by_token.flatten().to_numpy())
    return pairs >> 32, pairs & 0xFFFFFFFF


def _packed_buckets(texts: pa.Array) -> list[pa.Array]:
    """Pack each text's buckets into a binary value, using `BUCKET_BYTES` bytes per bucket."""
    rows, buckets = _row_bucket_pairs(texts)
    data = buckets.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :BUCKET_BYTES].ravel()
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))) * BUCKET_BYTES
    return [cut_bytes(data, offsets).cast(pa.binary())]


def _unpack_buckets(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_packed_buckets` into (row, bucket) pairs."""
    data, offsets = byte_view(packed)
    padded = np.zeros((len(data) // BUCKET_BYTES, 4), np.uint8)
    padded[:, :BUCKET_BYTES] = data.reshape(-1, BUCKET_BYTES)
    rows = np.arange(len(packed)).repeat(np.diff(offsets) // BUCKET_BYTES)
    return rows, padded.view("<u4").ravel().astype(int)
