"""Score texts by their code length in bits under a context-mixing model with hashed contexts.

Texts are processed bit by bit. For each order n, a hash of the preceding n bytes indexes counts
from the training corpus, which give the log odds of the next bit. A logistic mixer combines these
using weights selected by a gate, and an adaptive probability map (APM) calibrates the result.
See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

Counts can be summed in any order, so Spark aggregates them over the whole corpus. The mixer and APM
learn online: they are reset for each text and take a gradient step after each block. A score is
therefore an achievable code length for the text, and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import MAX_SLICE_BYTES, factorize_keys, with_computed_columns
from riskgraph.llm.context_table import (
    MAX_BROADCAST_BITS,
    MAX_ORDER,
    ODDS_STEPS,
    PAGE_BITS,
    SHARD_BITS,
    ContextModel,
    Contexts,
    ask_shards,
    assemble_table,
    odds_in_answers,
    odds_in_table,
)
from riskgraph.llm.corpus import column_names, other_columns, sanitized_text
from riskgraph.storage.scratch import materialize_with_metrics

SCORES_SCHEMA = "n_bytes long, bits double, bits_per_byte double"

BLOCK_BYTES = 512
MIXER_RATE = 0.001
MAP_RATE = 0.0002
MAX_STEP = 0.1

# The APM is piecewise linear through the origin, with knots at plus and minus these log odds.
APM_KNOTS = (2.0, 15.0)
APM_RANGE = (-1, 2)

# The gate selects weights by nibble and by whether the highest-order context is confident, meaning
# that its absolute log odds reach this threshold.
CONFIDENT_LOG_ODDS = 1.5

# Initial weight of each order relative to the next higher one: (not confident, confident).
INITIAL_DECAY = (0.7, 0.3)

# Number of texts processed in lockstep, chosen so that each step fits in the CPU cache.
NUM_LANES = 32

# The APM bounds log odds to +/-34, so a product of this many inverse probabilities fits in a double.
FACTORS_PER_LOG = 16

# Converts (not confident, confident) weights into base weights and a delta for confident bits.
_GATE_TERMS = np.float32([[1, 0], [-1, 1]])

# Maps all windows of a batch of texts to packed log odds with axes (window, nibble, order).
LookupFn = Callable[[np.ndarray], np.ndarray]


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    *,
    shard_bits: int | None = None,
    bundle_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add `n_bytes`, the code length in `bits`, and `bits_per_byte` for each full text.

    The end-of-text marker counts as a byte, so a null or empty text has one byte. Rows are scored
    independently, and identical texts get identical scores. Empty input returns no rows.

    A model that fits in worker memory is broadcast, which avoids shuffling the texts. A larger
    model, or one with more than `2**shard_bits` slots if that is set, is queried in bundles of
    about `bundle_bytes` of text. Both settings affect only the query plan, not the scores.
    """
    if shard_bits is not None and shard_bits < PAGE_BITS:
        raise ValueError(
            f"A shard holds whole pages, so it needs at least {PAGE_BITS} bits."
        )
    contexts = model.contexts
    if contexts.slot_bits > (shard_bits or MAX_BROADCAST_BITS):
        return _score_in_bundles(docs, model, shard_bits or SHARD_BITS, bundle_bytes)
    table_bc = docs.sparkSession.sparkContext.broadcast(assemble_table(model))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        return _scores(
            texts, contexts, partial(odds_in_table, table_bc.value, contexts)
        )

    return with_computed_columns(docs, sanitized_text(), score_batch, SCORES_SCHEMA)


def _score_in_bundles(
    docs: DataFrame, model: ContextModel, shard_bits: int, bundle_bytes: int
) -> DataFrame:
    """Score texts in bundles, hash-partitioned by a unique row id so duplicates cause no skew."""
    contexts = model.contexts
    score_cols = column_names(SCORES_SCHEMA)

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_fn = partial(odds_in_answers, responses, contexts)
        scores = _scores(bundle["text"].combine_chunks(), contexts, lookup_fn)
        return pa.table([bundle["number"], *scores], names=["number", *score_cols])

    row = F.struct(*other_columns(docs, *score_cols))
    text = sanitized_text("row.text")
    keyed_docs, metrics = materialize_with_metrics(
        docs.select(row.alias("row"), F.monotonically_increasing_id().alias("number")),
        windows=F.sum(F.octet_length(text) + MAX_ORDER + 1),
    )
    num_bundles = (metrics["windows"] or 0) // bundle_bytes + 1

    def assign_bundles() -> DataFrame:
        bundle_id = F.pmod(F.xxhash64("number"), F.lit(num_bundles))
        return keyed_docs.select(
            bundle_id.alias("bundle"), "number", text.alias("text")
        )

    responses = ask_shards(
        assign_bundles().drop("number"), num_bundles, model, shard_bits
    )
    cogrouped = assign_bundles().groupBy("bundle").cogroup(responses.groupBy("bundle"))
    scores = cogrouped.applyInArrow(score_bundle, f"number long, {SCORES_SCHEMA}")
    return keyed_docs.join(scores, "number").select("row.*", *score_cols)


def _scores(
    texts: pa.Array, contexts: Contexts, lookup_fn: LookupFn
) -> tuple[np.ndarray, ...]:
    """Score texts, looking up each distinct window once and batching texts of similar length."""
    windows, starts, ends = contexts.windows(texts)
    unique_indices, codes = factorize_keys(windows)
    # The last row is padding with zero log odds: each padded bit costs one bit and has no gradient.
    window_odds = np.zeros((len(unique_indices) + 1, 2, len(contexts.orders)), np.int32)
    window_odds[:-1] = lookup_fn(windows[unique_indices])
    blocks = sliding_window_view(np.pad(codes, (0, BLOCK_BYTES)), BLOCK_BYTES)
    sizes, bits = ends - starts, np.zeros(len(texts))
    for lanes in np.split(np.argsort(-sizes), range(NUM_LANES, len(texts), NUM_LANES)):
        mixers = _Mixers(len(lanes), len(contexts.orders))
        for offset in range(0, sizes[lanes[0]], BLOCK_BYTES):
            block = blocks[starts[lanes] + offset]
            remaining = sizes[lanes] - offset
            for lane in np.flatnonzero(remaining < BLOCK_BYTES):
                block[lane, remaining[lane] :] = len(unique_indices)
            odds = np.ascontiguousarray(
                window_odds.take(block, axis=0).transpose(2, 0, 3, 1)
            )
            bits[lanes] += mixers.code(odds.view(np.int8))
            lanes = lanes[remaining > BLOCK_BYTES]
    bits -= 8 * (-sizes % BLOCK_BYTES)
    return sizes, bits, bits / sizes


class _Mixers:
    """Mixer weights and APM slopes for a batch of texts, with one set per nibble.

    All log odds are for the observed bit. The gate ignores their sign, and the mixer and APM are odd
    functions, so this is equivalent to predicting the probability of a 1.
    """

    def __init__(self, texts: int, num_orders: int):
        raw_weights = (
            np.float32(INITIAL_DECAY)[:, None]
            ** np.arange(num_orders, dtype=np.float32)[::-1]
        )
        self.weights = np.tile(
            raw_weights / raw_weights.sum(axis=1, keepdims=True), (2, texts, 1, 1)
        )
        self.slopes = np.zeros((2, texts, 1, len(APM_KNOTS)), np.float32)
        self.slopes[..., -1] = 1

    def code(self, odds: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each active text's next block, and take a gradient step.

        `odds` has axes (nibble, text, order, bit). The active texts must be the first in the batch.
        """
        weights = self.weights[:, : odds.shape[1]]
        slopes = self.slopes[:, : odds.shape[1]]
        is_confident = np.abs(odds[:, :, -1:]) >= round(CONFIDENT_LOG_ODDS * ODDS_STEPS)
        inputs = odds.astype(np.float32)
        gate = is_confident.view(np.int8).astype(np.float32)
        sums = (_GATE_TERMS / ODDS_STEPS @ weights) @ inputs
        mixed = sums[:, :, 1:] * gate
        mixed += sums[:, :, :1]
        ramps = np.empty((*odds.shape[:2], len(APM_KNOTS), odds.shape[3]), np.float32)
        for i, knot in enumerate(APM_KNOTS):
            mixed.clip(-knot, knot, out=ramps[:, :, i : i + 1])
        errors = np.exp(-slopes @ ramps, out=mixed)
        inverse_probs = errors + 1

        errors /= inverse_probs
        gate *= errors
        gradient = np.stack(
            [np.vecdot(errors, inputs), np.vecdot(gate, inputs)], axis=2
        )
        weights += (MIXER_RATE / ODDS_STEPS * _GATE_TERMS.T @ gradient).clip(
            -MAX_STEP, MAX_STEP
        )
        slopes[:, :, 0] += (MAP_RATE * np.vecdot(errors, ramps)).clip(
            -MAX_STEP, MAX_STEP
        )
        slopes.clip(*APM_RANGE, out=slopes)
        factors = inverse_probs.reshape(*odds.shape[:2], FACTORS_PER_LOG, -1)
        return np.log2(factors.prod(axis=2, dtype=float)).sum(axis=2).sum(axis=0)
