"""Language identification with one character n-gram model per language.

The models use interpolated Kneser-Ney smoothing (Chen and Goodman, 1999). A text is assigned the
language with the lowest cross-entropy (bits per character), and is rejected if that exceeds the
language's threshold. Texts are lowercased, and each run of non-letters becomes one separator.

Each n-gram is hashed to 63 bits, with a fixed number of bits per character and the last character
in the lowest bits, so a shift gives its context and a mask gives its suffix. Spark counts all
n-grams in the training texts, and the model stores their hashes in sorted arrays. Apart from
unigrams, every entry needed to score a character has the same preceding character. Models too large
for one broadcast are therefore sharded by that character, even within one language, and each text's
bits are accumulated across shards.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    preaggregate_counts,
    lengths_to_offsets,
    slices,
    with_computed_columns,
)
from riskgraph.llm.corpus import sanitized_text
from riskgraph.operators.ordering import top_per_group
from riskgraph.storage.scratch import materialize

UNDETERMINED = "und"

# All labels are collected into one model, so a higher cardinality is treated as invalid input.
MAX_LANGUAGES = 10_000

# Training texts are split into folds 0 and 1. This fold ID denotes their union.
BOTH_FOLDS = 2

# Per-character costs are rounded to a multiple of this, so sums are exact in any order.
BIT_RESOLUTION = 2.0**-24

# For n-grams of one length: sorted n-gram hashes, their discounted probabilities, sorted context
# hashes, and each context's backoff weight.
NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """Fitted n-gram models and their rejection thresholds.

    `limits` maps each language, in alphabetical order, to its maximum bits per character. The
    n-grams remain in Spark as `entries` for the lifetime of the session, and are collected to the
    driver only one shard at a time.
    """

    order: int
    limits: dict[str, float]
    entries: DataFrame
    shards: int

    def levels(
        self, shard: int = 0, fold: int = BOTH_FOLDS
    ) -> dict[str, list[NgramLevel]]:
        """Collect each language's n-gram levels for one shard, starting with unigrams."""
        symbol_bits = _symbol_bits(self.order)
        prev_symbol = F.shiftright("gram", symbol_bits).bitwiseAND(
            (1 << symbol_bits) - 1
        )
        is_needed = (F.col("length") == 1) | (prev_symbol % self.shards == shard)
        entries = self.entries.where((F.col("fold") == fold) & is_needed).drop("fold")
        sorted_entries = entries.toArrow().to_pandas().sort_values("gram")
        models = {}
        for (lang, _), level in sorted_entries.groupby(["lang", "length"]):
            ngrams = level["gram"].to_numpy()
            discounted = level["discounted"].to_numpy()
            contexts, starts = np.unique(ngrams >> symbol_bits, return_index=True)
            backoff_weights = (1 - np.add.reduceat(discounted, starts)).clip(
                min=np.finfo(float).eps
            )
            models.setdefault(lang, []).append(
                (ngrams, discounted, contexts, backoff_weights)
            )
        return models


def fit_language_models(
    docs: DataFrame,
    *,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    min_margin: float = 1.5,
    shard_entries: int = 3_000_000,
    max_entries: int | None = None,
) -> LanguageModels:
    """Fit models on every row with a `lang` and a letter in its `text`, including duplicate rows.

    Rejection thresholds are calibrated by cross-fitting: each text is scored by its language's
    model trained on the other fold. A language's threshold is the `1 - false_rejection_rate`
    quantile of its bits per character, and at least `min_margin` times the median. A language with
    too few texts to populate both folds rejects nothing. Empty input yields no languages.

    By default all n-grams are retained. They are collected and broadcast in shards of about
    `shard_entries`, which does not affect results. If `max_entries` is set, the models are pruned
    to that total, longest n-grams first, trading accuracy for size.
    """
    labelled_df = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        F.pmod(F.hash("text"), F.lit(2)).alias("fold"),
        sanitized_text().alias("text"),
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            _gram_counts(*group, order)
            for group in _group_by_language_and_fold(batches)
        )
        return preaggregate_counts(counts, ["lang", "fold", "gram"])

    counts = labelled_df.mapInArrow(
        count_partition_ngrams, "lang string, fold int, gram bigint, count bigint"
    )
    entries, sizes = _estimate_probabilities(
        _kneser_ney_counts(counts, order), max_entries
    )
    num_shards = max(math.ceil(sum(sizes.values()) / shard_entries), 1)
    models = LanguageModels(order, dict.fromkeys(sizes, math.inf), entries, num_shards)
    quantiles = _calibrate_thresholds(labelled_df, models, 1 - false_rejection_rate)
    thresholds = {
        lang: max(upper, min_margin * median) for lang, (median, upper) in quantiles
    }
    return replace(models, limits=models.limits | thresholds)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the `lang_pred`, `score` (0 to 1), `bits_per_char` and `rejected` columns.

    Ties between languages are broken alphabetically. A text that is null or has no letters is
    labelled `und`, scores 0 and is rejected. If `models` has no languages, every text is `und`, but
    texts with letters are not rejected. Each row is scored independently on its full text.
    """
    order = models.order
    labels = np.array([*models.limits, UNDETERMINED], object)
    thresholds = np.array(list(models.limits.values()))

    def score_shard(
        levels: dict, shard_spec: tuple[int, int], texts: list[str]
    ) -> tuple:
        return total_bits(texts, list(levels.values()), order, *shard_spec)

    def predict(bits: np.ndarray, lengths: np.ndarray, texts: list[str]) -> tuple:
        is_blank = np.array([not any(map(str.isalpha, text)) for text in texts])
        if not len(bits):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                is_blank,
            )
        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        # Characters are strongly correlated, so use sqrt(n) as the effective sample size.
        score = 1 / np.exp2((min_bits - bits) * np.sqrt(lengths)).sum(axis=0)
        return (
            labels[np.where(is_blank, -1, best_idx)],
            np.where(is_blank, 0.0, score),
            pa.array(min_bits, mask=is_blank),
            is_blank | (min_bits > thresholds[best_idx]),
        )

    schema = "lang_pred string, score double, bits_per_char double, rejected boolean"
    return _over_shards(
        docs, [], models.shards, models.levels, score_shard, predict, schema
    )


def total_bits(
    texts: list[str],
    models: list[list[NgramLevel]],
    order: int,
    shard: int = 0,
    num_shards: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total bits of one shard's characters per model and text, and the text lengths."""
    ngrams, lengths = _hashed_grams(texts, order)
    codes, unique_ngrams = pd.factorize(ngrams, sort=True)
    symbol_bits = _symbol_bits(order)
    is_nonempty = lengths > 0
    in_shard = (
        unique_ngrams >> symbol_bits & (1 << symbol_bits) - 1
    ) % num_shards == shard
    starts = lengths_to_offsets(lengths)[:-1][is_nonempty]
    bits = np.zeros((len(models), len(texts)))
    costs = np.zeros(len(unique_ngrams))
    for model_bits, levels in zip(bits, models):
        exact_costs = -np.log2(_probabilities(unique_ngrams[in_shard], levels, order))
        costs[in_shard] = np.round(exact_costs / BIT_RESOLUTION) * BIT_RESOLUTION
        model_bits[is_nonempty] = np.add.reduceat(costs[codes], starts)
    return bits, lengths


def _over_shards(
    df: DataFrame,
    extra_columns: list[str],
    num_shards: int,
    load_shard: Callable[[int], object],
    score_shard: Callable[..., tuple],
    finalize: Callable[[np.ndarray, np.ndarray, list[str]], tuple],
    schema: str,
) -> DataFrame:
    """Add the columns that `finalize` computes from each text's bits per character.

    `score_shard` receives the output of `load_shard`, `(shard, num_shards)`, the texts and the
    `extra_columns` values, and returns the same structure as `total_bits`. Running totals
    are materialized with the rows after every shard except the last.
    """

    def accumulate_bits(
        shard: int, shard_broadcast: Broadcast, batch: pa.StructArray
    ) -> tuple:
        previous_bits, *values = batch.flatten()
        texts, *extra_values = (column.to_pylist() for column in values)
        bits, lengths = score_shard(
            shard_broadcast.value, (shard, num_shards), texts, *extra_values
        )
        if shard:
            bits += previous_bits.flatten().to_numpy().reshape(len(texts), -1).T
        if shard < num_shards - 1:
            return (list(bits.T),)
        return finalize(bits / lengths.clip(min=1), lengths, texts)

    for shard in range(num_shards):
        shard_broadcast = df.sparkSession.sparkContext.broadcast(load_shard(shard))
        input_col = F.struct(
            F.col("bits_per_char") if shard else F.lit(0),
            sanitized_text(),
            *extra_columns,
        )
        compute = partial(accumulate_bits, shard, shard_broadcast)
        if shard < num_shards - 1:
            df = materialize(
                with_computed_columns(
                    df, input_col, compute, "bits_per_char array<double>"
                )
            )
            shard_broadcast.destroy()
    return with_computed_columns(df, input_col, compute, schema)


def _symbol_bits(order: int) -> int:
    return min(63 // order, 16)


def _hashed_grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each character, and the n-gram count per text."""
    symbol_bits = _symbol_bits(order)
    code_points = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_table = np.zeros(unique_code_points[-1] + 1, np.uint16)
    for code_point in unique_code_points:
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_table[code_point] = 1 + ord(chr(code_point).lower()[0]) % (
                (1 << symbol_bits) - 1
            )
    symbols = symbol_table[code_points]
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    positions = np.flatnonzero(keep_mask)
    starts = np.searchsorted(
        positions, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    lengths = np.diff(starts)
    symbols = symbols[positions].astype(np.int64)
    ngrams = symbols.copy()
    for lag in range(1, order):
        symbols <<= symbol_bits
        ngrams[lag:] |= symbols[:-lag]
    for offset in range(order - 1):
        # Left-pad each text with separators so context does not leak from the previous text.
        ngrams[starts[:-1][lengths > offset] + offset] &= (
            1 << symbol_bits * (offset + 1)
        ) - 1
    return ngrams, lengths


def _probabilities(
    ngrams: np.ndarray, levels: list[NgramLevel], order: int
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context."""
    symbol_bits = _symbol_bits(order)
    probability = np.full(len(ngrams), 2.0**-symbol_bits)
    for length, (known_ngrams, discounted, contexts, backoff_weights) in enumerate(
        levels, 1
    ):
        suffixes = ngrams & ((1 << symbol_bits * length) - 1)
        probability *= _lookup_sorted(
            contexts, backoff_weights, suffixes >> symbol_bits, missing=1
        )
        probability += _lookup_sorted(known_ngrams, discounted, suffixes, missing=0)
    return probability


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: int
) -> np.ndarray:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], missing)


def _group_by_language_and_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, list]]:
    for batch in batches:
        for batch_slice in slices(batch):
            groups = {}
            for lang, fold, text in zip(
                *(column.to_pylist() for column in batch_slice.columns)
            ):
                groups.setdefault((lang, fold), []).append(text)
            yield from ((*key, texts) for key, texts in groups.items())


def _gram_counts(lang: str, fold: int, texts: list[str], order: int) -> pa.Table:
    codes, ngrams = pd.factorize(_hashed_grams(texts, order)[0])
    columns = [
        pa.repeat(lang, len(ngrams)),
        np.full(len(ngrams), fold, np.int32),
        ngrams,
    ]
    return pa.table(
        [*columns, np.bincount(codes)], names=["lang", "fold", "gram", "count"]
    )


def _kneser_ney_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return each model's n-grams of every length, with their `count` and context `total`.

    The highest order uses raw counts. Lower orders use continuation counts, the number of distinct
    preceding characters.
    """
    symbol_bits = _symbol_bits(order)
    suffixes = [
        F.struct(
            F.lit(length).alias("length"),
            F.col("gram").bitwiseAND((1 << symbol_bits * length) - 1).alias("gram"),
            F.col("gram")
            .bitwiseAND((1 << symbol_bits * min(length + 1, order)) - 1)
            .alias("longer"),
        )
        for length in range(1, order + 1)
    ]
    keys = ["lang", "fold", "length"]
    adjusted_counts_df = (
        counts_df.groupBy("lang", "fold", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("fold", F.explode(F.array("fold", F.lit(BOTH_FOLDS))))
        .select("lang", "fold", "count", F.inline(F.array(*suffixes)))
        .groupBy(*keys, "gram", "longer")
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys, "gram")
        .agg(
            F.sum(F.when(F.col("length") == order, F.col("count")).otherwise(1)).alias(
                "count"
            )
        )
    )
    context_window = Window.partitionBy(*keys, F.shiftright("gram", symbol_bits))
    return materialize(
        adjusted_counts_df.withColumn("total", F.sum("count").over(context_window))
    )


def _estimate_probabilities(
    counts_df: DataFrame, max_entries: int | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return n-gram probabilities after Ney's discounting, and the n-gram count per language."""
    language_stats = counts_df.groupBy("lang").agg(
        F.count("*"), F.count_distinct("fold")
    )
    sizes = sorted(language_stats.take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"The texts are labelled with more than {MAX_LANGUAGES} languages."
        )
    keys = ["lang", "fold", "length"]
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discounts = counts_df.groupBy(*keys).agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    if max_entries is not None and sizes:
        max_per_model = max(
            1, max_entries // sum(num_folds for _, _, num_folds in sizes)
        )
        order_by = ["length", F.desc("count"), "gram"]
        counts_df = top_per_group(counts_df, keys[:2], order_by, max_per_model, "rank")
    discounted = ((F.col("count") - F.col("discount")) / F.col("total")).alias(
        "discounted"
    )
    entries = counts_df.join(F.broadcast(discounts), keys).select(
        *keys, "gram", discounted
    )
    return materialize(entries), {lang: size for lang, size, _ in sizes}


def _calibrate_thresholds(
    labelled_df: DataFrame, models: LanguageModels, quantile: float
) -> list:
    """Return the median and `quantile` of held-out bits per character for each language."""
    order = models.order

    def score_shard(
        fold_models: list[dict], shard_spec: tuple[int, int], texts: list, *keys: list
    ) -> tuple:
        bits = np.zeros((1, len(texts)))
        lengths = np.zeros(len(texts), int)
        groups = {}
        for i, key in enumerate(zip(*keys)):
            groups.setdefault(key, []).append(i)
        for (lang, fold), indices in groups.items():
            if levels := fold_models[1 - fold].get(lang):
                held_out = [texts[i] for i in indices]
                bits[:, indices], lengths[indices] = total_bits(
                    held_out, [levels], order, *shard_spec
                )
        return bits, lengths

    scored_df = _over_shards(
        labelled_df,
        ["lang", "fold"],
        models.shards,
        lambda shard: [models.levels(shard, fold) for fold in (0, 1)],
        score_shard,
        lambda bits, lengths, _: (pa.array(bits[0], mask=lengths == 0),),
        "bits_per_char double",
    )
    # Rounding up to 0.01 bits keeps cardinality low, so exact percentiles need little memory.
    quantiles = F.percentile(
        F.ceil(F.col("bits_per_char") * 100) / 100, [0.5, quantile]
    )
    return (
        scored_df.groupBy("lang").agg(quantiles.alias("quantiles")).dropna().collect()
    )
