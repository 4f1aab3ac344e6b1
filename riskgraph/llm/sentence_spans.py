"""Deduplicate passages using sliding sentence spans and word windows.

Every short span of consecutive sentences is hashed, and the hashes are matched across the corpus.
The first occurrence of a span is kept; sentences covered by later occurrences are removed. Spans
slide by one sentence, so they cover duplicate passages of any length.

A passage can also start and end mid-sentence, so word windows are compared the same way. To avoid
emitting a row per word, each window is anchored at its n-gram with the smallest hash (its
minimizer), and adjacent windows with the same anchor are merged into an anchored span. Equal
windows have equal anchors, so only variants (anchored spans with the same anchor but different
content) are compared window by window. See Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting" (2003).

Each task first deduplicates spans locally within each slice of its input. Only the earliest span
per hash in a slice is compared with the rest of the corpus, so a passage shared by every text does
not become a hot key, and each span is shuffled once.

In scripts without spaces between words, a word is an ideograph, a run of kana between ideographs,
or the letters up to a vowel sign or tone mark.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    byte_view,
    lengths_to_offsets,
    run_starts,
    slices,
    split_words,
    with_computed_columns,
)
from riskgraph.llm.corpus import (
    broadcast_if_small,
    column_names,
    other_columns,
    sanitized_text,
)
from riskgraph.storage.scratch import materialize_with_metrics, materialized_briefly

# A sentence ends at a newline or at terminal punctuation followed by whitespace. Trailing
# whitespace is part of the sentence.
_SENTENCE = re.compile(
    r"\s*+(?=\S)(?:[^.!?。！？\n]++|[.!?]++(?=\S))*+[.!?。！？]*+\s*+"
)

# Han ideographs and CJK punctuation. Each character counts as one word.
_IDEOGRAPHS = "、。\u3400-\u9fff\uf900-\ufaff！，：；？\U00020000-\U0003ffff"

# The vowel signs and tone marks of Thai, Lao, Myanmar and Khmer, and the Tibetan syllable dot.
_MARKS = "\u0e30-\u0e3a\u0e47-\u0e4e\u0eb0-\u0ebc\u0ec8-\u0ece\u0f0b\u102b-\u103e\u17b6-\u17d3"

_UNSPACED_SCRIPT = re.compile(f"([{_IDEOGRAPHS}])|([{_MARKS}]+)")
_SPACING_REPLACEMENT = r"\2 \1 "

_LETTER = rf"[^\s{_IDEOGRAPHS}{_MARKS}]"
_WORD = f"{_LETTER}++[{_MARKS}]*+|[{_MARKS}]++|[{_IDEOGRAPHS}]"
_WORD_WITH_SPACE = re.compile(rf"(?:\A\s*+)?(?:{_WORD})\s*", re.ASCII)

# One row per sentence or word span: its document key, its bounds, and the two halves of the hash
# used as its partition key. `wording` is the hash of all the span's words and is only set for
# anchored spans. `low` is null for spans already resolved within their slice.
_SPANS_SCHEMA = (
    "doc_id long, version int, start int, end int, high long, low long, wording long, "
    "is_repeat boolean, has_variants boolean"
)

_RESULT_SCHEMA = (
    "text string, n_sentences int, n_removed_sentences int, n_removed_chars int"
)


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum sizes for a repeated span to count as a duplicate rather than a chance match.

    A span needs `sentences` sentences totaling `min_words` words, or fewer sentences totaling
    `ample_words`. A span of `passage_words` words qualifies regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 51

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying [start, end) spans starting and ending at each sentence."""
        word_offsets = [0, *accumulate(word_counts)]
        min_sentences = self.sentences
        min_words = self.min_words
        ample_words = self.ample_words
        bounds = set()
        for idx, offset in enumerate(word_offsets):
            end = max(
                idx + min_sentences, bisect_left(word_offsets, offset + min_words)
            )
            if (end := min(end, bisect_left(word_offsets, offset + ample_words))) < len(
                word_offsets
            ):
                bounds.add((idx, end))
            start = min(
                idx - min_sentences, bisect_right(word_offsets, offset - min_words) - 1
            )
            if (
                start := max(
                    start, bisect_right(word_offsets, offset - ample_words) - 1
                )
            ) >= 0:
                bounds.add((start, idx))
        return sorted(bounds)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to it. Blank text has no sentences."""
    return [] if text.isspace() else _SENTENCE.findall(text)


def remove_repeated_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove duplicate sentence and word spans that meet `thresholds` from `text`.

    The first occurrence is kept, ordered by `doc_id` and then by position in the text. Sentences
    match if their words match. Adds `n_sentences` (in the input), `n_removed_sentences` (removed
    entirely) and `n_removed_chars`.

    All rows are preserved, even if their text becomes empty; null text stays null. Duplicate rows
    count as one document and get the same result. Null ids sort first, and different texts with
    the same id are ordered by hash. Long texts are never truncated. Empty input returns no rows.
    """

    def hash_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in _ordered_slices(batches):
            yield _hash_spans(batch_slice, thresholds)
            yield _hash_stretches(batch_slice, thresholds.passage_words)

    def hash_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _hash_windows(batch_slice, thresholds.passage_words)
            for batch_slice in _ordered_slices(batches)
        )

    keyed_df = docs.select(*_document_key_columns(), sanitized_text().alias("text"))
    is_repeat = F.col("is_repeat")
    is_word_span = F.col("of_words")
    with materialized_briefly(
        _shared_runs(keyed_df.mapInArrow(hash_partition_spans, _SPANS_SCHEMA))
    ) as spans_df:
        # Duplicate anchored spans are removed whole. The rest may share windows with their variants.
        window_starts_df = spans_df.where(~is_repeat).withColumn(
            "end", F.col("end") - thresholds.passage_words + 1
        )
        variants_df = keyed_df.select(
            "*", F.struct("doc_id", "version").alias("document")
        ).join(
            _collect_ranges_by_document(window_starts_df, window_starts=is_word_span),
            "document",
        )
        duplicate_windows_df = _shared_runs(
            variants_df.mapInArrow(hash_partition_windows, _SPANS_SCHEMA)
        )
        duplicates_df = spans_df.where(is_repeat).unionByName(
            duplicate_windows_df.withColumn("of_words", F.lit(True))
        )
        cuts_df = _collect_ranges_by_document(
            duplicates_df, sentence_cuts=~is_word_span, word_cuts=is_word_span
        )
    result_cols = column_names(_RESULT_SCHEMA)
    joined_df = docs.select(
        F.struct(*other_columns(docs, *result_cols)).alias("row"),
        F.struct(*_document_key_columns()).alias("document"),
        F.make_valid_utf8("text").alias("text"),
    ).join(cuts_df, "document", "left")
    deduped_df = with_computed_columns(
        joined_df,
        F.struct("text", "sentence_cuts", "word_cuts"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduped_df.select("row.*", *result_cols)


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("version"),
    ]


def _shared_runs(hashed_df: DataFrame) -> DataFrame:
    """Return duplicates of earlier spans, flagged `is_repeat`, and anchored spans with variants."""
    ordered_window = Window.partitionBy("high", "low").orderBy(
        "doc_id", "version", "start"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unresolved = F.col("low").isNotNull()
    content_hash = F.col("wording")
    is_duplicate = (F.rank().over(ordered_window) > 1) & content_hash.eqNullSafe(
        F.first(content_hash).over(full_window)
    )
    content_differs = F.min(content_hash).over(full_window) != F.max(content_hash).over(
        full_window
    )
    has_variants = F.when(
        is_unresolved, content_differs | F.max("has_variants").over(full_window)
    )
    flagged_df = hashed_df.select(
        F.struct("doc_id", "version").alias("document"),
        "start",
        "end",
        content_hash.isNotNull().alias("of_words"),
        F.when(is_unresolved, is_duplicate)
        .otherwise(F.col("is_repeat"))
        .alias("is_repeat"),
        has_variants.otherwise(F.col("has_variants")).alias("has_variants"),
    )
    return flagged_df.where(F.col("is_repeat") | F.col("has_variants")).drop(
        "has_variants"
    )


def _collect_ranges_by_document(spans_df: DataFrame, **conditions: Column) -> DataFrame:
    """Merge spans into ranges (`starts`, `ends`) per `document`, with one column per condition.

    The ranges are counted so that a small result can be broadcast, which avoids shuffling the texts.
    """

    def merge_ranges(kind: str) -> Column:
        starts = F.col(f"{kind}_start")
        ends = F.col(f"{kind}_end")
        merged_starts = F.filter(
            starts, lambda start, idx: ~(start <= F.get(ends, idx - 1)).eqNullSafe(True)
        )
        merged_ends = F.filter(
            ends, lambda end, idx: ~(end >= F.get(starts, idx + 1)).eqNullSafe(True)
        )
        return F.struct(merged_starts.alias("starts"), merged_ends.alias("ends")).alias(
            kind
        )

    spans_by_kind = {
        kind: F.collect_set(F.when(condition, F.struct("start", "end")))
        for kind, condition in conditions.items()
    }
    bounds = [
        F.sort_array(spans_by_kind[kind][bound]).alias(f"{kind}_{bound}")
        for kind in conditions
        for bound in ("start", "end")
    ]
    ranges_df, metrics = materialize_with_metrics(
        spans_df.groupBy("document")
        .agg(*bounds)
        .select("document", *map(merge_ranges, conditions)),
        ranges=F.sum(sum(F.size(f"{kind}.starts") for kind in conditions)),
    )
    return broadcast_if_small(ranges_df, metrics["ranges"] or 0)


def _ordered_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices, each deduplicated and sorted by document key."""
    for docs in (batch_slice for batch in batches for batch_slice in slices(batch)):
        ids = docs["doc_id"]
        keys = ids.is_valid().cast(pa.int64()), ids.fill_null(0), docs["version"]
        yield docs.take(np.unique(np.column_stack(keys), axis=0, return_index=True)[1])


def _first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same composite key."""
    order = np.lexsort(keys)
    is_first = np.zeros(len(order), bool)
    first_indices = np.empty_like(order)
    for key in keys:
        is_first[run_starts(key[order])] = True
    first_indices[order] = order[is_first][is_first.cumsum() - 1]
    return first_indices


def _resolve_duplicates_in_slice(
    docs: pa.RecordBatch,
    doc_indices: np.ndarray,
    bounds: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    content_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build span rows, leaving only the first per hash unresolved. Spans must be sorted earliest first.

    Resolved spans are partitioned by document instead of by hash.
    """
    doc_keys = docs.select(["doc_id", "version"]).take(doc_indices)
    indices = np.arange(len(doc_indices))
    first_indices = _first_occurrence_indices(high, low)
    is_resolved = first_indices != indices
    has_variants = np.zeros(len(doc_indices), bool)
    is_repeat = (
        is_resolved
        if content_hashes is None
        else _first_occurrence_indices(first_indices, content_hashes) != indices
    )
    has_variants[first_indices[is_resolved & ~is_repeat]] = True
    doc_partition_keys = (
        doc_keys["doc_id"].fill_null(0).to_numpy() ^ doc_keys["version"].to_numpy()
    )
    columns = [
        *doc_keys.columns,
        *bounds.astype(np.int32),
        np.where(is_resolved, doc_partition_keys, high),
        pa.array(low, mask=is_resolved),
        (
            pa.nulls(len(doc_indices), pa.int64())
            if content_hashes is None
            else content_hashes
        ),
        is_repeat,
        has_variants[first_indices],
    ]
    return pa.record_batch(columns, column_names(_SPANS_SCHEMA))


def _hash_spans(docs: pa.RecordBatch, thresholds: SpanThresholds) -> pa.RecordBatch:
    """Return one row with a 96-bit hash per sentence span."""
    span_counts, digests, bounds = [], [], []
    for text, is_unspaced in zip(
        docs["text"].to_pylist(), _may_contain_unspaced_script(docs["text"])
    ):
        sentences = split_sentences(text)
        if is_unspaced:
            sentences = [
                _UNSPACED_SCRIPT.sub(_SPACING_REPLACEMENT, sentence)
                for sentence in sentences
            ]
        sentences = [sentence.split() for sentence in sentences]
        sentence_digests = b"".join(
            [xxhash.xxh3_128_digest(" ".join(words)) for words in sentences]
        )
        spans = thresholds.spans(list(map(len, sentences)))
        digests += [
            xxhash.xxh3_128_digest(sentence_digests[16 * start : 16 * end])
            for start, end in spans
        ]
        span_counts.append(len(spans))
        bounds += spans
    doc_indices = np.repeat(np.arange(len(docs)), span_counts)
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    span_bounds = np.array(bounds, np.int32).reshape(-1, 2).T
    return _resolve_duplicates_in_slice(
        docs, doc_indices, span_bounds, high, low & 0xFFFFFFFF
    )


def _may_contain_unspaced_script(texts: pa.Array) -> np.ndarray:
    """Flag texts with a UTF-8 character of three or more bytes, which all unspaced scripts require."""
    data, offsets = byte_view(texts)
    return np.diff(np.flatnonzero(data >= 0xE0).searchsorted(offsets)) > 0


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash and document index, and the offset of each document's first word."""
    if _may_contain_unspaced_script(texts).any():
        texts = pc.replace_substring_regex(
            texts, _UNSPACED_SCRIPT.pattern, _SPACING_REPLACEMENT
        )
    words, doc_indices = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, vocabulary)), np.int64)
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    return hashes[words.indices.to_numpy()], doc_indices, offsets


def _hash_stretches(docs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return one row per anchored span, keyed by the hash of its anchor."""
    word_hashes, doc_indices, offsets = _hash_words(docs["text"])
    ngram_size = (window_size + 1) // 2
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    ngrams_per_window = window_size - ngram_size + 1
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.int64)
    for shift in range(ngram_size):
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= 0x2545F4914F6CDD1D
    # Store each n-gram's position in the window in the low bits, so ties go to the leftmost one.
    position_mask = (1 << ngrams_per_window.bit_length()) - 1
    ranks = ngram_hashes & ~position_mask
    min_ranks = ranks[:n_windows].copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_ranks, ranks[shift : shift + n_windows] | shift, out=min_ranks)
    window_starts = np.flatnonzero(
        doc_indices[:n_windows] == doc_indices[window_size - 1 :]
    )
    anchors, first_indices, window_counts = np.unique(
        window_starts + (min_ranks[window_starts] & position_mask),
        return_index=True,
        return_counts=True,
    )
    starts = window_starts[first_indices]
    bounds = np.array([starts, starts + window_counts + window_size - 1])
    digests = [
        xxhash.xxh3_64_digest(word_hashes[start:end])
        for start, end in zip(*bounds.tolist())
    ]
    content_hashes = np.frombuffer(b"".join(digests), np.int64)
    span_bounds = bounds - offsets[doc_indices[starts]]
    high = ngram_hashes[anchors]
    return _resolve_duplicates_in_slice(
        docs,
        doc_indices[starts],
        span_bounds,
        high,
        np.full_like(high, -1),
        content_hashes,
    )


def _hash_windows(docs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return one row with a 96-bit hash per word window in each document's `window_starts` ranges."""
    word_hashes, doc_indices, offsets = _hash_words(docs["text"])
    range_starts, range_ends = docs["window_starts"].flatten()
    range_offsets = np.repeat(offsets[:-1], range_starts.value_lengths())
    ranges = (
        range_offsets + bound.flatten().to_numpy()
        for bound in (range_starts, range_ends)
    )
    starts = np.flatnonzero(_coverage_mask(*ranges, len(word_hashes)))
    digests = [
        xxhash.xxh3_128_digest(word_hashes[start : start + window_size])
        for start in starts.tolist()
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    span_bounds = (
        np.array([starts, starts + window_size]) - offsets[doc_indices[starts]]
    )
    return _resolve_duplicates_in_slice(
        docs, doc_indices[starts], span_bounds, high, low & 0xFFFFFFFF
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def _remove_spans(docs: pa.StructArray) -> Iterator[tuple]:
    results = []
    texts, *cut_columns = docs.flatten()
    for text, sentence_cuts, word_cuts in zip(texts.to_pylist(), *cut_columns):
        sentences = split_sentences(text or "")
        if not sentences or not sentence_cuts.is_valid:
            results.append((text, len(sentences), 0, 0))
            continue
        words = _WORD_WITH_SPACE.findall(text)
        is_char_removed = np.zeros(len(text), bool)
        for segments, cuts in (sentences, sentence_cuts), (words, word_cuts):
            starts, ends = (bound.values.to_numpy() for bound in cuts.values())
            is_char_removed |= _coverage_mask(starts, ends, len(segments)).repeat(
                list(map(len, segments))
            )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        deduped_text = code_points[~is_char_removed].tobytes().decode("utf-32-le")
        is_sentence_removed = np.logical_and.reduceat(
            is_char_removed, [0, *accumulate(map(len, sentences[:-1]))]
        )
        results.append(
            (
                deduped_text,
                len(sentences),
                int(is_sentence_removed.sum()),
                len(text) - len(deduped_text),
            )
        )
    return zip(*results)
