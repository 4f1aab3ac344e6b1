"""Helpers for running NumPy and Arrow code over a column in size-bounded slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskgraph.llm.corpus import other_columns

MAX_SLICE_BYTES = 3 << 20

# A task aggregates its partial counts once it has buffered this many rows.
MAX_BUFFERED_COUNTS = 1_000_000

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slices(batch: Batch) -> Iterator[Batch]:
    """Split a batch into slices of at most `MAX_SLICE_BYTES`. A larger row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from slices(batch[: len(batch) // 2])
        yield from slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[..., Iterable],
    schema: str,
    setup: Callable[[], tuple] = tuple,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `input_col`.

    `setup` runs once per task. Its results are passed to `compute` as extra arguments and released
    when the task ends.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resources = setup()
        for batch in batches:
            for batch_slice in slices(batch):
                columns = zip(compute(batch_slice, *resources), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused, and memory held while idle counts against the executor's limit.
        if resources:
            del resources
            gc.collect()
        pa.default_memory_pool().release_unused()

    # Wrapping the UDF in a generator evaluates it once per row, even if its output is filtered.
    return df.select(
        *other_columns(df, *return_type.names),
        F.inline(F.array(compute_udf(input_col))),
    )


def preaggregate_counts(
    counts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum `count` by `keys` within a task before the shuffle, using bounded memory."""

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        summed = grouped.aggregate([("count", "sum")]).select([*keys, "count_sum"])
        return summed.rename_columns([*keys, "count"]).to_batches()

    buffered = []
    for table in counts:
        buffered.append(table)
        if sum(map(len, buffered)) >= MAX_BUFFERED_COUNTS:
            yield from sum_counts(buffered)
            buffered = []
    if buffered:
        yield from sum_counts(buffered)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    row_indices = word_lists.value_parent_indices().filter(is_nonempty)
    return words.filter(is_nonempty).dictionary_encode(), row_indices.to_numpy()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct 64-bit key, and each key's code into that array.

    Every key writes its index into a hash table. Keys overwritten by a different key in a collision
    are rehashed and retried. This is much faster than sorting.
    """
    representatives = np.empty(len(keys), np.intp)
    pending = np.arange(len(keys))
    hashes = keys.view(np.uint64)
    while len(pending):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        bits = max(len(pending).bit_length() - 1, 1)
        slots = (hashes >> 64 - bits).view(np.intp)
        table = np.empty(1 << bits, np.int32)
        table[slots] = np.arange(len(slots), dtype=np.int32)
        occupants = table.take(slots).astype(np.intp)
        representatives[pending] = pending.take(occupants)
        collisions = np.flatnonzero(hashes.take(occupants) != hashes)
        pending = pending[collisions]
        hashes = hashes[collisions]
    unique_indices = np.flatnonzero(representatives == np.arange(len(keys)))
    codes = np.empty(len(keys), np.int32)
    codes[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, codes.take(representatives).astype(np.int64)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the exact sum of the integer values for each."""
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(values[order], starts)


def lists_by_row(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(num_rows + 1)).astype(np.int32), values
    )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
