"""A hash table of next-bit log odds for byte n-gram contexts, sized to the corpus.

Each slot predicts one nibble in one context. It has a cell for each of the 16 possible values, and
stores the log odds of the 15 binary decisions that distinguish them.

A table that fits in worker memory is broadcast. A larger one stays distributed: texts are grouped
into bundles, and each bundle queries the shards for the distinct cells it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    MAX_BUFFERED_COUNTS,
    byte_view,
    cut_bytes,
    run_starts,
    slices,
    sorted_distinct,
)
from riskgraph.llm.corpus import sanitized_text
from riskgraph.storage.scratch import materialize

# Sentinels for the start and end of each text. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

# A byte and its longest context must fit in one 64-bit window.
MAX_ORDER = 7

# Like vocabulary size, the number of distinct contexts grows roughly as sqrt(corpus bytes).
SLOTS_PER_ROOT = 64

# Log2 of the number of slots per page (the unit of storage) and per shard (the unit of lookup).
PAGE_BITS, SHARD_BITS = 12, 22

# Log2 of the slot count of the largest table to broadcast (256 MB). Sharded lookup shuffles several
# times the corpus size through disk, so it is reserved for tables that are too large to broadcast.
MAX_BROADCAST_BITS = 24

# Each shard replica serves about as many cells as this many bundles request across all shards.
BUNDLES_PER_COPY = 16

# Additive smoothing: the pseudocount for both values of a bit.
PRIOR_COUNT = 0.2

# Log odds are quantized to one byte, in steps of 1 / ODDS_STEPS.
ODDS_STEPS = 10

# Number of windows hashed and looked up at a time, chosen to fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 13

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Keys (windows or cells) and their occurrence counts.
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Contexts:
    """The context orders (lengths in bytes) and the size of the hash table they share."""

    orders: Sequence[int] = (1, 2, 3, 5)
    slot_bits: int = 19

    def __post_init__(self):
        if list(self.orders) != sorted(
            {*self.orders} & {*range(1, MAX_ORDER + 1)} or {1}
        ):
            raise ValueError(f"Orders must ascend and lie between 1 and {MAX_ORDER}.")

    @classmethod
    def for_corpus(cls, n_bytes: int) -> Contexts:
        """Size the table for a corpus, with default orders: 32 MB for 1 GB, 16 GB for 100 TB."""
        num_slots = math.ceil(SLOTS_PER_ROOT * math.sqrt(n_bytes))
        return cls(slot_bits=max((num_slots - 1).bit_length(), PAGE_BITS))

    def slots(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Hash each window's context of the given order and return its slot's first cell index."""
        hashes = windows << 8 >> 64 - 8 * order
        hashes *= np.uint64(pow(_GOLDEN_RATIO_64, order, 2**64))
        return (hashes >> 64 - self.slot_bits << 4).view(np.int64)

    def steps(self) -> np.ndarray:
        """Return the XOR masks that map a slot's first cell to the cell of each byte's two nibbles.

        The high nibble uses the context's own slot, and selects another slot for the low nibble.
        """
        high, low = np.divmod(np.arange(256, dtype=np.uint64), 16)
        slot_mask = (high + 1) * np.uint64(_GOLDEN_RATIO_64) >> 64 - self.slot_bits
        return np.stack([high, slot_mask << 4 | low]).view(np.int64)

    def cells(self, windows: np.ndarray) -> np.ndarray:
        """Return the cell indices for the given windows, with axes (nibble, order, window)."""
        slots = np.stack([self.slots(windows, order) for order in self.orders])
        return (
            slots ^ self.steps().take((windows >> 56).view(np.int64), axis=1)[:, None]
        )

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a window of each byte and its longest context, and each text's start and end index.

        The current byte is the most significant. Windows between two texts belong to neither.
        """
        lowered = pc.ascii_lower(texts).cast(pa.binary())
        data, offsets = byte_view(
            pc.binary_join_element_wise(START * MAX_ORDER, lowered, END, b"")
        )
        windows = np.ndarray(len(data) - MAX_ORDER, "<u8", data, strides=1)
        mask = np.uint64(2**64 - 256 ** (MAX_ORDER - self.orders[-1]))
        return windows & mask, offsets[:-1], offsets[1:] - MAX_ORDER


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the log `odds` of each non-empty `page`, stored as 16 bytes per slot."""

    contexts: Contexts
    pages: DataFrame


def fit_context_model(
    docs: DataFrame, contexts: Contexts | None = None
) -> ContextModel:
    """Fit a model by counting the bytes that follow each context in the full, ASCII-lowercased texts.

    If `contexts` is omitted, the table is sized to the corpus. Null texts are treated as empty, and
    duplicate rows are each counted. Empty input gives a model that predicts 0.5 for every bit.
    """
    if contexts is None:
        contexts = Contexts.for_corpus(
            docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        )
    cells_per_page = 16 << min(contexts.slot_bits, PAGE_BITS)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch_slice for batch in batches for batch_slice in slices(batch["text"])
        )
        for window_counts in _window_counts(texts, contexts):
            cells, counts = _cell_counts(window_counts, contexts)
            page_ids, offsets = cells // cells_per_page, (
                cells & cells_per_page - 1
            ).astype(np.uint16)
            order = np.argsort(
                page_ids.astype(np.min_scalar_type(page_ids.max())), kind="stable"
            )
            starts = run_starts(page_ids := page_ids[order])
            packed = [
                _pack_binary(values[order], starts) for values in (offsets, counts)
            ]
            yield pa.record_batch(
                [page_ids[starts], *packed], names=["page", "places", "counts"]
            )

    def compute_page_odds(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells_per_page, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _unpack_binary(batch["places"], np.uint16),
                _unpack_binary(batch["counts"], np.int64),
            )
        yield pa.record_batch(
            {"page": key, "odds": [_slot_odds(counts.reshape(-1, 16)).tobytes()]}
        )

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_cells, "page long, places binary, counts binary"
    )
    pages = partial_counts.groupBy("page").applyInArrow(
        compute_page_odds, "page long, odds binary"
    )
    return ContextModel(contexts, materialize(pages))


def assemble_shard(pages: pa.Table, slot_bits: int) -> np.ndarray:
    """Assemble a shard's pages into a dense array. Missing pages get zero log odds."""
    shard = np.zeros(16 << slot_bits, np.int8)
    by_page = shard.reshape(-1, 16 << min(slot_bits, PAGE_BITS))
    for page_id, page in zip(pages["page"].to_pylist(), pages["odds"]):
        by_page[page_id % len(by_page)] = np.frombuffer(page.as_buffer(), np.int8)
    return shard


def assemble_table(model: ContextModel) -> np.ndarray:
    """Collect the full table to the driver, one shard at a time to limit the result size."""
    shard_bits = min(model.contexts.slot_bits, SHARD_BITS)
    table = np.empty(16 << model.contexts.slot_bits, np.int8)
    for shard_id, shard in enumerate(table.reshape(-1, 16 << shard_bits)):
        pages = model.pages.where(
            F.shiftright("page", SHARD_BITS - PAGE_BITS) == shard_id
        )
        shard[:] = assemble_shard(pages.toArrow(), shard_bits)
    return table


def odds_in_table(
    table: np.ndarray, contexts: Contexts, windows: np.ndarray
) -> np.ndarray:
    """Look up packed log odds in the full table. The result has axes (window, nibble, order)."""
    chunks = np.split(windows, range(WINDOWS_PER_STEP, len(windows), WINDOWS_PER_STEP))
    chunk_odds = (_cell_odds(table, contexts.cells(chunk)) for chunk in chunks)
    return np.concatenate(
        [np.ascontiguousarray(odds.transpose(2, 0, 1)) for odds in chunk_odds]
    )


def _cell_odds(shard: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the log odds of the four bits of each cell's nibble, packed into an int32."""
    slots = cells & -16
    nibbles = (cells & 15).astype(np.int8)
    odds = np.empty((*cells.shape, 4), np.int8)
    for bit in range(4):
        nodes = (1 << bit) + (nibbles >> 4 - bit)
        odds[..., bit] = shard.take(slots + nodes) * (2 * (nibbles >> 3 - bit & 1) - 1)
    return odds.view(np.int32)[..., 0]


def ask_shards(
    texts: DataFrame, num_bundles: int, model: ContextModel, shard_bits: int
) -> DataFrame:
    """Fetch the `odds` that each `bundle` of texts needs from each `shard`. Ids are zero-based.

    Requests are deduplicated within a bundle, so common contexts do not become hot keys. Every
    bundle queries every shard, so shards are replicated enough to keep group sizes bounded.
    """
    contexts = model.contexts
    num_shards = 1 << model.contexts.slot_bits - shard_bits
    num_replicas = math.ceil(num_bundles / (num_shards * BUNDLES_PER_COPY))

    def build_requests(bundle: pa.Table) -> pa.Table:
        windows = sorted_distinct(contexts.windows(bundle["text"].combine_chunks())[0])
        cells = sorted_distinct(contexts.cells(windows).ravel())
        shard_ids, offsets = np.divmod(cells, 16 << shard_bits)
        starts = run_starts(shard_ids)
        bundle_ids = pa.repeat(bundle["bundle"][0], len(starts))
        offsets = pa.array(map(_as_gaps, np.split(offsets, starts[1:])), pa.binary())
        return pa.table(
            {"bundle": bundle_ids, "shard": shard_ids[starts], "places": offsets}
        )

    def serve_requests(requests: pa.Table, pages: pa.Table) -> pa.Table:
        shard = assemble_shard(pages, shard_bits)
        requested_cells = (
            _from_gaps(encoded.as_buffer()) for encoded in requests["places"]
        )
        odds = pa.array(
            [_cell_odds(shard, cells).tobytes() for cells in requested_cells],
            pa.binary(),
        )
        return requests.select(["bundle", "shard"]).append_column("odds", odds)

    requests = texts.groupBy("bundle").applyInArrow(
        build_requests, "bundle long, shard long, places binary"
    )
    requests = requests.withColumn("copy", F.col("bundle") % num_replicas)
    pages = model.pages.select(
        "*",
        F.shiftright("page", shard_bits - PAGE_BITS).alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
            "copy"
        ),
    )
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        pages.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        serve_requests, "bundle long, shard long, odds binary"
    )


def odds_in_answers(
    answers: pa.Table, contexts: Contexts, windows: np.ndarray
) -> np.ndarray:
    """Like `odds_in_table`, but reads a bundle's `ask_shards` rows. Requires all of its windows."""
    cells = contexts.cells(windows).transpose(2, 0, 1)
    odds = _unpack_binary(answers.sort_by("shard")["odds"].combine_chunks(), np.int32)
    return odds[np.unique(cells, return_inverse=True)[1].reshape(cells.shape)]


def _window_counts(batches: Iterable[pa.Array], contexts: Contexts) -> Iterator[Counts]:
    """Count the windows in a task, flushing partial counts whenever the buffer fills up."""
    buffered = []
    for texts in batches:
        windows = np.sort(contexts.windows(texts)[0])
        starts = run_starts(windows)
        windows, counts = windows[starts], np.diff(starts, append=len(windows))
        in_text = windows >> 56 != START[0]
        buffered.append((windows[in_text], counts[in_text]))
        if sum(len(keys) for keys, _ in buffered) >= 2 * MAX_BUFFERED_COUNTS:
            buffered = [_merge_counts(buffered)]
            if len(buffered[0][0]) >= MAX_BUFFERED_COUNTS:
                yield buffered.pop()
    if buffered:
        yield _merge_counts(buffered)


def _cell_counts(window_counts: Counts, contexts: Contexts) -> Counts:
    """Convert sorted window counts to cell counts, rolling up each order from the next higher one."""
    (windows, counts), cell_counts = window_counts, []
    for order in reversed(contexts.orders):
        starts = run_starts(windows >> 8 * (MAX_ORDER - order))
        windows, counts = windows[starts], np.add.reduceat(counts, starts)
        slots = contexts.slots(windows, order)
        cell_counts += [
            (slots ^ masks[windows >> 56], counts) for masks in contexts.steps()
        ]
    return tuple(map(np.concatenate, zip(*cell_counts)))


def _merge_counts(partial_counts: Sequence[Counts]) -> Counts:
    """Sum partial counts by key. Each input is sorted, so the stable sort only has to merge them."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _slot_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each slot's 16 counts to the log odds of a 1 at each node, in 1-based heap order."""
    odds = np.zeros(counts.shape, np.int8)
    for num_nodes in (1, 2, 4, 8):
        log_counts = np.log(
            counts.reshape(len(counts), num_nodes, 2, -1).sum(axis=3) + PRIOR_COUNT
        )
        quantized = np.rint((log_counts[..., 1] - log_counts[..., 0]) * ODDS_STEPS)
        odds[:, num_nodes : 2 * num_nodes] = quantized.clip(-127, 127)
    return odds


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value, which Spark shuffles as opaque bytes."""
    offsets = np.append(starts, len(values)) * values.itemsize
    return cut_bytes(values.view(np.uint8), offsets).cast(pa.binary())


def _as_gaps(places: np.ndarray) -> bytes:
    """Delta-encode sorted offsets, low bytes first, so the high bytes compress well in a shuffle."""
    return (
        np.diff(places, prepend=0)
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _from_gaps(deltas: pa.Buffer) -> np.ndarray:
    return np.frombuffer(deltas, np.uint8).reshape(4, -1).T.copy().view("<i4").cumsum()


def _unpack_binary(packed: pa.Array, dtype: type) -> np.ndarray:
    return byte_view(packed)[0].view(dtype)
