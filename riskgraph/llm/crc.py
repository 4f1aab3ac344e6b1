"""Vectorized CRC-32 for many byte strings, batched into matrices of equal-length strings."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskgraph.llm.batches import run_starts

# The reflected CRC-32 polynomial used by zlib and Spark.
POLYNOMIAL = 0xEDB88320

# Wider rows are split into chunks of this width, so even a very long string needs few iterations.
MAX_COLUMNS = 64


def crc32_of_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each byte range in `data`, batching ranges of equal length."""
    checksums = np.zeros(len(starts), np.uint32)
    downcast_lengths = lengths.astype(np.min_scalar_type(lengths.max(initial=0)))
    sort_order = np.argsort(downcast_lengths, kind="stable")
    for indices in np.split(sort_order, run_starts(lengths[sort_order]))[1:]:
        matrix = sliding_window_view(data, lengths[indices[0]])[starts[indices]]
        checksums[indices] = crc32_of_rows(matrix)
    return checksums


def crc32_of_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each row of a byte matrix."""
    num_rows, width = matrix.shape
    if width <= MAX_COLUMNS:
        return ~_update_states(np.full(num_rows, 0xFFFFFFFF, np.uint32), matrix)
    # An all-ones initial state is equivalent to a zero state with the first four bytes inverted.
    # Leading zeros leave a zero state unchanged, so rows can be left-padded to 2**levels chunks.
    levels = ((width - 1) // MAX_COLUMNS).bit_length()
    padded = np.zeros((num_rows, MAX_COLUMNS << levels), np.uint8)
    padded[:, -width:] = matrix
    padded[:, -width : 4 - width] ^= 0xFF
    states = _update_states(
        np.zeros(num_rows << levels, np.uint32), padded.reshape(-1, MAX_COLUMNS)
    )
    zero_run_table = _ZERO_RUN_TABLE
    for _ in range(levels):
        states = _apply_zero_run(zero_run_table, states[::2]) ^ states[1::2]
        zero_run_table = _apply_zero_run(zero_run_table, zero_run_table)
    return ~states


def _update_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each row's CRC state with its bytes, one column at a time."""
    for column in matrix.T:
        states = _BYTE_TABLE.take(states.astype(np.uint8) ^ column) ^ states >> 8
    return states


def _apply_zero_run(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [table[byte][states >> 8 * byte & 255] for byte in range(4)]
    )


def _build_byte_table() -> np.ndarray:
    states = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        states = states >> 1 ^ (states & 1) * np.uint32(POLYNOMIAL)
    return states


def _build_zero_run_table() -> np.ndarray:
    """Build the 4x256 lookup table that advances a CRC state by `MAX_COLUMNS` zero bytes."""
    states = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    return _update_states(
        states.ravel(), np.zeros((states.size, MAX_COLUMNS), np.uint8)
    ).reshape(4, 256)


_BYTE_TABLE = _build_byte_table()
_ZERO_RUN_TABLE = _build_zero_run_table()
