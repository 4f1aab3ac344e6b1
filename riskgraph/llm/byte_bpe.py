"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
running BPE on the pair's bytes alone yields the same two tokens. The encoder therefore applies no
merges. It takes the longest match at each position and backtracks to a shorter one when no
compatible token follows. See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    byte_view,
    cut_bytes,
    lengths_to_offsets,
    with_computed_columns,
)
from riskgraph.llm.corpus import sanitized_text

# The GPT-2 pre-tokenization pattern, which splits a text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task caches this many token pairs, and roughly as many short text chunks.
MEMO_ENTRIES = 150_000
CACHE_CHUNK_BYTES = 64

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Also includes the final UTF-8 byte of each non-ASCII whitespace character.
_MAY_END_SPACE = _IS_SPACE | np.isin(
    np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a `.tiktoken` file. Each line has a Base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add a `token_ids` column that encodes each full text, without special tokens.

    The ids are an array or, if `packed`, little-endian uint32 bytes that data loaders can
    memory-map. `round_trip` also adds the `decoded` column of `decode`, computed in the same worker.
    Null or empty texts have no tokens. Rows are encoded independently, without deduplication.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), merge_rules(ranks))
    )

    def setup() -> tuple[Encoder, pa.Array]:
        return Encoder(*vocab_bc.value), _tokens_by_id(vocab_bc.value[0])

    def encode_batch(
        texts: pa.Array, encoder: Encoder, tokens: pa.Array
    ) -> list[pa.Array]:
        ids = encoder.encode_texts(texts)
        return [
            _pack_token_ids(ids) if packed else ids,
            *([_decode_token_ids(ids, tokens)] if round_trip else []),
        ]

    schema = "token_ids binary" if packed else "token_ids array<int>"
    schema += ", decoded binary" if round_trip else ""
    return with_computed_columns(docs, sanitized_text(), encode_batch, schema, setup)


def decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the `token_ids` array into a binary `decoded` column, which may not be valid UTF-8.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, gives null.
    """
    tokens = _tokens_by_id(ranks)
    ids = F.col("token_ids")
    return with_computed_columns(
        docs,
        ids,
        lambda id_lists: [_decode_token_ids(id_lists, tokens)],
        "decoded binary",
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return the tokens indexed by id, with nulls for unused ids and a trailing null sentinel."""
    by_id = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        by_id[rank] = token
    return pa.array(by_id, pa.binary())


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    data = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
    return cut_bytes(
        data, 4 * lengths_to_offsets(id_lists.value_lengths().to_numpy())
    ).cast(pa.binary())


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    )
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    unknown_cumsum = lengths_to_offsets(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    is_valid = pc.and_(
        id_lists.is_valid(), pa.array(np.diff(unknown_cumsum[row_offsets]) == 0)
    )
    data, byte_offsets = byte_view(token_bytes)
    return pc.if_else(is_valid, cut_bytes(data, byte_offsets[row_offsets]), None).cast(
        pa.binary()
    )


def merge_rules(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token id to the pair of token ids that merge to form it."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merge_rules, pair_to_id = {}, {}
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        for split in range(1, len(token)):
            pair = ranks.get(token[:split]), ranks.get(token[split:])
            both_exist = (split == 1 or pair[0] in merge_rules) and (
                split == len(token) - 1 or pair[1] in merge_rules
            )
            if both_exist and _are_compatible(*pair, merge_rules, pair_to_id):
                merge_rules[ranks[token]], pair_to_id[pair] = pair, ranks[token]
                break
        else:
            raise ValueError(
                f"Token {token!r} is not a merge of two tokens of lower rank."
            )
    return merge_rules


def _are_compatible(left: int, right: int, merge_rules: dict, pair_to_id: dict) -> bool:
    """Check that no merge would cross the token boundary, by undoing merges in reverse order."""
    rank_limit = math.inf
    while pair_to_id.get((left, right), math.inf) >= rank_limit:
        if left in merge_rules and (left > right or right not in merge_rules):
            rank_limit, left = left, merge_rules[left][1]
        elif right in merge_rules:
            # On a rank tie the leftmost merge applies first; here that is the cross-boundary one.
            rank_limit = right + 1
            right = merge_rules[right][0]
        else:
            return True
    return False


class Encoder:
    """Per-task BPE encoder that holds the Aho-Corasick automaton and the caches."""

    def __init__(
        self, ranks: Mapping[bytes, int], merge_rules: dict[int, tuple[int, int]]
    ):
        pair_to_id = {pair: token for token, pair in merge_rules.items()}
        self._fit = lru_cache(MEMO_ENTRIES)(
            lambda a, b: _are_compatible(a, b, merge_rules, pair_to_id)
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._longest_token = max(map(len, ranks))
        self._memo: dict[bytes, tuple[int, ...]] = {}
        # The automaton matches strings, so decode as Latin-1 to get one character per byte.
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        # Map each trie prefix to a linked list of matching tokens, longest first: (id, length, next).
        self._matches = {"": None}
        for token in self._automaton:
            for length in range(1, len(token) + 1):
                if (prefix := token[:length]) not in self._matches:
                    rank = self._automaton.get(prefix, None)
                    shorter = self._matches[prefix[:-1]]
                    self._matches[prefix] = (
                        shorter if rank is None else (rank, length, shorter)
                    )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct chunk only once.

        No match of the split pattern extends from non-whitespace into whitespace, so texts can
        safely be chunked at the start of each whitespace run.
        """
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPACE[data[1:]] & ~_MAY_END_SPACE[data[:-1]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = cut_bytes(data, chunk_offsets).dictionary_encode()
        if len(self._memo) > MEMO_ENTRIES:
            # Common words tend to be cached early, so keep the oldest entries and evict the rest.
            self._memo = dict(islice(self._memo.items(), MEMO_ENTRIES // 2))
        get_cached = self._memo.get
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            get_cached(chunk) or self._encode_chunk(chunk) for chunk in distinct_chunks
        ]
        ids_by_chunk = pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))),
            np.fromiter(chain.from_iterable(ids), np.int32),
        ).take(chunks.indices)
        row_offsets = ids_by_chunk.offsets.take(
            np.searchsorted(chunk_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(
            row_offsets.cast(pa.int32()), ids_by_chunk.values
        )

    def _encode_chunk(self, chunk: bytes) -> tuple[int, ...]:
        text = chunk.decode()
        if text[0] == " " and text[1:].isalpha():
            ids = self.encode_piece(chunk)
        else:
            pieces = map(str.encode, self._split(text))
            get_cached = self._memo.get
            ids = tuple(
                chain(
                    *[get_cached(piece) or self.encode_piece(piece) for piece in pieces]
                )
            )
        if len(chunk) <= CACHE_CHUNK_BYTES:
            self._memo[chunk] = ids
        return ids

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Encode by longest match, backtracking when no token is compatible with the previous one.

        Only one valid token sequence leads to each position, so no position is entered twice.
        """
        text = piece.decode("latin-1")
        longest_prefix = self._automaton.longest_prefix
        matches = self._matches
        is_compatible = self._fit
        max_token_len = self._longest_token
        tokens, match_stack, pos = [], [], 0
        while lookahead := text[pos : pos + max_token_len]:
            match = matches[lookahead[: longest_prefix(lookahead)]]
            while tokens and not is_compatible(tokens[-1], match[0]):
                while (match := match[2]) is None:
                    tokens.pop()
                    match = match_stack.pop()
                    pos -= match[1]
            tokens.append(match[0])
            match_stack.append(match)
            pos += match[1]
        return tuple(tokens)
