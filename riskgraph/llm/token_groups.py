"""Encoding texts with two tokenizers, and cutting them wherever tokens of both end."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskgraph.llm.batches import (
    byte_view,
    cut_bytes,
    lists_by_row,
    lengths_to_offsets,
    run_starts,
    sum_by_key,
)

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# A task remembers how words align until they take this many bytes.
CACHE_BYTES = 80 << 20

WORDS_PER_CHUNK = 24

# The ids of a pair are held in one number, with this many bits for each.
ID_BITS = 20


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with their tokens' bytes."""

    a_json: str
    b_model: bytes
    a_tokens: pa.Array
    b_tokens: pa.Array
    keeps_words_apart: bool
    """Whether no token reaches from a word into the space after it."""


def read_tokenizers(byte_bpe_path: str, piece_model_path: str) -> TokenizerPair:
    """Load a `tokenizers` JSON file and a SentencePiece model. Executors need neither file."""
    a_json = Path(byte_bpe_path).read_text("utf-8")
    b_model = Path(piece_model_path).read_bytes()
    a = Tokenizer.from_str(a_json)
    b = SentencePieceProcessor(model_proto=b_model)
    # A byte-level entry shows a printable byte as itself, and the others as U+0100 onwards.
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    as_byte = dict(enumerate(hidden, 256))
    entries = (a.id_to_token(number) or "" for number in range(a.get_vocab_size()))
    a_tokens = [
        entry.translate(as_byte).encode("latin-1", "replace") for entry in entries
    ]
    b_tokens = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(number)
            else piece.replace("▁", " ").encode()
        )
        for number, piece in enumerate(b.id_to_piece(list(range(len(b)))))
    ]
    if max(len(a_tokens), len(b_tokens)) > 1 << ID_BITS:
        raise ValueError(f"A vocabulary may have {1 << ID_BITS} tokens at most.")
    with_inner_space = (token for token in a_tokens + b_tokens if b" " in token[1:])
    keeps_words_apart = not any(
        _word_ends(np.frombuffer(b"\n\n" + token, np.uint8)).size
        for token in with_inner_space
    )
    arrays = (pa.array(tokens, pa.large_binary()) for tokens in (a_tokens, b_tokens))
    return TokenizerPair(a_json, b_model, *arrays, keeps_words_apart)


class _Tokens(NamedTuple):
    """The tokens of some words end to end: their ids, their words and the offsets of their ends."""

    ids: np.ndarray
    words: np.ndarray
    ends: np.ndarray


class Aligner:
    """Aligns the texts of one task.

    If both tokenizers keep words apart, a text aligns as its words do, one after the other. Each
    distinct word is then encoded and aligned just once.
    """

    def __init__(self, pair: TokenizerPair):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.pair, self.memo = pair, None
        self.a = Tokenizer.from_str(pair.a_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pair.b_model)

    def align(self, texts: pa.Array) -> list:
        """The `SIZES` of each text, its groups, its distinct pairs, and the links of each pair."""
        words, rows = self._words(texts)
        known = self._aligned(words.dictionary)
        used = words.indices.to_numpy()
        # An empty text has no tokens, though the space put before it has some within a run.
        is_spoilt = pc.binary_length(texts).to_numpy() == 0
        is_spoilt[rows[known["n_a"].to_numpy()[used] == 0]] = True
        used, rows = used[~is_spoilt[rows]], rows[~is_spoilt[rows]]

        bounds = rows.searchsorted(np.arange(len(texts) + 1))
        sizes = (
            np.diff(lengths_to_offsets(known[name].to_numpy()[used])[bounds])
            for name in SIZE_COLUMNS
        )
        groups = pc.binary_join(
            lists_by_row(known["groups"].take(used), rows, len(texts)), ";"
        )
        pairs = known["pairs"].take(used)
        links = known["links"].take(used)
        owners = rows[pairs.value_parent_indices().to_numpy()]
        by_text = _pairs_by_row(
            owners, pairs.flatten().to_numpy(), links.flatten().to_numpy(), len(texts)
        )
        return [*sizes, groups, *by_text]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Each text behind a space, cut at the ends of its words. A last space stays attached."""
        data, offsets = byte_view(
            pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        )
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[offsets] = True
        if self.pair.keeps_words_apart:
            spaces = _word_ends(data)
            is_cut[spaces[~is_cut[spaces + 1]]] = True
        cuts = np.flatnonzero(is_cut)
        rows = np.repeat(np.arange(len(texts)), np.diff(cuts.searchsorted(offsets)))
        return cut_bytes(data, cuts).dictionary_encode(), rows

    def _aligned(self, words: pa.Array) -> pa.RecordBatch:
        """A row for each of some distinct words, most of which the task has met before."""
        if self.memo is None or self.memo.nbytes > CACHE_BYTES:
            self.memo = self._align_words(words)
            return self.memo
        places = (
            pc.index_in(words, value_set=self.memo["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        if (is_new := places < 0).any():
            places[is_new] = len(self.memo) + np.arange(is_new.sum())
            self.memo = pa.concat_batches(
                [self.memo, self._align_words(words.filter(is_new))]
            )
        return self.memo.take(places)

    def _encode(
        self, words: pa.Array, together: int = WORDS_PER_CHUNK
    ) -> list[_Tokens]:
        """The tokens under A and under B of those words that both give back byte for byte."""
        data, offsets = byte_view(words)
        # A call costs more than a word does, so words that stay apart anyway are passed in runs.
        is_cut = ~np.isin(offsets, _word_ends(data)) | (not self.pair.keeps_words_apart)
        is_cut[::together] = True
        runs = cut_bytes(data, offsets[is_cut])
        texts = runs.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        by_a = [
            self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        by_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        sides = [
            (pa.array(ids, pa.list_(pa.int64())), spellings)
            for ids, spellings in (
                (by_a, self.pair.a_tokens),
                (by_b, self.pair.b_tokens),
            )
        ]
        is_exact = pc.and_(
            *(pc.equal(_concat_token_bytes(*side), runs) for side in sides)
        )
        exact = np.arange(len(words))
        if is_exact.false_count:
            if together > 1:
                return self._encode(words, together=1)
            exact = np.flatnonzero(is_exact.to_numpy(zero_copy_only=False))
        word_ends = np.diff(offsets)[exact].cumsum()
        tokens = []
        for encoded, spellings in sides:
            ids = encoded.filter(is_exact).flatten().to_numpy()
            ends = pc.binary_length(spellings).to_numpy()[ids].cumsum()
            tokens.append(_Tokens(ids, exact[word_ends.searchsorted(ends)], ends))
        return tokens

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        a, b = self._encode(words)
        shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a_groups = shared.searchsorted(a.ends)
        b_groups = shared.searchsorted(b.ends)
        word_of_group = a.words[run_starts(a_groups)]

        groups, pairs, links = _links(a_groups, a.ids, b_groups, b.ids)
        listed = (
            pc.binary_join(
                lists_by_row(pa.array(ids).cast(pa.string()), owners, len(shared)), ","
            )
            for ids, owners in ((a.ids, a_groups), (b.ids, b_groups))
        )
        shown = lists_by_row(
            pc.binary_join_element_wise(*listed, "|"), word_of_group, len(words)
        )
        n_links = np.zeros(len(words), np.int64)
        np.add.at(n_links, word_of_group[groups], links)
        columns = [
            words,
            *(
                np.bincount(own, minlength=len(words))
                for own in (a.words, b.words, word_of_group)
            ),
            n_links,
            pc.binary_join(shown, ";"),
            *_pairs_by_row(word_of_group[groups], pairs, links, len(words)),
        ]
        return pa.record_batch(
            columns, ["word", *SIZE_COLUMNS, "groups", "pairs", "links"]
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """The spaces from the fourth byte on that surely follow no white space.

    White space beyond ASCII has two bytes that start with C2, or three that start with E1 to E3.
    """
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    one, two, three = (data[spaces - back] for back in (1, 2, 3))
    return spaces[(one > ord(" ")) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3))]


def _concat_token_bytes(encoded: pa.ListArray, spellings: pa.Array) -> pa.Array:
    data, offsets = byte_view(spellings.take(encoded.flatten()))
    return cut_bytes(data, offsets[encoded.offsets.to_numpy()])


def _links(
    a_groups: np.ndarray, a_ids: np.ndarray, b_groups: np.ndarray, b_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group with each of its distinct pairs of ids, and how many links that pair has in it.

    Equal tokens of a group are counted rather than listed, for a long run of one character may be
    a single group.
    """
    a, a_times = np.unique(a_groups << ID_BITS | a_ids, return_counts=True)
    b, b_times = np.unique(b_groups << ID_BITS | b_ids, return_counts=True)
    b_bounds = lengths_to_offsets(np.bincount(b >> ID_BITS))
    partners = np.diff(b_bounds)[a >> ID_BITS]
    left = np.repeat(np.arange(len(a)), partners)
    right = (
        np.arange(len(left))
        + (b_bounds[a >> ID_BITS] - lengths_to_offsets(partners)[:-1])[left]
    )
    mask = (1 << ID_BITS) - 1
    pairs = (a[left] & mask) << ID_BITS | b[right] & mask
    return a[left] >> ID_BITS, pairs, a_times[left] * b_times[right]


def _pairs_by_row(
    rows: np.ndarray, pairs: np.ndarray, links: np.ndarray, size: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct pairs of each of `size` rows, and the links of each."""
    keys, totals = sum_by_key(rows << 2 * ID_BITS | pairs, links)
    rows = keys >> 2 * ID_BITS
    pairs = keys & (1 << 2 * ID_BITS) - 1
    return lists_by_row(pa.array(pairs), rows, size), lists_by_row(
        pa.array(totals), rows, size
    )
