"""Byte-level BPE tests: encoding is compared with tiktoken, and decoding is tested by round trip."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken

from riskgraph.llm import byte_bpe
from riskgraph.llm.jobs import multilingual_ranks, token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_documents,
    make_df,
    collect_sorted,
    generate_random_texts,
    generate_prose,
    with_extras,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"aab e'sltT19.-=\n\t\r  ",
    "'ll",
    "é",
    "Р",
    "日本",
    "😀",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
]


def make_reference_encoder(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_in_batches(ranks, texts):
    encoder = byte_bpe.Encoder(ranks, byte_bpe.merge_rules(ranks))
    batches = pa.array(texts)[:99], pa.array(texts)[99:]
    return [ids for batch in batches for ids in encoder.encode_texts(batch).to_pylist()]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_backtracking_encoder_matches_tiktoken(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 100)
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    )
    vocab_tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = generate_random_texts(1, TEXT_FRAGMENTS, 3000, 30) + generate_random_texts(
        2, vocab_tokens, 3000, 6
    )
    texts += [char * length for char in "a -=0\n" for length in range(1, 80)]
    assert encode_in_batches(ranks, texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_derive_merge_rules_rejects_invalid_vocabulary():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.merge_rules({**single_bytes, b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.merge_rules({b"a": 0})


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_prose(random.Random(1), 100_000, "de"),
        "ab" * 20_000,
    ]
    data_dir = write_corpus(tmp_path, documents=as_documents(texts))
    result = collect_sorted(token_round_trip(spark, data_dir))
    encode = make_reference_encoder(multilingual_ranks())
    for row, text in zip(result, texts, strict=True):
        ids = encode(text or "")
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    ranks = multilingual_ranks()
    docs = with_extras(
        make_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), "TOKEN_IDS", "decoded"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert result.columns == ["doc_id", "text", "a.b", "token_ids", "decoded"]
    assert [row.decoded for row in collect_sorted(result)] == [b"a b", b"a b", b""]


def test_decode_returns_null_for_unknown_token_ids(spark):
    token_id_lists = [[97, 0xC3], [], None, [97, None], [-1], [256], [10**9]]
    df = make_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    result = byte_bpe.decode(df, {bytes([byte]): byte for byte in range(256)})
    assert [row.decoded for row in collect_sorted(result)] == [
        b"a\xc3",
        b"",
        *[None] * 5,
    ]
