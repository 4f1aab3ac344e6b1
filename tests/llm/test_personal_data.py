"""Test the anchor-based PII scanner against a regex reference implementation.

All addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import re

import pytest

from riskgraph.llm.jobs import personal_data_report
from riskgraph.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_documents,
    make_df,
    collect_sorted,
    generate_random_texts,
    with_extras,
    write_corpus,
)

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"ab@@...--+ ()_é😀İ0129",
    "255",
    "256",
    "a@b.c",
    "1.2.3.4",
    CARD_NUMBER,
    "+1 (555) 555-0100",
]


def passes_luhn(digits):
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def by_expressions(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_equal_leftmost_valid_regex_matches():
    scan = PiiScanner().scan
    for text in generate_random_texts(1, TEXT_FRAGMENTS, 30_000, 25):
        base_spans = [span[:3] for span in scan(text) if not span.is_inferred]
        assert base_spans == by_expressions(text), text


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ('x API_KEY = "made-up-key" y', "secret", "made-up-key"),
        ("token=abcdef0123456789, z", "secret", "abcdef0123456789"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no. 12-345-678.", "account", "12-345-678"),
        ("see ftp://ann:pw@localhost/x.", "url", "ftp://ann:pw@localhost/x"),
        ("<tel:555-0100-123>", "phone", "555-0100-123"),
        (f"on 12 {CARD_NUMBER} 7", "card", CARD_NUMBER),
        ("+1 (555) 555-0100 170106472", "phone", "+1 (555) 555-0100"),
    ],
)
def test_infers_spans_from_context(text, kind, value):
    (span,) = PiiScanner().scan(text)
    assert (span.kind, text[span.start : span.end], span.is_inferred) == (
        kind,
        value,
        True,
    )


def test_clean_text_has_no_spans():
    text = """A token of thanks: on account of 12 secrets, https://example.org/a?page=2 rose 3.5% in
    2024 @ home. The password: forgotten. IBAN GB00 WEST 1234 5698 7654 32, hotel:5550100123."""
    assert PiiScanner().scan(text) == []


def test_scans_long_repetitive_input_in_linear_time():
    for fragment in ("a", "7", "1.", "a@", "+1", "a.", "://", "token=", "4 ", "iban"):
        assert len(PiiScanner().scan(fragment * 200_000)) <= 50_000
    assert PiiScanner().scan("0" * 10_000 + "1.2.3.4")[0].kind == "ip"


def test_job_counts_and_hashes_base_spans(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2, TEXT_FRAGMENTS, 200, 40),
        "word " * 300_000 + "😀 a@b.c",
    ]
    result = personal_data_report(
        spark, write_corpus(tmp_path, documents=as_documents(texts))
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        spans = by_expressions(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_redaction_handles_overlaps_nulls_and_duplicate_rows(spark):
    rows = [(1, "é a@1.2.3.4 or 1.2.3.4!")] * 2 + [(2, ""), (None, None)]
    docs = with_extras(make_df(spark, rows), "spans", "n_redacted")
    result = [
        (row.text, row.n_redacted, row.spans)
        for row in collect_sorted(redact_personal_data(docs))
    ]
    assert result[:2] == [("é [EMAIL] or [IP]!", 2, "extra")] * 2
    assert result[2:] == [("", 0, "extra"), (None, 0, "extra")]
    assert [len(row.spans) for row in collect_sorted(find_personal_data(docs))] == [
        3,
        3,
        0,
        0,
    ]


def test_malformed_bytes_count_as_one_character(spark):
    # The leading 0xff byte deliberately makes the text invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, concat(string(x'ff'), 'a@b.c') AS text")
    assert redact_personal_data(docs).first().text == "�[EMAIL]"
