"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small
parser expands each anchor to the boundaries of a candidate and validates it. Parsers never rescan
text they have consumed, so runtime stays linear even on inputs where a regex would backtrack.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import with_computed_columns
from riskgraph.llm.corpus import sanitized_text

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, is_inferred: boolean>>"
)

# PII kinds detected by format alone. Their order breaks ties between spans with the same start.
BASIC_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASIC_PII_KINDS, "url", "iban", "account", "secret")

# Keywords that precede an identifier. Matching is ASCII case-insensitive.
ACCOUNT_KEYWORDS = ("account", "acct", "konto", "compte", "cuenta", "passport", "ssn")
SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "apikey",
    "access_key",
)

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_URL_SCHEME_CHARS = frozenset(string.ascii_letters + "+")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_GROUP_END = re.compile(r"[0-9](?=\.? )")
_CARD_IN_RUN = re.compile(
    r"\b(?=[2-6])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}(?:\1[0-9]{4}){2})\b"
)
_LOCAL_PHONE = re.compile(r"[0-9][0-9().-]*[0-9]")
_URL_TAIL = re.compile(r"""[^\s<>"']*""")
_PRIVATE_URL = re.compile(
    r"^[^/?#@]+@|[?&](?:user|username|uid|email|session|token|key)=[^&]"
)
_IBAN = re.compile(r"[ :=]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(
    r"(?i:\.? (?:number|no|nr|id))?[ .:#=]{1,4}([A-Z]{0,3}[0-9](?:-?[0-9]){5,23})(?![\w-])"
)
_SECRET = re.compile(
    r"""["']? ?[:=] ?(?:["']([^\s"']{6,}+)["']|([\w+/=-]{12,}))""", re.ASCII
)


class Span(NamedTuple):
    """A PII match at code points [start, end). Inferred spans rely on context rather than format."""

    kind: str
    start: int
    end: int
    is_inferred: bool = False


# A parser takes the text, the anchor's start and end offsets, and the offset it has consumed up to
# (`floor`). It returns the new consumed offset and the spans it found.
ParseResult = tuple[int, Iterable[Span]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column of the PII found in each full text, sorted by start offset and kind.

    Spans of different kinds may overlap. Null or empty text has no spans. Every row is scanned
    independently, including duplicates.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [list(map(PiiScanner().scan, texts.to_pylist()))]

    return with_computed_columns(docs, sanitized_text(), scan_batch, SPANS_SCHEMA)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, and add `n_redacted`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> Iterable:
        scan = PiiScanner().scan
        return zip(
            *(
                _redact(text, scan(text)) if text else (text, 0)
                for text in texts.tolist()
            )
        )

    return with_computed_columns(
        docs, F.make_valid_utf8("text"), redact_batch, "text string, n_redacted int"
    )


def _redact(text: str, spans: list[Span]) -> tuple[str, int]:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:], len(parts) // 2


class PiiScanner:
    """Scans text with an Aho-Corasick automaton that maps each anchor to its parser."""

    def __init__(self) -> None:
        anchors_by_parser = {
            _parse_email: ["@"],
            _ip_address: [f".{digit}" for digit in string.digits],
            _parse_card: string.digits,
            _parse_phone: [f"+{digit}" for digit in string.digits],
            _parse_local_phone: ["tel:"],
            _parse_private_url: ["://"],
            _parse_iban: ["iban"],
            _parse_account: ACCOUNT_KEYWORDS,
            _parse_secret: SECRET_KEYWORDS,
        }
        self._automaton = ahocorasick.Automaton()
        for parser, anchors in anchors_by_parser.items():
            for anchor in anchors:
                self._automaton.add_word(anchor, (parser, len(anchor)))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        spans, consumed_offsets = [], {}
        # Lowercasing bytes only affects ASCII, which preserves character offsets.
        for last_idx, (parser, length) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_idx + 1 - length
            floor = consumed_offsets.get(parser, 0)
            if start >= floor:
                consumed_offsets[parser], new_spans = parser(
                    text, start, last_idx + 1, floor
                )
                spans += new_spans
        return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _expand_left(text: str, pos: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, at, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, after)
    if start == at or not domain:
        return after, ()
    return domain.end(), [Span("email", start, domain.end())]


def _ip_address(text: str, dot: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, dot, floor, _DIGITS)
    tail = _IP_TAIL.match(text, dot)
    if start == dot or not tail:
        return dot, ()
    octets = [octet.lstrip("0") or "0" for octet in text[start : tail.end()].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return tail.end(), [Span("ip", start, tail.end())] if is_valid else ()


def _is_card_number(text: str) -> bool:
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_card(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Match a digit run that passes the Luhn check, falling back to card numbers embedded in it."""
    match = _DIGIT_RUN.match(text, start)
    if _is_card_number(match[0]):
        return match.end(), [Span("card", start, match.end())]
    embedded_spans = (
        candidate.span()
        for candidate in _CARD_IN_RUN.finditer(match[0])
        if _is_card_number(candidate[0])
    )
    return match.end(), [
        Span("card", start + rel_start, start + rel_end, True)
        for rel_start, rel_end in embedded_spans
    ]


def _parse_phone(text: str, plus: int, after: int, floor: int) -> ParseResult:
    """Match a number of 10 to 15 digits, falling back to the longest such prefix before a space."""
    if not (match := _PHONE.match(text, plus)):
        return after, ()
    if 10 <= len(_digits(match[0])) <= 15:
        return match.end(), [Span("phone", plus, match.end())]
    return (
        match.end(),
        [Span("phone", plus, plus + end, True) for end in _phone_ends(match[0])][-1:],
    )


def _phone_ends(candidate: str) -> Iterator[int]:
    for group in _PHONE_GROUP_END.finditer(candidate):
        if (n_digits := len(_digits(candidate[: group.end()]))) > 15:
            return
        if n_digits >= 10:
            yield group.end()


def _parse_local_phone(text: str, start: int, after: int, floor: int) -> ParseResult:
    match = _is_word_start(text, start) and _LOCAL_PHONE.match(text, after)
    if not match or not 7 <= len(_digits(match[0])) <= 15:
        return after, ()
    return match.end(), [Span("phone", *match.span(), True)]


def _parse_private_url(text: str, colon: int, after: int, floor: int) -> ParseResult:
    """Match a URL that contains credentials or identifies a user. Other URLs are not PII."""
    start = _expand_left(text, colon, floor, _URL_SCHEME_CHARS)
    tail = _URL_TAIL.match(text, after)[0].rstrip(".,;:!?)")
    is_private = start < colon and _PRIVATE_URL.search(tail)
    return after + len(tail), (
        [Span("url", start, after + len(tail), True)] if is_private else ()
    )


def _parse_iban(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Match the longest sequence of whole groups after the keyword that passes the mod-97 check."""
    groups = match[1].split(" ") if (match := _IBAN.match(text, after)) else []
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            end = match.start(1) + len(" ".join(groups))
            return end, [Span("iban", match.start(1), end, True)]
        groups.pop()
    return after, ()


def _parse_account(text: str, start: int, after: int, floor: int) -> ParseResult:
    match = _is_word_start(text, start) and _ACCOUNT.match(text, after)
    return (
        (match.end(), [Span("account", *match.span(1), True)]) if match else (after, ())
    )


def _parse_secret(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Match a value assigned to the keyword: quoted, or long, unquoted and containing a digit."""
    if not (match := _SECRET.match(text, after)):
        return after, ()
    is_secret = match[1] or _digits(match[2])
    return match.end(), (
        [Span("secret", *match.span(match.lastindex), True)] if is_secret else ()
    )


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalpha()
