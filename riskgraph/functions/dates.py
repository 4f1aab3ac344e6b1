"""Variable-precision dates stored as ISO strings: YYYY, YYYY-MM or YYYY-MM-DD."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, as_column, let, map_lookup
from riskgraph.functions.lists import sorted_union
from riskgraph.functions.text import WORD_PATTERN, words

# Numeric layouts are (regex, replacement) pairs that rewrite a date to year-month-day.
ISO_LAYOUT = (r"^(\d{4}(?:-\d{1,2}){0,2})$", "$1")
DAY_FIRST_LAYOUT = (r"^(\d{1,2})([./])(\d{1,2})\2(\d{4})$", "$4-$3-$1")
NAMED_MONTH_LAYOUT = rf"^(?:(\d{{1,2}})\.? )?({WORD_PATTERN}) (\d{{4}})$"

# Regex for each format directive, grouped by date component: year, month, day.
_NAME_PATTERN = r"[\p{L}\p{M}]+"
DATE_FIELDS = (
    {"%Y": r"(\d{4})", "%y": r"(\d\d)"},
    {"%m": "(1[0-2]|0?[1-9])", "%b": f"({_NAME_PATTERN})", "%B": f"({_NAME_PATTERN})"},
    {"%d": r"(3[01]|[12]\d|0?[1-9])"},
)

# Directives that must match but are not captured: weekday, time of day and time zone.
SKIPPED_FIELDS = {
    "%a": _NAME_PATTERN,
    "%A": _NAME_PATTERN,
    "%H": r"(?:2[0-3]|[01]?\d)",
    "%I": "(?:1[0-2]|0?[1-9])",
    "%M": r"[0-5]?\d",
    "%S": r"(?:6[01]|[0-5]?\d)",
    "%f": r"\d{1,9}",
    "%p": "[ap]m",
    "%z": r"(?:Z|[+-]\d\d:?[0-5]\d)",
    "%Z": "[a-z]{1,5}",
    "%%": "%",
}

# Two-digit years map to the 100-year window starting at this year.
TWO_DIGIT_YEAR_PIVOT = 1969

ENGLISH_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Spreadsheet serial numbers count days from this epoch. Only values in this range parse as dates.
SPREADSHEET_EPOCH = "1899-12-30"
SPREADSHEET_SERIAL_RANGE = (4_000, 100_000)

PLAUSIBLE_YEAR_RANGE = ("1800", "2100")


def is_iso_date(text: ColumnOrName) -> Column:
    """Check whether a string is a valid ISO year, month or day in the years 1000 to 2999."""
    text = as_column(text)
    return text.rlike(r"^[12]\d{3}(?:-\d\d){0,2}\z") & text.try_cast("date").isNotNull()


def iso_date(text: ColumnOrName) -> Column:
    """Return the string if it is a valid ISO date, otherwise null."""
    return F.when(is_iso_date(text), as_column(text))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null for any other input."""
    return F.regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def parse_day_first_date(text: ColumnOrName, separator: str) -> Column:
    """Parse a day-first string such as DD/MM/YYYY as a date, returning null for any other input."""
    regex = rf"^(\d\d)[{separator}](\d\d)[{separator}](\d{{4}})\z"
    return parse_iso_date(
        F.regexp_replace(F.regexp_extract(text, regex, 0), regex, "$3-$2-$1")
    )


def format_fault(date_format: str) -> str | None:
    """Validate a format such as `%d. %b %Y`, returning an error message or None if it is valid."""
    directives = re.findall("(?s)%.?", date_format)
    if unknown := set(directives).difference(SKIPPED_FIELDS, *DATE_FIELDS):
        return f"{date_format!r} has the unknown field {min(unknown)}"
    counts = [
        sum(directive in component for directive in directives)
        for component in DATE_FIELDS
    ]
    if counts not in ([1, 0, 0], [1, 1, 0], [1, 1, 1]):
        return f"{date_format!r} must have a year, a year and month, or a year, month and day"
    return None


def read_formats(
    text: ColumnOrName,
    formats: Sequence[str | None],
    month_number: Callable[[Column], Column],
) -> Column:
    """Parse a whitespace-normalized string to an ISO date using the first matching format.

    Matching is case-insensitive and returns null if no format matches. Formats use `strptime`
    syntax, and invalid ones are skipped. Month names are resolved with `month_number`, falling
    back to English.
    """
    english_months = {
        alias: str(number)
        for number, name in enumerate(ENGLISH_MONTHS, 1)
        for alias in (name, name[:3])
    }

    def resolve_month_name(parts: Column) -> Column:
        month = F.coalesce(
            month_number(parts[1]),
            map_lookup(F.lower(parts[1]), english_months),
            F.lit("?"),
        )
        return F.concat_ws("-", parts[0], month, F.get(parts, 2))

    candidates = [F.lit(None).cast("string")]
    for date_format in (fmt for fmt in formats if fmt and not format_fault(fmt)):
        tokens, directives = re.split("(%.)", date_format), ChainMap(
            SKIPPED_FIELDS, *DATE_FIELDS
        )
        pattern = "".join(directives.get(token) or re.escape(token) for token in tokens)
        regex = rf"(?iu)^{pattern}\z"
        components = [
            component
            for token in tokens
            for component in DATE_FIELDS
            if token in component
        ]
        groups = (
            f"${components.index(component) + 1}"
            for component in DATE_FIELDS[: len(components)]
        )
        date = F.regexp_replace(text, regex, "-".join(groups))
        if "%y" in tokens:
            date = let(date, _expand_two_digit_year)
        if {"%b", "%B"} & set(tokens):
            date = let(F.split(date, "-"), resolve_month_name)
        candidates.append(F.when(as_column(text).rlike(regex), _zero_pad_date(date)))
    return F.coalesce(*candidates)


def read_layouts(text: ColumnOrName, layouts: Sequence[tuple[str, str]]) -> Column:
    """Parse a string to an ISO date using the first layout that matches and yields a valid date."""
    candidates = (
        F.when(
            as_column(text).rlike(regex),
            _zero_pad_date(F.regexp_replace(text, regex, replacement)),
        )
        for regex, replacement in layouts
    )
    return F.coalesce(*candidates)


def parse_single_date(
    text: ColumnOrName,
    numeric_dates: Sequence[Column],
    month_number: Callable[[Column], Column],
) -> Column:
    """Parse an entire whitespace-normalized string as one ISO date, preserving its precision.

    Tries `numeric_dates`, then a date with a month name, then a spreadsheet serial number.
    Returns null if none succeeds.
    """
    text = as_column(text)
    day, month, year = (
        F.regexp_extract(text, NAMED_MONTH_LAYOUT, group) for group in (1, 2, 3)
    )
    unpadded = F.concat(
        year, F.lit("-"), month_number(month), F.regexp_replace(day, ".+", "-$0")
    )
    named_month_date = F.when(text.rlike(NAMED_MONTH_LAYOUT), _zero_pad_date(unpadded))
    return F.coalesce(*numeric_dates, named_month_date, _parse_spreadsheet_serial(text))


def parse_dates(
    text: ColumnOrName,
    month_number: Callable[[Column], Column],
    preferred: Sequence[Column] = (),
) -> Column:
    """Parse a whitespace-normalized string into an array of ISO dates.

    The `preferred` candidates take precedence over the ISO and day-first layouts. If the string is
    not a single date, fall back to extracting every plausible year.
    """
    numeric_dates = [*preferred, read_layouts(text, [ISO_LAYOUT, DAY_FIRST_LAYOUT])]
    return let(
        parse_single_date(text, numeric_dates, month_number),
        lambda date: F.when(date.isNotNull(), F.array(date)).otherwise(
            extract_years(text)
        ),
    )


def extract_years(text: ColumnOrName) -> Column:
    """Return the sorted, distinct plausible years that appear as whole words in a string."""
    return sorted_union(
        F.filter(
            words(text),
            lambda word: word.rlike(r"^\d{4}$") & word.between(*PLAUSIBLE_YEAR_RANGE),
        )
    )


def common_date_prefix(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the day, month or year shared by both bounds of an uncertain date, or null."""
    candidates = []
    for length in (10, 7, 4):
        prefix = F.substring(left, 1, length)
        candidates.append(
            F.when((F.length(left) >= length) & F.startswith(right, prefix), prefix)
        )
    return F.coalesce(*candidates)


def full_year_of_period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the year if the period spans exactly one calendar year, otherwise null."""
    period = F.concat(start, F.lit("/"), end)
    return F.when(period.rlike(r"^(.{4})-01-01/\1-12-31\z"), F.substring(start, 1, 4))


def _expand_two_digit_year(date: Column) -> Column:
    century, year = divmod(TWO_DIGIT_YEAR_PIVOT, 100)
    return F.concat(
        F.when(date >= f"{year:02}", str(century)).otherwise(str(century + 1)), date
    )


def _zero_pad_date(date: Column) -> Column:
    return let(F.regexp_replace(date, r"-(\d)(?!\d)", "-0$1"), iso_date)


def _parse_spreadsheet_serial(text: Column) -> Column:
    serial = F.regexp_extract(text, r"^\d+$", 0).try_cast("int")
    date = F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), serial)
    return F.when(serial.between(*SPREADSHEET_SERIAL_RANGE), date.cast("string"))
