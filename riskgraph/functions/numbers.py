"""Parse amounts with locale-specific separators and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, as_column, let
from riskgraph.functions.text import null_if_empty

# Captures the sign, grouped digits, decimals and unit, with '.' as the decimal mark.
AMOUNT_PATTERN = r"^(-?)(\d++(?:,\d++)*+)(?:\.(\d++))?(?: ?(\p{L}++))?\z"


def parse_amount(text: ColumnOrName, decimal_mark: Column) -> Column:
    """Parse a whitespace-normalized amount into a struct of `number` and `unit`, or null if invalid.

    Integers have no decimal places and all other values have exactly two. Arithmetic is done on
    digit strings, so large amounts cannot overflow.
    """
    swapped = F.translate(text, ",.", ".,")
    return let(
        F.when(decimal_mark == ",", swapped).otherwise(as_column(text)),
        _parse_normalized_amount,
    )


def _parse_normalized_amount(text: Column) -> Column:
    sign, grouped, decimals, unit = (
        F.regexp_extract(text, AMOUNT_PATTERN, i) for i in (1, 2, 3, 4)
    )
    integer_part = F.translate(grouped, ",", "")
    digits = F.when(
        decimals.rlike("[1-9]"), _to_cents(integer_part, decimals)
    ).otherwise(integer_part)
    signed = F.concat(sign, F.regexp_replace(digits, r"^0+(?=\d)", ""))
    number = F.regexp_replace(signed, r"^-(?=[0.]+$)", "")
    return F.when(
        text.rlike(AMOUNT_PATTERN),
        F.struct(number.alias("number"), null_if_empty(unit).alias("unit")),
    )


def _to_cents(integer_part: Column, decimals: Column) -> Column:
    cents = F.concat(F.lit("0"), integer_part, F.rpad(decimals, 2, "0"))
    rounded = F.when(
        F.substring(decimals, 3, 1) >= "5", let(cents, _increment_digits)
    ).otherwise(cents)
    return F.regexp_replace(rounded, r"\d\d$", ".$0")


def _increment_digits(digits: Column) -> Column:
    """Increment a digit string by one. The string must not start with 9."""
    prefix, digit, nines = (
        F.regexp_extract(digits, r"^(\d*)([0-8])(9*)$", i) for i in (1, 2, 3)
    )
    return F.concat(
        prefix,
        F.translate(digit, "012345678", "123456789"),
        F.translate(nines, "9", "0"),
    )
