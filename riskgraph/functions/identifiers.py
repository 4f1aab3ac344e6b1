"""Format and checksum validation for public identifier schemes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, nested_literal

# Check-digit weights for IMO ship numbers and INN tax numbers.
IMO_WEIGHTS = (7, 6, 5, 4, 3, 2)
INN_WEIGHTS = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)

# ISIN prefixes of international depositories, which are not country codes.
NON_COUNTRY_ISIN_PREFIXES = ("XS", "XD", "XC", "XF", "CS", "QS")


def normalize_identifier(text: ColumnOrName) -> Column:
    return F.regexp_replace(F.upper(text), "[^A-Z0-9]+", "")


def isin_country(isin: ColumnOrName) -> Column:
    prefix = F.substring(isin, 1, 2)
    return F.when(~prefix.isin(*NON_COUNTRY_ISIN_PREFIXES), F.lower(prefix))


def is_isin(code: Column) -> Column:
    """Validate an ISIN (ISO 6166) with the Luhn check after converting letters to numbers."""
    digits = _values(F.reverse(F.array_join(_values(code), "")))
    doubled = F.transform(digits, lambda digit, i: digit * (i % 2 + 1))
    total = F.aggregate(
        doubled, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return _validate_code(code, "[A-Z]{2}[A-Z0-9]{9}[0-9]", total % 10 == 0)


def is_lei(code: Column) -> Column:
    return _validate_code(code, "[A-Z0-9]{18}[0-9]{2}", _mod_97(code) == 1)


def is_iban(code: Column) -> Column:
    rotated = F.regexp_replace(code, "^(.{4})(.*)", "$2$1")
    return _validate_code(
        code, "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", _mod_97(rotated) == 1
    )


def is_imo(code: Column) -> Column:
    digits = _values(F.substring(code, -7, 7))
    checksum_valid = _weighted_sum(digits, IMO_WEIGHTS) % 10 == F.get(digits, 6)
    return _validate_code(code, "(IMO)?[0-9]{7}", checksum_valid)


def is_ogrn(code: Column) -> Column:
    body = F.substring(code, 1, 12)
    check_digit = F.substring(code, 13, 1)
    return _validate_code(
        code,
        "[0-9]{13}",
        body.try_cast("bigint") % 11 % 10 == check_digit.try_cast("int"),
    )


def is_inn(code: Column) -> Column:
    """Validate an INN: 10 digits ending in one check digit, or 12 digits ending in two."""
    digits = _values(code)

    def is_valid_check_digit(position: int) -> Column:
        return _weighted_sum(digits, INN_WEIGHTS[-position:]) % 11 % 10 == F.get(
            digits, position
        )

    return _validate_code(code, "[0-9]{10}", is_valid_check_digit(9)) | _validate_code(
        code, "[0-9]{12}", is_valid_check_digit(10) & is_valid_check_digit(11)
    )


def make_format_validator(pattern: str) -> Callable[[Column], Column]:
    """Return a validator that checks only the format of an identifier."""
    return lambda code: _validate_code(code, pattern, F.lit(True))


# Validator for each property, applied to the normalized value.
CHECKSUM_VALIDATORS = {
    "isin": is_isin,
    "leiCode": is_lei,
    "iban": is_iban,
    "imoNumber": is_imo,
    "ogrnCode": is_ogrn,
    "innCode": is_inn,
}
IDENTIFIER_VALIDATORS = {
    **CHECKSUM_VALIDATORS,
    "swiftBic": make_format_validator("[A-Z]{6}[A-Z0-9]{2}([A-Z0-9]{3})?"),
    "npiCode": make_format_validator("[0-9]{10}"),
    "uniqueEntityId": make_format_validator("[A-HJ-NP-Z1-9][A-HJ-NP-Z0-9]{11}"),
    "wikidataId": make_format_validator("Q[0-9]+"),
    "uscCode": make_format_validator("[0-9A-HJ-NP-RTUWXY]{18}"),
}


def _validate_code(code: Column, pattern: str, checksum_valid: Column) -> Column:
    return F.when(code.rlike(rf"^{pattern}\z"), checksum_valid).otherwise(False)


def _values(code: Column) -> Column:
    """Convert each character to its base-36 value, from A = 10 to Z = 35 for letters."""
    characters = F.regexp_extract_all(code, F.lit("[A-Z0-9]"), 0)
    return F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )


def _mod_97(code: Column) -> Column:
    return F.aggregate(
        _values(code),
        F.lit(0),
        lambda remainder, n: (remainder * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    products = F.zip_with(
        F.slice(digits, 1, len(weights)),
        nested_literal(list(weights), "array<int>"),
        lambda a, b: a * b,
    )
    return F.aggregate(products, F.lit(0), lambda acc, product: acc + product)
