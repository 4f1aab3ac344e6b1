"""Normalize source language labels to ISO 639-3 codes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, let, map_lookup
from riskgraph.functions.text import normalize_whitespace

# ISO 639-2 bibliographic (B) codes mapped to their terminology (T) equivalents.
BIBLIOGRAPHIC_CODES = {
    "alb": "sqi",
    "arm": "hye",
    "baq": "eus",
    "bur": "mya",
    "chi": "zho",
    "cze": "ces",
    "dut": "nld",
    "fre": "fra",
    "geo": "kat",
    "ger": "deu",
    "gre": "ell",
    "ice": "isl",
    "mac": "mkd",
    "mao": "mri",
    "may": "msa",
    "per": "fas",
    "rum": "ron",
    "slo": "slk",
    "tib": "bod",
    "wel": "cym",
}


@cache
def language_aliases(spark: SparkSession) -> Mapping[str, str]:
    """Map language codes, English names and native names to ISO 639-3 codes.

    Covers every language with a two-letter code in Java's locale data.
    """
    locale_class = getattr(spark._jvm, "java.util.Locale")
    aliases = {}
    codes = dict(BIBLIOGRAPHIC_CODES)
    english = locale_class.ENGLISH
    for_language_tag = locale_class.forLanguageTag
    for alpha2 in locale_class.getISOLanguages():
        language = for_language_tag(alpha2)
        alpha3 = language.getISO3Language()
        codes |= {alpha2: alpha3, alpha3: alpha3}
        aliases |= {
            language.getDisplayLanguage(locale).lower(): alpha3
            for locale in (language, english)
        }
    return aliases | codes


def language_code(label: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Look up the code for a language label, ignoring case. Unknown labels return null.

    The script or region of a tag such as `pt-BR` is ignored, unless the full tag is an alias.
    """
    code_by_alias = {alias.lower(): code.lower() for alias, code in aliases.items()}

    def look_up_code(text: Column) -> Column:
        keys = F.array(text, F.regexp_extract(text, r"^([a-z]{2,3})[-_]", 1))
        return F.get(
            F.array_compact(
                F.transform(keys, lambda key: map_lookup(key, code_by_alias))
            ),
            0,
        )

    return let(F.lower(normalize_whitespace(label)), look_up_code)
