"""Phonetic and symbol tokens for matching names that have no word in common.

Words are first normalized to plain Latin letters. Soundex codes then tolerate most misspellings
and transliterations, and a phrase lookup table maps synonyms like `ltd` and `limited` to one symbol.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, nested_literal
from riskgraph.functions.schemata import is_a
from riskgraph.functions.text import join_words, normalize_nfd
from riskgraph.storage.scratch import materialize, materialize_with_metrics

# Cyrillic-to-Latin transliteration table. The hard and soft signs are dropped.
CYRILLIC = "абвгдежзиклмнопрстуфхцчшщыэюя"
LATIN = "abvgdezziklmnoprstufhccssyeua"
SILENT_LETTERS = "ъь"

# Legal forms and business terms, each mapped to its synonyms.
SYMBOLS = {
    "llc": ("limited liability company",),
    "ltd": ("limited",),
    "jsc": ("joint stock company",),
    "inc": ("incorporated",),
    "lp": ("limited partnership",),
    "group": (),
    "holding": ("holding group",),
    "shipping": ("marine",),
}


def phrase_table(
    spark: SparkSession, symbols: Mapping[str, Sequence[str]] = SYMBOLS
) -> DataFrame:
    """Build the `phrase` to `symbol` lookup table. Each symbol also maps to itself."""
    rows = [
        {"phrase": phrase, "symbol": symbol}
        for symbol, synonyms in symbols.items()
        for phrase in (symbol, *synonyms)
    ]
    entries = nested_literal(rows, "array<struct<phrase: string, symbol: string>>")
    return spark.range(1).select(F.inline(entries))


def folded_words(text: ColumnOrName) -> Column:
    """Split text into words, stripping accents and transliterating Cyrillic to Latin."""
    unaccented = F.regexp_replace(
        normalize_nfd(join_words(text, " ")), rf"[\p{{M}}{SILENT_LETTERS}]", ""
    )
    return F.array_remove(F.split(F.translate(unaccented, CYRILLIC, LATIN), " "), "")


def tag_phrases(df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return a row with a `symbol` for each leftmost-longest, non-overlapping phrase in `words`.

    Word n-grams are joined to the phrase table, so it can be any size. A phrase listed with several
    symbols maps to the smallest. Rows with no matching phrase are dropped.
    """
    phrase_lookup, metrics = materialize_with_metrics(
        phrases.dropna()
        .withColumn("phrase", folded_words("phrase"))
        .groupBy("phrase")
        .agg(F.min("symbol").alias("symbol"))
        .where(F.size("phrase") > 0),
        longest=F.max(F.size("phrase")),
    )
    start, length = F.col("start"), F.col("length")
    max_length = F.least(F.size("words") - start + 1, F.lit(metrics["longest"] or 1))
    matches = (
        df.where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
        .withColumn("phrase", F.slice("words", start, length))
        .join(phrase_lookup, "phrase")
        .groupBy(*df.columns)
        .agg(
            F.collect_set(
                F.struct(start, (-length).alias("shortness"), "symbol")
            ).alias("found")
        )
    )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        overlaps = match["start"] < last["start"] - last["shortness"]
        return F.when(overlaps, acc).otherwise(F.array_append(acc, match))

    selected = F.aggregate(
        F.sort_array("found"), F.array().cast(matches.dtypes[-1][1]), append_if_disjoint
    )
    return matches.select(*df.columns, F.explode(selected["symbol"]).alias("symbol"))


def sound_tokens(names: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return distinct phonetic (`ph`) and symbol (`sy`) tokens per `entity_id` and `kind`.

    Names are read from `prop_value`. Only words of 3 to 30 Latin letters get a Soundex code, and
    person names get no symbol tokens.
    """
    entity_cols = ["entity_id", "kind"]
    normalized = materialize(
        names.select(*entity_cols, folded_words("prop_value").alias("words"))
    )
    soundex_codes = (
        normalized.select(*entity_cols, F.explode("words").alias("word"))
        .where(F.col("word").rlike(r"^[a-z]{3,30}\z"))
        .select(
            *entity_cols, F.lit("ph").alias("field"), F.soundex("word").alias("symbol")
        )
    )
    organizations = normalized.where(
        is_a("LegalEntity", schema="kind") & (F.col("kind") != "Person")
    )
    symbols = tag_phrases(organizations, phrases).select(
        *entity_cols, F.lit("sy").alias("field"), "symbol"
    )
    token = F.concat_ws(":", "field", "symbol").alias("token")
    return (
        soundex_codes.unionByName(symbols)
        .select("entity_id", token, "field", "kind")
        .distinct()
    )
