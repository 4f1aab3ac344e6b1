"""Token blocking: an inverted index for finding duplicate candidates without a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.functions.identifiers import normalize_identifier
from riskgraph.functions.schemata import is_a
from riskgraph.functions.text import null_if_empty, words
from riskgraph.operators.entities import aggregate_entities
from riskgraph.operators.joins import skew_aware_join
from riskgraph.operators.name_sounds import sound_tokens
from riskgraph.operators.ordering import mark_most_frequent
from riskgraph.storage.scratch import materialize


class TokenField(NamedTuple):
    """Settings for a token field: prefix, per-entity weight and stop token share (per mille)."""

    prefix: str
    boost: float
    stop_per_mille: int


FIELDS = {
    "name": TokenField("n:", 15.0, 2),
    "np": TokenField("np:", 5.0, 10),
    "identifier": TokenField("i:", 10.0, 0),
    "phone": TokenField("p:", 10.0, 0),
    "country": TokenField("c:", 1.0, 900),
    "date": TokenField("d:", 1.0, 300),
    "address": TokenField("a:", 1.0, 100),
    "wd": TokenField("wd:", 0.5, 100),
    "ph": TokenField("ph:", 2.0, 300),
    "sy": TokenField("sy:", 1.0, 200),
}

MAX_TOKEN_LENGTH = 40
TEXT_TYPES = ("name", "identifier", "address")

# Properties excluded from blocking because many unrelated entities share them by design.
UNMATCHABLE_PROPS = ("programId",)


class TokenIndex(NamedTuple):
    """An inverted index of weighted `postings`, plus the `stop_tokens` excluded from it."""

    postings: DataFrame
    stop_tokens: DataFrame


def _texts_by_type() -> dict[str, dict[str, Column]]:
    """Map each property type to its token fields and the expressions that extract their texts."""

    def filter_by_length(
        texts: Column | str, min_length: int, max_length: int | None = None
    ) -> Column:
        if max_length is None:
            return F.filter(texts, lambda text: F.length(text) >= min_length)
        return F.filter(
            texts, lambda text: F.length(text).between(min_length, max_length)
        )

    name_fingerprint = F.array(
        F.array_join(F.sort_array(F.array_distinct("words")), "")
    )
    lower_cased = F.array(F.lower("prop_value"))
    return {
        "name": {
            "np": filter_by_length("words", 3, 30),
            "name": filter_by_length(name_fingerprint, 4, 199),
        },
        "identifier": {
            "identifier": F.array(null_if_empty(normalize_identifier("prop_value"))),
            "wd": filter_by_length("words", 6),
        },
        "address": {
            "address": filter_by_length("words", 4),
            "wd": filter_by_length("words", 7),
        },
        "country": {"country": lower_cased},
        "phone": {"phone": lower_cased},
        "date": {"date": F.array(F.substring("prop_value", 1, 10))},
    }


def tokenize(values: DataFrame, *keep_columns: str) -> DataFrame:
    """Tokenize typed property values into distinct rows of `keep_columns`, `token` and `field`."""
    texts_by_type = _texts_by_type()
    prop_type = F.col("prop_type")
    texts = F.coalesce(
        *(
            F.when(
                prop_type == type_name,
                F.create_map(
                    *(part for name in fields for part in (F.lit(name), fields[name]))
                ),
            )
            for type_name, fields in texts_by_type.items()
        )
    )
    prefix = map_lookup("field", {name: field.prefix for name, field in FIELDS.items()})
    token = F.substring(F.concat(prefix, "text"), 1, MAX_TOKEN_LENGTH)
    return (
        values.where(prop_type.isin(*texts_by_type))
        .withColumn("words", F.when(prop_type.isin(*TEXT_TYPES), words("prop_value")))
        .select(*keep_columns, F.explode(texts).alias("field", "texts"))
        .select(*keep_columns, "field", F.explode("texts").alias("text"))
        .where(F.col("text").isNotNull())
        .select(*keep_columns, token.alias("token"), "field")
        .distinct()
    )


def entity_tokens(
    statements: DataFrame,
    types: Sequence[str] | None = None,
    phrases: DataFrame | None = None,
) -> DataFrame:
    """Tokenize the statements of Thing entities, adding each entity's schema as `kind`.

    If `types` is given, only values of those property types are tokenized. If a `phrases` table is
    given, names also produce phonetic and symbol tokens.
    """
    values = statements.where(is_a("Thing") & ~F.col("prop").isin(*UNMATCHABLE_PROPS))
    if types is not None:
        values = values.where(F.col("prop_type").isin(*types))
    tokens = _with_schema_kind(tokenize(values, "entity_id"), statements)
    return (
        tokens
        if phrases is None
        else tokens.unionByName(name_sound_tokens(statements, phrases))
    )


def name_sound_tokens(statements: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return only the phonetic and symbol tokens, with the same columns as `entity_tokens`."""
    names = statements.where(F.col("prop_type") == "name").select(
        "entity_id", "prop_value"
    )
    return sound_tokens(_with_schema_kind(names.distinct(), statements), phrases)


def _with_schema_kind(df: DataFrame, statements: DataFrame) -> DataFrame:
    thing_entities = aggregate_entities(statements).where(is_a("Thing"))
    return skew_aware_join(
        df, thing_entities.withColumnRenamed("schema_name", "kind"), ["entity_id"]
    )


def build_index(tokens: DataFrame) -> TokenIndex:
    """Build the inverted index, dropping each field's most frequent tokens as stop tokens.

    A field's boost is divided evenly among an entity's remaining tokens in that field.
    """
    tokens = materialize(tokens)
    stop_per_mille = map_lookup(
        "field", {name: field.stop_per_mille for name, field in FIELDS.items()}, "int"
    )
    boost = map_lookup(
        "field", {name: field.boost for name, field in FIELDS.items()}, "double"
    )
    token_counts = tokens.groupBy("field", "token").agg(F.count("*").alias("holders"))
    vocabulary = materialize(
        mark_most_frequent(token_counts, "field", "token", stop_per_mille)
    )

    indexed_tokens = tokens.join(
        vocabulary.where(~F.col("is_stop")).select("token", "holders"), "token"
    )
    weights = indexed_tokens.groupBy("entity_id", "field").agg(
        (boost / F.count("*")).alias("weight")
    )
    postings = skew_aware_join(indexed_tokens, weights, ["entity_id", "field"])
    return TokenIndex(
        postings.select("entity_id", "kind", "token", "field", "weight", "holders"),
        vocabulary.where(F.col("is_stop")).drop("is_stop"),
    )


def build_postings(
    statements: DataFrame,
    types: Sequence[str] | None = None,
    phrases: DataFrame | None = None,
) -> DataFrame:
    """Build and materialize the postings for the Thing entities in `statements`."""
    return materialize(build_index(entity_tokens(statements, types, phrases)).postings)


def within_clusters(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the postings shared by members of the same cluster, with tokens scoped by cluster id.

    `holders` is the number of members that have the token; `kinds` breaks it down by schema.
    """
    scoped_token = F.to_json(F.array("canonical_id", "token")).alias("token")
    clustered = postings.join(clusters, "entity_id").select(
        "entity_id", "kind", "field", scoped_token
    )
    kind_counts = clustered.groupBy("token", "kind").count()
    blocks = kind_counts.groupBy("token").agg(
        F.sum("count").alias("holders"),
        F.collect_list(F.struct("kind", "count")).alias("kinds"),
    )
    return materialize(
        skew_aware_join(clustered, blocks.where(F.col("holders") > 1), ["token"])
    )
