"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the full output of the previous one, and all but the last return only the
`documents` columns. `run` materializes each result to shared storage to avoid recomputation.
Every stage processes texts without truncation, ignores extra columns regardless of their names,
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.llm import byte_bpe
from riskgraph.llm.corpus import SCHEMAS, column_names, is_held_out, read_corpus_table
from riskgraph.llm.jobs import multilingual_ranks, rotating_weights, word_count
from riskgraph.llm.language_id import fit_language_models, identify_languages
from riskgraph.llm.minhash import drop_near_duplicates
from riskgraph.llm.mixing import mix_sources, repeat_rows
from riskgraph.llm.personal_data import redact_personal_data
from riskgraph.session import apply_defaults
from riskgraph.storage.scratch import materialize, materialized_briefly, scratch_scope

COLUMNS = column_names(SCHEMAS["documents"])


def _documents(docs: DataFrame, **updates: Column) -> DataFrame:
    return docs.select(*COLUMNS).withColumns(updates)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language ID, including null and empty texts, and fill null `lang`.

    The models are trained on the input documents. If none has a `lang`, all documents containing
    letters are kept. Duplicate rows are classified independently on their full text, and ties are
    broken alphabetically by language. Empty input returns an empty DataFrame.
    """
    apply_defaults(spark)
    predictions = identify_languages(
        docs, fit_language_models(docs.where(~is_held_out()))
    )
    accepted = predictions.where(~F.col("rejected"))
    return _documents(accepted.withColumn("lang", F.coalesce("lang", "lang_pred")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id, even if it is repeated.

    Full texts are compared. Rows with a null id or no words never match, so they are kept. Empty
    input returns an empty DataFrame.
    """
    apply_defaults(spark)
    return drop_near_duplicates(_documents(docs), similarity=0.8, shingle_words=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders throughout each text and recompute `n_chars`.

    All rows are kept, including duplicates, and null or empty texts are unchanged. Empty input
    returns an empty DataFrame.
    """
    apply_defaults(spark)
    return _documents(
        redact_personal_data(docs), n_chars=F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into the training mix, preserving ids and dropping texts without words.

    Duplicate rows count as separate documents, and null counts as its own source. Long texts are
    never truncated, and ties between texts of equal length are broken using a seed. Empty input
    returns an empty DataFrame.
    """
    apply_defaults(spark)
    docs_with_size = _documents(docs).withColumn("size", word_count())
    return _documents(repeat_rows(mix_sources(docs_with_size, rotating_weights)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as token ids and check that they decode back to the original.

    Null and empty texts produce no tokens, and duplicate rows are encoded separately. Empty input
    returns an empty DataFrame.
    """
    apply_defaults(spark)
    return byte_bpe.encode(
        _documents(docs), multilingual_ranks(), round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's input and scratch tables are released once its output is materialized.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all(), scratch_scope(spark):
                docs = stack.enter_context(
                    materialized_briefly(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))
