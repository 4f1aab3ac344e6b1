"""Jobs that apply each operator to a full input table and return one result row per input row."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.llm import byte_bpe
from riskgraph.llm.alignment import align_tokenizers
from riskgraph.llm.context_mixing import score_texts
from riskgraph.llm.context_table import fit_context_model
from riskgraph.llm.corpus import (
    WORD_PATTERN,
    is_held_out,
    read_corpus_table,
    sanitized_text,
)
from riskgraph.llm.hyperplanes import find_similar_vectors
from riskgraph.llm.importance import fit_importance_model, resample, weigh_documents
from riskgraph.llm.language_id import fit_language_models, identify_languages
from riskgraph.llm.licenses import scan_licenses
from riskgraph.llm.minhash import find_near_duplicates
from riskgraph.llm.mixing import mix_sources
from riskgraph.llm.personal_data import BASIC_PII_KINDS, find_personal_data
from riskgraph.llm.quality import fit_label_model, measure_texts, score_quality
from riskgraph.llm.sentence_spans import remove_repeated_spans
from riskgraph.llm.token_groups import read_tokenizers
from riskgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from riskgraph.llm.unigrams import count_words, score_words, with_word_scores
from riskgraph.operators.ordering import with_row_number
from riskgraph.storage.scratch import materialize, run_concurrently

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# The license report includes counts and positions for these templates; others only add labels.
BASE_TEMPLATES = ("mit-notice", "apache-2-notice", "cc-by-nc-notice")


def word_count() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to sources sorted by code point, nulls last."""
    numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    return numbered.withColumn("weight", (F.col("place") - 1) % 3 + 1)


def multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the BPE ranks from `tokenizer_dir`, defaulting to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_ranks(os.path.join(directory, RANKS_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized mixture, including repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(doc_sizes, rotating_weights).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report how much was removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs.select("doc_id", "text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. Counts and digest cover only pattern-matched spans."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("bigint")

    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: ~span.is_inferred)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASIC_PII_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fit on the training split's positive labels.

    Negative labels are only used to estimate the class prior.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    prior = (n_toxic + 1) / (n_labelled + 3)
    model = fit_toxicity_model(
        docs.where(~is_held_out()), labels.where(F.col("toxic") == 1), prior
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of its base notices."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(*BASE_TEMPLATES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct("notices.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("notices.score"), F.lit(0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fit on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_models(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token IDs and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ranks = multilingual_ranks(tokenizer_dir)
    return byte_bpe.encode(docs, ranks, packed=True, round_trip=True).select(
        "doc_id",
        F.call_function("div", F.length("token_ids"), F.lit(4)).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by posterior quality, rejecting very short or repetitive ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize(measure_texts(docs).drop("text"))
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return score_quality(metrics, fit_label_model(metrics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models.

    Both models are trained on the 90% of documents that are not held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    train_docs = docs.where(~is_held_out(10))
    model, vocabulary = run_concurrently(
        spark, lambda: fit_context_model(train_docs), lambda: count_words(train_docs)
    )
    return with_word_scores(
        score_texts(docs, model), score_words(docs, vocabulary)
    ).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the sampled 5%."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_importance_model(docs, read_corpus_table(spark, data_dir, "benchmark"))
    ranked = resample(weigh_documents(docs, model).drop("text"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the byte-level BPE and SentencePiece tokenizations of each document."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_tokenizers(
            *(os.path.join(directory, name) for name in ALIGNMENT_TOKENIZER_FILES)
        ),
        keep_groups=lambda groups: F.when(groups == "", "").otherwise(
            F.sha2(groups, 256)
        ),
    )
    return aligned.documents.drop("text").withColumnRenamed("groups", "groups_sha256")
