"""Substring join that matches `contains` rules against texts at scale without a cross join.

A text that contains a pattern also contains all of its character n-grams. Each pattern is therefore
indexed by the n-gram that is rarest in the texts. The texts' n-grams are joined to this inverted
index, and only the resulting candidate pairs are verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.text import grams
from riskgraph.operators.joins import over_all_tasks
from riskgraph.storage.scratch import materialize, materialize_with_metrics

GRAM_LENGTH = 6

# Long texts are split into sliding windows with this stride so n-gram rows don't carry the full text.
WINDOW_STEP = 64


def contained_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return distinct (`text`, `pattern`) pairs where the text contains the pattern.

    Strings are compared by code point. Null or empty texts and patterns never match.
    """
    pattern_length = F.length("pattern")
    patterns, metrics = materialize_with_metrics(
        patterns.select("pattern").where(pattern_length > 0).distinct(),
        shortest=F.min(pattern_length),
        longest=F.max(pattern_length),
    )
    texts = materialize(texts.select("text").where(F.col("text") != "").distinct())
    keyed_texts = texts.withColumn("key", F.unhex(F.md5("text")))
    ngram_sizes = range(min(metrics["shortest"] or 1, GRAM_LENGTH), GRAM_LENGTH + 1)

    # Windows overlap so that each contains the prefix of every pattern starting in it. Matching on
    # the prefix is selective enough to leave only a few candidate pairs to compare in full.
    prefix_length = min(metrics["longest"] or 1, WINDOW_STEP)
    window_regex = (
        rf"(?s)(?=(.{{1,{WINDOW_STEP + prefix_length - 1}}})).{{1,{WINDOW_STEP}}}"
    )
    window = F.explode(F.regexp_extract_all("text", F.lit(window_regex))).alias(
        "window"
    )
    windows = keyed_texts.select("key", window)
    text_ngrams = over_all_tasks(windows, "key", "window").withColumn(
        "gram", F.explode(F.concat(*(grams("window", size) for size in ngram_sizes)))
    )
    prefixes = patterns.withColumn("head", F.left("pattern", F.lit(prefix_length)))
    prefix_ngrams = F.when(pattern_length < GRAM_LENGTH, F.array("head")).otherwise(
        grams("head", GRAM_LENGTH)
    )
    index = (
        prefixes.withColumn("gram", F.explode(prefix_ngrams))
        .join(text_ngrams.groupBy("gram").count(), "gram", "left")
        .groupBy("pattern", "head")
        .agg(
            F.min(F.struct(F.zeroifnull("count").alias("holders"), "gram")).alias(
                "rarest"
            )
        )
        .where(F.col("rarest.holders") > 0)
        .select("rarest.gram", "head", "pattern")
    )
    candidates = (
        text_ngrams.join(materialize(index), "gram")
        .where(F.contains("window", "head"))
        .select("key", "pattern")
        .distinct()
    )
    matches = candidates.join(keyed_texts, "key").where(F.contains("text", "pattern"))
    return matches.select("text", "pattern")


def winning_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched `text` with its smallest `rule_id` and match count (`rules`).

    A rule matches if the text contains its `match_text`. If the rule has `lowercase` set, the text
    is lowercased first.
    """
    case_variants = F.stack(
        F.lit(2), F.lit(False), "text", F.lit(True), F.lower("text")
    )
    text_variants = (
        texts.select("text")
        .distinct()
        .select(
            F.col("text").alias("written"), case_variants.alias("lowercase", "text")
        )
        .join(rules.select("lowercase").distinct(), "lowercase", "left_semi")
    )
    rules = rules.withColumnRenamed("match_text", "pattern")
    rules_by_pattern = rules.groupBy("pattern", "lowercase").agg(
        F.min("rule_id").alias("rule_id"), F.count("*").alias("rules")
    )
    return (
        text_variants.join(contained_patterns(text_variants, rules), "text")
        .join(rules_by_pattern, ["pattern", "lowercase"])
        .groupBy(F.col("written").alias("text"))
        .agg(F.min("rule_id").alias("rule_id"), F.sum("rules").alias("rules"))
    )
