"""Corpus-level token alignment between two tokenizers.

Each text is split into groups at the byte offsets where both tokenizers have a token boundary.
Within a group, every token from A is linked to every token from B. Counting the documents that link
each pair of ids gives a mapping table for transferring logits or embeddings between vocabularies.

Documents are first deduplicated on their full text. Each distinct text is encoded and aligned once,
then weighted by its number of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    lists_by_row,
    lengths_to_offsets,
    with_computed_columns,
)
from riskgraph.llm.corpus import frequent_rows, other_columns, sanitized_text
from riskgraph.llm.token_groups import ID_BITS, SIZE_COLUMNS, Aligner, TokenizerPair
from riskgraph.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialized_briefly,
)

# Maximum number of pair counts to broadcast. The remaining pairs are looked up with a join.
MAX_FREQUENT_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """
    n_a long, n_b long, n_groups long, n_links long, groups string,
    pairs array<long>, links array<long>
"""


class AlignmentResult(NamedTuple):
    """The output of `align_tokenizers`."""

    documents: DataFrame
    """The input rows with their alignment metrics."""
    pairs: DataFrame
    """Linked (`a_id`, `b_id`) pairs, with a document `count` and `is_best` (top count for `a_id`)."""


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    frequent_pairs: int = MAX_FREQUENT_PAIRS,
) -> AlignmentResult:
    """Align each full text, prefixed with a space, and measure its agreement with the corpus.

    Adds the token counts `n_a` and `n_b`; `n_groups` and `n_links`; `n_best`, the number of links
    with the highest count for their A id, ties included; and `count_sum`, the sum of link counts.
    `groups` lists the ids as `a1,a2|b1;a3|b2,b3`. It is longer than the text, so `keep_groups` can
    shrink it before it is stored. `frequent_pairs` affects only the query plan, not the results.

    Texts that are null, empty, or do not round-trip byte for byte through both tokenizers get zero
    metrics and no groups. Special tokens are treated as plain text. Duplicate rows are each counted
    and each get metrics. Empty input returns two empty DataFrames.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(vars(tokenizers))
    distinct_texts = docs.groupBy(sanitized_text().alias("text")).agg(
        F.count("*").alias("copies")
    )
    aligned = with_computed_columns(
        distinct_texts.withColumn("digest", _text_digest()),
        F.col("text"),
        lambda texts, aligner: aligner.align(texts),
        _ALIGNMENT_SCHEMA,
        setup=lambda: (Aligner(TokenizerPair(**tokenizers_bc.value)),),
    )
    aligned = aligned.withColumn("groups", keep_groups(F.col("groups"))).drop("text")
    with materialized_briefly(aligned) as texts:
        counts, total = _count_pairs(texts)
        metrics_df = _compute_agreement(
            texts, counts, frequent_rows(counts, total, frequent_pairs)
        )

    added_cols = [*SIZE_COLUMNS, "n_best", "count_sum", "groups"]
    keyed_docs = docs.select(
        F.struct(*other_columns(docs, *added_cols)).alias("row"), _text_digest()
    )
    pairs = counts.select(
        "a_id", (F.col("pair") % 2**ID_BITS).alias("b_id"), "count", "is_best"
    )
    return AlignmentResult(
        keyed_docs.join(metrics_df, "digest").select("row.*", *added_cols), pairs
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")


def _count_pairs(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the `count` and `is_best` flag of each `pair`, and the sum of all counts."""
    counts, metrics = materialize_with_metrics(
        texts.select(F.explode("pairs").alias("pair"), "copies")
        .groupBy("pair")
        .agg(F.sum("copies").alias("count"))
        .withColumn("a_id", F.shiftright("pair", ID_BITS)),
        total=F.sum("count"),
    )
    max_counts = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    flagged = counts.join(max_counts, "a_id").withColumn(
        "is_best", F.col("count") == F.col("highest")
    )
    return materialize(flagged.drop("highest")), metrics["total"] or 0


def _compute_agreement(
    texts: DataFrame, counts: DataFrame, heavy_hitters: pa.Table
) -> DataFrame:
    """Aggregate the pairs of each distinct text into `n_best` and `count_sum`."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        heavy_hitters.drop_columns("a_id")
    )

    def lookup_frequent_pairs(batch: pa.StructArray) -> tuple:
        pairs, links = (column.flatten() for column in batch.flatten())
        offsets = lengths_to_offsets(batch.flatten()[0].value_lengths().to_numpy())
        matches = frequent_bc.value.take(
            pc.index_in(pairs, value_set=frequent_bc.value["pair"])
        )
        prefix_sums = (
            lengths_to_offsets(
                matches[name].cast(pa.int64()).fill_null(0).to_numpy()
                * links.to_numpy()
            )
            for name in ("is_best", "count")
        )
        unmatched = np.flatnonzero(matches["count"].is_null().to_numpy())
        rare_pairs = pa.StructArray.from_arrays([pairs, links], ["pair", "links"]).take(
            unmatched
        )
        row_indices = offsets.searchsorted(unmatched, "right") - 1
        return *(np.diff(sums[offsets]) for sums in prefix_sums), lists_by_row(
            rare_pairs, row_indices, len(batch)
        )

    schema = "n_best long, count_sum long, rare array<struct<pair: long, links: long>>"
    lookup_df = with_computed_columns(
        texts, F.struct("pairs", "links"), lookup_frequent_pairs, schema
    )
    with materialized_briefly(
        lookup_df.drop("pairs", "links", "copies")
    ) as partial_sums:
        rare_sums = (
            partial_sums.select("digest", F.inline("rare"))
            .join(counts, "pair")
            .groupBy("digest")
            .agg(
                F.sum(F.when(F.col("is_best"), F.col("links"))).alias("more_n_best"),
                F.sum(F.col("count") * F.col("links")).alias("more_count_sum"),
            )
        )
        totals = (
            (F.col(name) + F.zeroifnull(f"more_{name}")).alias(name)
            for name in ("n_best", "count_sum")
        )
        result = partial_sums.join(rare_sums, "digest", "left").select(
            "digest", *SIZE_COLUMNS, *totals, "groups"
        )
        return materialize(result)
