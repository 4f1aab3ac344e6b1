"""Corpus table schemas and helpers shared by all operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName
from riskgraph.session import apply_defaults
from riskgraph.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a narrow table (a few numeric columns). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000

# Spark splits larger files automatically.
REPARTITION_THRESHOLD_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table, keeping their stored types.

    Processing a text costs far more than reading it, so documents stored in a few small files are
    repartitioned across all cores.
    """
    apply_defaults(spark)
    file_name = f"{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(f"{data_dir}/{file_name}").select(
        *column_names(SCHEMAS[name])
    )
    has_few_files = name == "documents" and len(df.inputFiles()) < num_cores
    if (
        has_few_files
        and Folder(spark, data_dir).total_bytes(file_name)
        <= REPARTITION_THRESHOLD_BYTES
    ):
        return df.repartition(num_cores, "doc_id")
    return df


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested structs are not supported."""
    return [column.split()[0] for column in schema.split(",")]


def is_held_out(modulus: int = 5) -> Column:
    """Flag about one in `modulus` documents as holdout, by id hash. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)


def sanitized_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns of `df` except the given names, matched case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    escaped = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_lower
    )
    return [F.col(f"`{name}`") for name in escaped]


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the known row count is small, so a join avoids shuffling the texts."""
    return F.broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df


def frequent_rows(counts: DataFrame, total: int, max_rows: int) -> pa.Table:
    """Collect the rows whose `count` exceeds `total // max_rows`, which is at most `max_rows` rows.

    The remaining rows are all at or below that threshold, so none is a hot key in a join.
    """
    return counts.where(F.col("count") > total // max_rows).toArrow().combine_chunks()
