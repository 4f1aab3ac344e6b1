"""Read fetched source files and parse their CSV and JSON Lines content inside the JVM."""

from __future__ import annotations

import io
import re
import tarfile
import zipfile
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from riskgraph.functions.core import ColumnOrName
from riskgraph.functions.text import WHITESPACE_PATTERN, present
from riskgraph.storage.scratch import materialize

# A CSV field is an optional quoted part (possibly unclosed in a truncated file), then plain text.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\r|\n|\z)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def read_source_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the files under a path or glob into the `source_files` schema."""
    is_archive = F.col("path").rlike(r"(?i)\.(zip|tar|tgz|tar\.gz)$")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("path").alias("url"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.when(~is_archive, F.col("content").cast("string")).alias("body"),
        F.when(is_archive, F.col("content")).alias("zip_bytes"),
    )


def unpack_archives(
    files_df: DataFrame, suffix: str, encoding: str = "utf-8"
) -> DataFrame:
    """Extract the ZIP or tar members whose names end with `suffix` as text files.

    Each member inherits the archive's file_id, and its name is appended to the archive's url.
    A corrupt archive fails the job.
    """

    def iter_members(content: bytes) -> Iterator[tuple[str, IO[bytes] | None]]:
        if zipfile.is_zipfile(io.BytesIO(content)):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                yield from ((name, archive.open(name)) for name in archive.namelist())
        else:
            with tarfile.open(fileobj=io.BytesIO(content)) as archive:
                yield from (
                    (member.name, archive.extractfile(member)) for member in archive
                )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for name, member in iter_members(file.pop("zip_bytes")):
                    if member and name.lower().endswith(suffix):
                        overrides = {
                            "url": f"{file['url']}/{name}",
                            "body": member.read().decode(encoding),
                        }
                        yield pa.RecordBatch.from_pylist(
                            [file | overrides], batch.schema
                        )

    return files_df.where(F.col("zip_bytes").isNotNull()).mapInArrow(
        unpack_batches, files_df.schema
    )


def latest_files(files_df: DataFrame, dataset: str) -> DataFrame:
    """Return the latest fetch of each url in a dataset.

    The latest file ids are computed without reading file content. If small enough, they are
    broadcast, which also avoids shuffling the content.
    """
    fetches_df = files_df.where(F.col("dataset") == dataset)
    latest_id = F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id")
    latest_ids_df = materialize(
        fetches_df.groupBy("url").agg(latest_id).select("file_id")
    )
    return fetches_df.join(latest_ids_df, "file_id", "left_semi")


def spread_records(records_df: DataFrame, *position_cols: str) -> DataFrame:
    """Rebalance unparsed records across partitions so a large file is not parsed by one task."""
    return records_df.hint("rebalance", "file_id", *position_cols)


def text_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per `line`, keeping dataset and url."""
    lines_df = files_df.select(
        "dataset",
        "file_id",
        "url",
        F.posexplode(F.split("body", r"\r?\n")).alias("index", "line"),
    )
    return spread_records(lines_df, "index").select("dataset", "url", "line")


def json_records(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank line into `record`, which is null unless the line is one JSON object.

    Fields that do not match the schema are set to null and listed in `misfits`.
    """
    # Spark stops parsing after the first object, so wrap the line to detect trailing content.
    wrapped_line = F.concat(
        F.lit('{"records": ['), "line", F.lit('], "is_whole": true}')
    )
    fields = StructType.fromDDL(schema).fields
    # Read as strings, nested fields keep their raw JSON, so each parses or fails independently.
    raw_ddl = ", ".join(f"`{field.name}`: string" for field in fields)
    wrapper_schema = (
        f"records array<struct<{raw_ddl}>>, is_whole boolean, _corrupt string"
    )
    is_single_object = (
        F.col("parsed.is_whole")
        & F.col("parsed._corrupt").isNull()
        & (F.size("parsed.records") == 1)
    )

    def cast_field(field: StructField) -> Column:
        raw = F.col("raw")[field.name]
        if isinstance(field.dataType, AtomicType):
            return raw.try_cast(field.dataType).alias(field.name)
        return F.from_json(raw, field.dataType).alias(field.name)

    def flag_mismatch(name: str) -> Column:
        return F.when(
            F.col("raw")[name].isNotNull() & F.col("record")[name].isNull(), name
        )

    return (
        lines_df.where(F.col("line").rlike(f"[^{WHITESPACE_PATTERN}]"))
        .withColumn(
            "parsed", F.from_json(wrapped_line, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("raw", F.when(is_single_object, F.get("parsed.records", 0)))
        .withColumn(
            "record",
            F.when(F.col("raw").isNotNull(), F.struct(*map(cast_field, fields))),
        )
        .withColumn(
            "misfits",
            F.array_compact(F.array(*(flag_mismatch(field.name) for field in fields))),
        )
        .drop("parsed", "raw")
    )


def split_csv_records(body: ColumnOrName) -> Column:
    """Split CSV text into records, including empty ones. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(
        F.regexp_replace(body, "^\N{BYTE ORDER MARK}", ""), F.lit(_RECORD), 1
    )


def split_csv_cells(record: ColumnOrName) -> Column:
    """Split a CSV record of any width into unquoted, whitespace-normalized cells, null if blank."""
    return F.transform(split_csv_fields(record), present)


def split_csv_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a CSV record into fields that are unquoted but otherwise unchanged."""

    def unquote_field(field: Column) -> Column:
        quoted_text, trailing_text = (
            F.regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(
            F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text
        )
        return F.when(F.startswith(field, F.lit('"')), unescaped).otherwise(field)

    delimiter_pattern = re.escape(delimiter)
    field_pattern = rf"\G{delimiter_pattern}({_FIELD.replace(',', delimiter_pattern)})"
    fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(field_pattern), 1
    )
    return F.transform(fields, unquote_field)


def csv_records(
    files_df: DataFrame,
    skip_rows: int = 0,
    header_rows: int = 1,
    rename: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse CSV files into one row per data record, with `cells`, `header` and a 1-based `row_no`.

    `header` is an array with one name per column, built by concatenating that column's header
    cells and applying `rename`. Headers are read per file, so files may have different columns.
    """
    header = F.aggregate(
        F.transform(F.slice("records", skip_rows + 1, header_rows), split_csv_cells),
        F.array().cast("array<string>"),
        lambda acc, row: F.zip_with(acc, row, lambda a, b: F.concat_ws(" ", a, b)),
    )
    provenance_cols = ("dataset", "file_id", "url")
    records_df = (
        files_df.select(*provenance_cols, split_csv_records("body").alias("records"))
        .withColumn("header", F.transform(header, rename) if rename else header)
        .select(
            *provenance_cols,
            "header",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .where(F.col("index") >= skip_rows + header_rows)
    )
    return spread_records(records_df, "index").select(
        *provenance_cols,
        "header",
        "record",
        (F.col("index") + 1).alias("row_no"),
        split_csv_cells("record").alias("cells"),
    )


def get_csv_cell(column_name: str, cells_col: str = "cells") -> Column:
    """Return the named cell of a `parse_csv_records` row, or null if the file lacks that column."""
    return F.get(cells_col, F.array_position("header", column_name).cast("int") - 1)
