"""File format options that let any string round-trip losslessly through a write and read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

# Statements are mostly hex ids, which Zstandard compresses to half their size and Snappy does not.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

WRITE_OPTIONS = {
    "parquet": COMPACT_PARQUET_OPTIONS,
    "csv": _CSV_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
    "text": {},
}

# In CSV, null is written as an empty field and an empty string as "". Spark only distinguishes
# them on read if nullValue is set to something else, so use a random sentinel.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**WRITE_OPTIONS[file_format])


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS[file_format])
    )
