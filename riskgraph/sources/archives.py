"""A Spark data source that reads records from ZIP and tar archives by path.

ZIP members are assigned to input partitions using the archive's central directory. A tar archive
can only be read sequentially, so a single task streams it. In both cases, members are split into
records during decompression, so no archive or member is ever fully loaded into memory. The records
are then rebalanced across all tasks before Spark parses them.
"""

from __future__ import annotations

import bz2
import gzip
import json
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from fnmatch import fnmatchcase
from functools import partial
from itertools import accumulate, chain, groupby
from typing import IO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from riskgraph.operators.issues import ERROR, build_issues
from riskgraph.sources.paths import Paths, bytes_per_task, list_files, open_file
from riskgraph.sources.records import RECORDS, in_batches, record_origin, stream_rows
from riskgraph.sources.syntax import SYNTAXES, Syntax
from riskgraph.storage.scratch import materialize

# Maps the magic bytes of a compressed tar archive to its decompressor.
DECOMPRESSORS = {b"\x1f\x8b": gzip.open, b"BZh": bz2.open, b"\xfd7zXZ": lzma.open}

# Exceptions raised by corrupt data. Other I/O errors fail the task so that Spark retries it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


class ArchiveContents(NamedTuple):
    """The `records` of valid members, and a `broken` row with an `error` for each corrupt one."""

    records: DataFrame
    broken: DataFrame

    def issues(self, dataset: str) -> DataFrame:
        details = {
            "dataset": F.lit(dataset),
            "value": "error",
            "origin": record_origin(),
        }
        return build_issues(self.broken, ERROR, "broken_member", **details)


def read_archives(
    spark: SparkSession, paths: Paths, syntax: Syntax, member_glob: str = "*"
) -> ArchiveContents:
    """Read `RECORDS` rows from the archive members whose names match a case-insensitive glob.

    Corruption may only be detected by the checksum at the end of a member, so all records from a
    corrupt member are dropped.
    """
    files = list_files(spark, paths)
    total_bytes = files.agg(F.zeroifnull(F.sum("length"))).first()[0]
    spark.dataSource.register(ArchiveSource)
    reader = spark.read.format(ArchiveSource.name()).options(
        archives=json.dumps(sorted(map(unquote, files.inputFiles()))),
        members=member_glob,
        syntax=json.dumps([type(syntax).__name__, asdict(syntax)]),
        task_bytes=bytes_per_task(spark, total_bytes),
    )
    rows = materialize(reader.load().hint("rebalance", "path", "member_no", "offset"))
    errors = rows.where(F.col("error").isNotNull())
    corrupt_members = materialize(errors.select("path", "member_no"))
    records = rows.where(F.col("error").isNull()).join(
        corrupt_members, corrupt_members.columns, "left_anti"
    )
    return ArchiveContents(records, errors)


class ArchiveSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "riskgraph_archive"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORDS)

    def reader(self, schema: StructType) -> DataSourceReader:
        syntax_name, syntax_options = json.loads(self.options["syntax"])
        return _ArchiveReader(
            json.loads(self.options["archives"]),
            self.options["members"].lower(),
            SYNTAXES[syntax_name](**syntax_options),
            int(self.options["task_bytes"]),
        )


@dataclass
class _ArchivePartition(InputPartition):
    """A contiguous range of ZIP members, or an entire archive that has no central directory."""

    path: str | None
    numbers: range | None = None


@dataclass
class _ArchiveReader(DataSourceReader):
    archives: list[str]
    members: str
    syntax: Syntax
    task_bytes: int

    def partitions(self) -> list[_ArchivePartition]:
        with ThreadPoolExecutor() as pool:
            partitions = chain.from_iterable(pool.map(self._shares, self.archives))
            return list(partitions) or [_ArchivePartition(None)]

    def read(self, partition: _ArchivePartition) -> Iterator[pa.RecordBatch]:
        if partition.path:
            with open_file(partition.path) as file:
                indices = partition.numbers
                rows = (
                    self._zip_rows(file, indices) if indices else self._tar_rows(file)
                )
                yield from in_batches(row | {"path": partition.path} for row in rows)

    def _is_wanted(self, name: str) -> bool:
        return fnmatchcase(name.lower(), self.members) and not name.endswith("/")

    def _shares(self, path: str) -> list[_ArchivePartition]:
        with open_file(path) as file:
            try:
                if file.read(4) not in (b"PK\3\4", b"PK\5\6"):
                    return [_ArchivePartition(path)]
                entries = zipfile.ZipFile(file).infolist()
            except _CORRUPTION_ERRORS:
                return [_ArchivePartition(path)]
        indices = [
            i for i, member in enumerate(entries) if self._is_wanted(member.filename)
        ]
        offsets = dict(
            zip(indices, accumulate((entries[i].file_size for i in indices), initial=0))
        )
        groups = (
            list(group)
            for _, group in groupby(indices, lambda i: offsets[i] // self.task_bytes)
        )
        return [
            _ArchivePartition(path, range(group[0], group[-1] + 1)) for group in groups
        ]

    def _zip_rows(self, file: IO[bytes], indices: range) -> Iterator[dict]:
        with zipfile.ZipFile(file) as archive:
            for index in indices:
                member = archive.infolist()[index]
                yield from self._member_rows(
                    member.filename, index, partial(archive.open, member)
                )

    def _tar_rows(self, file: IO[bytes]) -> Iterator[dict]:
        header = file.read(max(map(len, DECOMPRESSORS)))
        file.seek(0)
        openers = (
            opener
            for magic, opener in DECOMPRESSORS.items()
            if header.startswith(magic)
        )
        stream = next((opener(file) for opener in openers), file)
        try:
            # Skip unreadable headers rather than treating them as EOF; they show up as offset gaps.
            with tarfile.open(fileobj=stream, mode="r|", ignore_zeros=True) as archive:
                expected_offset = 0
                for index, member in enumerate(iter(archive.next, None)):
                    if member.offset > expected_offset and not archive.pax_headers:
                        yield {
                            "error": f"bytes {expected_offset} to {member.offset} hold no member"
                        }
                    expected_offset = archive.offset
                    archive.members.clear()
                    if member.isfile():
                        open_member = partial(archive.extractfile, member)
                        yield from self._member_rows(member.name, index, open_member)
                if not expected_offset:
                    yield {"error": "the archive has no readable member"}
        except _CORRUPTION_ERRORS as error:
            yield {"error": f"the archive is broken: {error}"}

    def _member_rows(
        self, name: str, index: int, open_member: Callable
    ) -> Iterator[dict]:
        if not self._is_wanted(name):
            return
        metadata = {
            "member": name.encode(errors="replace").decode(),
            "member_no": index,
        }
        row = None
        try:
            with open_member() as stream:
                for row in stream_rows(stream, self.syntax):
                    yield row | metadata
            if row is None and self.syntax.has_named_records:
                yield metadata | {"error": "the member holds no record"}
        except _CORRUPTION_ERRORS as error:
            yield metadata | {"error": f"the member is broken: {error}"}
