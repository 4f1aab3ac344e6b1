"""Versioned output tables with atomic overwrites.

Each write goes to a new `load=N` directory and becomes visible once its commit file exists. A job
that fails midway therefore leaves the table unchanged. Jobs never delete data: superseded loads
remain until the storage retention policy expires them. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgraph.functions.core import map_lookup
from riskgraph.storage.folders import Folder
from riskgraph.storage.formats import create_reader, create_writer
from riskgraph.storage.scratch import materialize

COMMIT_SCHEMA = """
    load string, partitions array<struct<key: array<string>, folder: string, fingerprint: string>>
"""

# Maximum number of rows per output file when writing without rebalancing.
ROWS_PER_FILE = 50_000

Partition = tuple[str, ...]

# A list of partitions or a predicate on the partition columns. None selects all partitions.
PartitionSelection = Iterable[Partition] | Column | None


class _Loads:
    """Base class that tracks a table's numbered loads and their commits."""

    COMMIT = "{load}/_COMMIT"

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format

    def exists(self) -> bool:
        return bool(self.folder.find(self.COMMIT.format(load="load=*")))

    def _newest_commit_path(self) -> list[str]:
        commits = self.folder.find(self.COMMIT.format(load="load=*"))
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return commits[-1]

    def _newest_commit(self) -> dict:
        return self.folder.read_json("/".join(self._newest_commit_path()))

    def _unused_load(self) -> str:
        load_ids = [
            int(parts[0].removeprefix("load=")) for parts in self.folder.find("load=*")
        ]
        return f"load={max(load_ids, default=0) + 1:08d}"

    def _commit(self, load: str, df: DataFrame, **metadata: object) -> None:
        commit = {"load": load, "schema": df.schema.jsonValue(), **metadata}
        self.folder.publish_json(self.COMMIT.format(load=load), commit)


class Table(_Loads):
    """A table that is fully overwritten on each write."""

    def current_path(self) -> str:
        """Return the directory of the latest committed load."""
        return f"{self.folder.path}/{self._newest_commit_path()[0]}"

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._newest_commit()["schema"])
        return create_reader(self.spark, self.file_format, schema).load(
            self.current_path()
        )

    def fingerprint(self) -> str | None:
        """Return the input fingerprint recorded by the latest write."""
        return self._newest_commit()["fingerprint"]

    def write(self, df: DataFrame, fingerprint: str | None = None) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new files."""
        load = self._unused_load()
        path = f"{self.folder.path}/{load}"
        create_writer(df, self.file_format).save(path)
        self._commit(load, df, fingerprint=fingerprint)
        return create_reader(self.spark, self.file_format, df.schema).load(path)

    def upsert(self, df: DataFrame, *keys: str) -> DataFrame:
        """Insert the rows of `df`, replacing any existing rows that match on `keys`."""
        if self.exists():
            df = materialize(df)
            df = df.unionByName(self.read().join(df, list(keys), "left_anti"))
        return self.write(df)


class PartitionedTable(_Loads):
    """A table whose partitions, such as datasets or runs, are overwritten independently.

    Partition keys are string columns. Each commit lists only the partitions of its own load, and
    the commits together form a JSON table. Spark filters that table, so the driver collects only
    the requested partitions regardless of how long the history is.
    """

    COMMIT = "manifest/{load}.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, file_format)
        self.keys = list(keys)

    def manifest(self) -> DataFrame:
        """Return each partition's keys, `folder` (null if it is empty) and `fingerprint`."""
        if self.exists():
            commits = self.spark.read.json(
                f"{self.folder.path}/manifest", COMMIT_SCHEMA, pathGlobFilter="*.json"
            )
        else:
            commits = self.spark.createDataFrame([], COMMIT_SCHEMA).limit(0)
        latest_entry = F.max_by(F.struct("folder", "fingerprint"), "load").alias("last")
        entries = (
            commits.select("load", F.inline("partitions"))
            .groupBy("key")
            .agg(latest_entry)
        )
        key_columns = (F.get("key", i).alias(name) for i, name in enumerate(self.keys))
        return entries.select(*key_columns, "last.*")

    def partitions(self, selection: PartitionSelection = None) -> dict[Partition, Row]:
        """Return the manifest rows of the selected partitions, keyed by partition."""
        if not self.exists():
            return {}
        rows = self.manifest().where(self._is_among(selection)).collect()
        return {row[: len(self.keys)]: row for row in rows}

    def latest(self, selection: PartitionSelection = None) -> list[Partition]:
        """Return the selected partitions with the highest last key, e.g. each dataset's last run."""
        if not self.exists():
            return []
        *group_keys, last_key = self.keys
        selected = self.manifest().where(self._is_among(selection))
        return [
            tuple(row)
            for row in selected.groupBy(*group_keys)
            .agg(F.max(last_key))
            .dropna()
            .collect()
        ]

    def _is_among(self, selection: PartitionSelection) -> Column:
        if selection is None:
            return F.lit(True)
        if isinstance(selection, Column):
            return selection
        lookup = {"\0".join(key): True for key in selection}
        return (
            map_lookup(F.concat_ws("\0", *self.keys), lookup, "boolean")
            if lookup
            else F.lit(False)
        )

    def paths(self, selection: PartitionSelection = None) -> list[str]:
        """Return the directories of the selected partitions, skipping empty partitions."""
        folders = (entry["folder"] for entry in self.partitions(selection).values())
        return sorted(f"{self.folder.path}/{folder}" for folder in folders if folder)

    def read(self, selection: PartitionSelection = None) -> DataFrame:
        schema = StructType.fromJson(self._newest_commit()["schema"])
        paths = self.paths(selection)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = create_reader(self.spark, self.file_format, schema).option(
            "basePath", self.folder.path
        )
        return reader.load(paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        target_partitions: Iterable[Partition] = (),
        fingerprints: Mapping[Partition, str] | None = None,
        rebalance: bool = True,
    ) -> list[Partition]:
        """Overwrite the partitions present in `df` and return all affected partitions.

        Any `target_partitions` without rows in `df` are marked empty. Rebalancing writes one file
        per small partition and splits large partitions across tasks. Disable it to avoid the
        shuffle when rows are large and already evenly distributed.
        """
        load = self._unused_load()
        if rebalance:
            writer = create_writer(df.hint("rebalance", *self.keys), self.file_format)
        else:
            writer = create_writer(df, self.file_format).option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
        writer.partitionBy(*self.keys).save(f"{self.folder.path}/{load}")

        folders: dict[Partition, str | None] = dict.fromkeys(target_partitions)
        for parts in self.folder.find(
            "/".join([load, *(f"{key}=*" for key in self.keys)])
        ):
            folders[tuple(unquote(part.split("=", 1)[1]) for part in parts[1:])] = (
                "/".join(parts)
            )
        entries = [
            {"key": key, "folder": folder, "fingerprint": (fingerprints or {}).get(key)}
            for key, folder in folders.items()
        ]
        self._commit(load, df, partitions=entries)
        return sorted(folders)

    def refresh(
        self,
        fingerprints: Mapping[Partition, str],
        build: Callable[[list[Partition]], DataFrame],
    ) -> DataFrame:
        """Read the given partitions, first building any that are missing or whose input changed."""
        existing = self.partitions(fingerprints)
        stale = [
            key
            for key, fingerprint in fingerprints.items()
            if key not in existing or existing[key]["fingerprint"] != fingerprint
        ]
        if stale or not self.exists():
            self.replace(build(stale), stale, fingerprints)
        return self.read(fingerprints)
