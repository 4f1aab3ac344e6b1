"""File exports for external tools that read plain directories and are unaware of commits."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskgraph.storage.folders import Folder
from riskgraph.storage.formats import create_reader, create_writer

SCHEMA, READY = "_SCHEMA", "_READY"

# Spark's directory name for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class Export:
    """A directory containing only the files from the last successful write.

    New files are written to a sibling staging directory and then swapped in. Replaced files are
    moved to `_superseded`, since jobs never delete the output of earlier jobs.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        parent, self._name = path.rsplit("/", 1)
        self._parent = Folder(spark, parent)

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._parent.read_json(f"{self._name}/{SCHEMA}"))
        return create_reader(self.spark, self.file_format, schema).load(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the export and return a DataFrame that reads the new files."""
        attempt_id = f"{self._name}-{uuid.uuid4().hex}"
        create_writer(df, self.file_format).save(
            f"{self._parent.path}/_draft-{attempt_id}"
        )
        self._parent.publish_json(
            f"_draft-{attempt_id}/{SCHEMA}", df.schema.jsonValue()
        )
        if self._parent.exists(self._name):
            self._parent.rename(self._name, f"_superseded/{attempt_id}")
        self._parent.rename(f"_draft-{attempt_id}", self._name)
        return self.read()


class PartitionedExport(Export):
    """A plain Parquet export partitioned by a string column, with per-partition overwrites.

    Works like Spark's dynamic partition overwrite, except that partitions can also be cleared,
    replaced files are retained, and an interrupted directory swap is completed on next use.
    Null partition values are read back as empty strings.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, "parquet")
        self.key = key

    def exists(self) -> bool:
        self._put_in_place()
        return self._parent.exists(f"{self._name}/{SCHEMA}")

    def read(self) -> DataFrame:
        self._put_in_place()
        schema = StructType.fromJson(self._parent.read_json(f"{self._name}/{SCHEMA}"))
        return super().read().select(*schema.names).fillna({self.key: ""})

    def replace(self, df: DataFrame, partition_values: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and clear any others in `partition_values`."""
        self._put_in_place()
        staging_dir = f"_draft-{self._name}-{uuid.uuid4().hex}"
        writer = df.hint("rebalance", self.key).write.partitionBy(self.key)
        writer.parquet(f"{self._parent.path}/{staging_dir}")
        self._parent.publish_json(f"{staging_dir}/{SCHEMA}", df.schema.jsonValue())
        unwritten = self._partitions(self._name) - self._partitions(staging_dir)
        target_values = {value or DEFAULT_PARTITION_NAME for value in partition_values}
        to_clear = [
            name
            for name in unwritten
            if unquote(name.partition("=")[2]) in target_values
        ]
        self._parent.publish_json(f"{staging_dir}/{READY}", to_clear)
        self._put_in_place()

    def _partitions(self, folder: str) -> set[str]:
        return {name for _, name in self._parent.find(f"{folder}/{self.key}=*")}

    def _put_in_place(self) -> None:
        for staging_dir, _ in self._parent.find(f"_draft-{self._name}-*/{READY}"):
            staged = self._partitions(staging_dir)
            existing = self._partitions(self._name)
            for name in staged.union(self._parent.read_json(f"{staging_dir}/{READY}")):
                if name in existing:
                    self._parent.rename(
                        f"{self._name}/{name}", f"{staging_dir}/replaced/{name}"
                    )
                if name in staged:
                    self._parent.rename(f"{staging_dir}/{name}", f"{self._name}/{name}")
            if not self._parent.exists(f"{self._name}/{SCHEMA}"):
                self._parent.rename(f"{staging_dir}/{SCHEMA}", f"{self._name}/{SCHEMA}")
            self._parent.rename(
                staging_dir, f"_superseded/{staging_dir.removeprefix('_draft-')}"
            )
