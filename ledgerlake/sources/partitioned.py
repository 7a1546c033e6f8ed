"""A table kept as a list of partition folders, switched in one step.

Each write puts the partitions it makes into a folder of its own. A version is a small
file that lists every partition's folder; publishing one replaces some folders and keeps
the others' files as they are. Readers open the newest version, so they never see a
table that is only partly refreshed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.store import COMPRESSION, _hadoop_fs, list_dir


@dataclass(frozen=True)
class Partition:
    """The rows of one load: its time, folder and row count."""

    loaded_at: dt.datetime
    path: str
    rows: int


class PartitionedTable:
    """Rows partitioned by the load time in ``column``, one partition per load."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.column = column

    def _versions(self) -> list[str]:
        return sorted(name for name in list_dir(self.spark, f"{self.root}/versions") if name.endswith(".json"))

    def version(self) -> int:
        """Number of the newest version; 0 before the first write."""
        names = self._versions()
        return int(names[-1].removesuffix(".json")) if names else 0

    def partitions(self, version: int | None = None) -> list[Partition] | None:
        """Partitions of a version, by default the newest, by load time; None before the first write."""
        number = self.version() if version is None else version
        if not number:
            return None
        fs, path, jvm = _hadoop_fs(self.spark, f"{self.root}/versions/{number:08d}.json")
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [Partition(dt.datetime.fromisoformat(at), f"{self.root}/{folder}", rows) for at, folder, rows in json.loads(text)]

    def read(self, partitions: list[Partition] | None = None) -> DataFrame:
        """Rows of the given partitions, by default of the newest version."""
        chosen = (self.partitions() or []) if partitions is None else partitions
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p.path for p in chosen])

    def write(self, rows: DataFrame) -> list[Partition]:
        """Store ``rows`` in new partitions, which readers don't see until published."""
        folder = f"data/{uuid.uuid4().hex}"
        # The time as digits, a folder name that any file system takes.
        name = F.regexp_replace(F.col(self.column).cast("string"), "[^0-9.]", "")
        rows = rows.select([F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn("load", name)
        # One task per load would be slow for the first, large one; a rebalance splits it.
        rows.hint("rebalance", "load").write.partitionBy("load").option("compression", COMPRESSION).parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(T.StructType([*self.schema, T.StructField("load", T.StringType())])).parquet(f"{self.root}/{folder}")
        counts = written.groupBy(self.column, "load").agg(F.count(F.lit(1)).alias("rows")).collect()
        return [Partition(r[self.column], f"{self.root}/{folder}/load={r['load']}", r["rows"]) for r in counts]

    def publish(self, partitions: list[Partition]) -> None:
        """Make ``partitions`` the table's next version. Fails if another writer was faster."""
        number = self.version() + 1
        listed = sorted((p.loaded_at.isoformat(), p.path.removeprefix(f"{self.root}/"), p.rows) for p in partitions)
        fs, target, jvm = _hadoop_fs(self.spark, f"{self.root}/versions/{number:08d}.json")
        written = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/{uuid.uuid4().hex}.tmp")
        stream = fs.create(written, False)
        try:
            stream.write(bytearray(json.dumps(listed), "utf-8"))
        finally:
            stream.close()
        if fs.exists(target) or not fs.rename(written, target):
            raise RuntimeError(f"version {number} of {self.root} was published by another writer")
