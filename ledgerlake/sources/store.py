"""Tables that are replaced atomically on plain Parquet.

Overwriting a Parquet path that a plan is still reading deletes its input
before the write finishes. Each write therefore goes to a fresh numbered
version folder; readers always open the newest version that has a
``_SUCCESS`` marker, so they see either the old table or the new one, never a
partial one. A failed write leaves the previous version readable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")
# Ids are most of what the tables hold; this halves them, which Spark's default does not.
COMPRESSION = "zstd"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` on any Hadoop-compatible file system."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that says something is done."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.create(hpath, True).close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, unless that was done before. Fails if it is in neither place."""
    fs, old, jvm = _hadoop_fs(spark, source)
    new = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if fs.exists(old):
        if not fs.rename(old, new):
            raise OSError(f"could not move {source} to {target}")
    elif not fs.exists(new):
        raise FileNotFoundError(source)


class TableStore:
    """A folder of named tables, each kept as numbered Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        found = []
        for entry in list_dir(self.spark, self._table_dir(name)):
            match = _VERSION.match(entry)
            if match and path_exists(self.spark, f"{self._table_dir(name)}/{entry}/_SUCCESS"):
                found.append(int(match.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        if not versions:
            return None
        return f"{self._table_dir(name)}/v{versions[-1]:08d}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the next version of ``name`` and return it read back.

        A failed attempt leaves a folder without a ``_SUCCESS`` marker, which
        readers ignore; the next write takes a new number.
        """
        taken = [
            int(m.group(1))
            for m in (_VERSION.match(e) for e in list_dir(self.spark, self._table_dir(name)))
            if m
        ]
        number = (max(taken) + 1) if taken else 1
        path = f"{self._table_dir(name)}/v{number:08d}"
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)
