"""Readers for the domain tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Each
table is read under its declared schema, so a file written with a different
type fails fast instead of silently changing results, and Parquet's column
pruning and filter pushdown apply to every job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.schemas import schema_of


VERSION = "_v"


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def versions(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The folder with the newest complete version of the table at ``path``, and the number for the next version.

    Versions lie beside each other in the table's folder. Spark puts a ``_SUCCESS`` file into a folder once all of its data is there,
    which is the moment when readers go over to it; until then, or if the job dies, they stay with the one before. A table
    that was never replaced has no versions, and its folder or file is the data itself.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None, 1
    found = [status.getPath() for status in files.listStatus(root)]
    numbers = sorted(int(p.getName()[len(VERSION) :]) for p in found if p.getName().startswith(VERSION))
    following = numbers[-1] + 1 if numbers else 1
    for number in reversed(numbers):
        folder = version_path(path, number)
        if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            return folder, following
    plain = [p for p in found if not p.getName().startswith("_")]
    return (path if plain else None), following


def version_path(path: str, number: int) -> str:
    return os.path.join(path, f"{VERSION}{number:08d}")


def scan_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the current version of one domain table under its declared schema."""
    path = table_path(location, name)
    return spark.read.schema(schema_of(name)).parquet(versions(spark, path)[0] or path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).staff``.

    Nothing is read until a job uses a table, and every attribute access
    returns a fresh lazy DataFrame, so Catalyst plans each use separately.
    Tables can be replaced (``with_table``) to run a job on changed inputs.
    """

    def __init__(self, spark: SparkSession, location: str, overrides: dict | None = None):
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return scan_table(self.spark, name, self.location)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged[name] = df
        return Tables(self.spark, self.location, merged)
