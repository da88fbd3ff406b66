"""Typed scans of the event-operations tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
It is always read with the declared schema from :mod:`convene.schema`; column
pruning and filter pushdown then reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from convene.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_file_schema(spark: SparkSession, root: str, name: str) -> StructType:
    """The schema stored in the files themselves (footer metadata only)."""
    return spark.read.parquet(table_path(root, name)).schema


class Tables:
    """Lazily loaded, typed table set rooted at one folder.

    ``t.entries`` scans ``entries`` on first use and reuses the same DataFrame
    afterwards, so one plan that mentions a table twice shares its scan.
    Individual tables can be replaced with ``t.replace(name=df)``, which is how
    a job hands its output tables to the next job.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given and no root folder is set")
            self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)
