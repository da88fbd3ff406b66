"""Result sinks: JSON records, table versions and dated folders.

Writes always replace their own target (``mode("overwrite")``), so a rerun of
a job leaves exactly one copy of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_json(df: DataFrame, path: str) -> None:
    """Write a result as JSON records, one object per line.

    Nested structs stay nested; decimals are written as numbers and
    timestamps in ISO form.
    """
    (df.write.mode("overwrite")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
       .option("ignoreNullFields", "false")
       .json(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table version as Parquet, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_dated(df: DataFrame, path: str, date_col: str) -> None:
    """Write rows into one folder per date; a rerun replaces only the dates it holds.

    Uses dynamic partition overwrite, so folders of other dates are kept.
    """
    (df.withColumn("day", F.date_format(F.col(date_col), "yyyy-MM-dd"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("day")
       .parquet(path))
