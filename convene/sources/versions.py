"""Table versions: several tables change together, or none does.

A store is a folder. Each publication writes its tables to a folder of its
own, which no reader looks into yet, and then adds one row to the store's log.
That row is one small file, moved into place in one step; it names the folder
of every table as of this version. So a job that stops halfway leaves the
version before it whole, and readers always see tables of one version. Older
versions stay readable until someone removes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.schema import SCHEMAS
from convene.sources.sinks import write_table
from convene.sources.tables import Tables

LOG = "_versions"
LOG_SCHEMA = "version long, tables map<string,string>"


def current_version(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """Number of the store's newest version and the folder of each table in it; 0 and none for a new store."""
    try:
        last = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/{LOG}").orderBy(F.desc("version")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["version"], last["tables"]) if last else (0, {})


def publish_tables(tables: dict[str, DataFrame], store: str) -> int:
    """Write ``tables`` as the store's next version and return its number.

    Tables that are not given stay as they were. One job at a time may publish
    to a store. A rerun makes a new version in place of the last, so nothing
    is appended twice.
    """
    spark = next(iter(tables.values())).sparkSession
    number, held = current_version(spark, store)
    folder = f"v{number + 1}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, f"{store}/{folder}/{name}")
    held = held | {name: f"{folder}/{name}" for name in tables}
    spark.createDataFrame([(number + 1, held)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/{LOG}")
    return number + 1


def published(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One table of the store's newest version, with its declared schema if it has one."""
    _, held = current_version(spark, store)
    if name not in held:
        raise KeyError(f"{store} holds no table {name!r}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{store}/{held[name]}")


def latest_tables(spark: SparkSession, root: str, store: str) -> Tables:
    """The tables under ``root``, with those that the store has published in their place.

    All come from one version, whatever is published meanwhile.
    """
    _, held = current_version(spark, store)
    return Tables(spark, root, **{n: spark.read.schema(SCHEMAS[n]).parquet(f"{store}/{p}") for n, p in held.items() if n in SCHEMAS})
