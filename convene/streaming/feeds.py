"""Reading tables as streams and running streams to the end of their input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from convene.schema import SCHEMAS
from convene.session import checkpoint_root


def read_feed(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with the declared schema.

    A table stored as one file ``<name>.parquet`` is picked out of ``root`` with a
    glob filter; a folder ``<name>.parquet/`` of part files is streamed file
    by file, oldest first, ``max_files`` per micro-batch. A missing table
    raises an error.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{root.rstrip('/')}/{name}.parquet"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        raise FileNotFoundError(path)
    if store.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Pass the same ``run_id`` to resume a stopped run from its checkpoint.
    """
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"
