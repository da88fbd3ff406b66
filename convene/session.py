"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps read as UTC, adaptive
# execution for runtime re-planning (size-checked broadcasts, partition
# coalescing and skew-join splitting) and ANSI arithmetic.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Stream state on local disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "convene",
                  **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`JOB_CONF` plus ``conf``.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if not value:
        value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state only under this folder, which on
    a cluster must be shared storage visible to every executor. Only a
    local-mode session without the setting (a test or a laptop run) gets a
    fresh folder of its own; a cluster session without it is refused.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="convene-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED_KEY = "convene.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Functions that run on executors (grouped-map pandas functions, stateful
    stream functions) are pickled by reference to their module, so workers
    must be able to import :mod:`convene`. The package is zipped and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import convene

    pkg_dir = os.path.dirname(os.path.abspath(convene.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="convene-pkg-"), "convene.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_KEY, "true")
