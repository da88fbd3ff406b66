"""Whiten vectors: blockwise QR, Householder bidiagonal form, qd singular values and twisted factorisations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read
from convene.llm.qd import EPS, singular

#: Steps of an entry of one, and the offset that keeps entries positive.
STEPS, OFFSET = 64, 1_000_000
#: Rows that are reduced together, and triangles that one task reduces to one.
BLOCK_ROWS, FAN_IN = 4096, 32
#: Largest number that sums of 64-bit integers may reach here.
LIMIT = 1 << 62


def entries(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and integer vectors of a batch's rows (id, vector), for each length apart.

    An entry c becomes floor(STEPS * c) + OFFSET. Vectors that are null, empty or
    hold a null or non-finite entry have none.
    """
    lists = batch.column(1)
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    start = np.cumsum(size) - size
    for length in np.unique(size[size > 0]).tolist():
        at = np.flatnonzero(size == length)
        x = values[start[at][:, None] + np.arange(length)]
        fine = np.isfinite(x).all(axis=1)
        yield at[fine], np.clip(np.floor(STEPS * x[fine]), -LIMIT, LIMIT - 2 * OFFSET).astype(np.int64) + OFFSET


def exact_sum(x: np.ndarray) -> np.ndarray:
    """Column sums as integers of any size."""
    large = len(x) and int(np.abs(x).max()) > LIMIT // len(x)
    return x.sum(axis=0, dtype=object if large else np.int64).astype(object)


def totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact column sums of the vectors of the most frequent length (the longest of equals)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in entries(batch):
                if len(x):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(x.shape[1] + 1, x.shape[1])), pa.array(np.arange(-1, x.shape[1])),
                         pa.array([len(x), *exact_sum(x)], pa.decimal128(38, 0))], names=["length", "at", "total"])

    rows = map_batches(vectors, add, "length long, at long, total decimal(38,0)").groupBy("length", "at").agg(F.sum("total").alias("total"))
    most = rows.where("at = -1").orderBy(F.desc("total"), F.desc("length")).first()
    if not most:
        return 0, []
    return int(most["total"]), [int(r["total"]) for r in rows.where(F.col("length") == most["length"]).where("at >= 0").orderBy("at").collect()]


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean, without the rounding that large equal parts would bring."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole).astype(float) - np.array([(s % n) / n for s in sums])


def triangle(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """R of the QR factorisation of all centred vectors.

    Each task reduces its rows block by block to one triangle; then FAN_IN
    triangles at a time are stacked and reduced again, until one is left.
    """
    length = len(sums)

    def pack(r: np.ndarray, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([r.tobytes()], pa.binary())], names=["part", "r"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        r = np.zeros((0, length))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                for _, x in entries(batch.slice(at, BLOCK_ROWS)):
                    if x.shape[1] == length:
                        r = np.linalg.qr(np.concatenate([r, centred(x, n, sums)]), mode="r")
        if len(r):
            yield pack(r, TaskContext.get().partitionId())

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, length))
        for x in parts.sort_values("part")["r"]:
            r = np.linalg.qr(np.concatenate([r, np.frombuffer(x).reshape(-1, length)]), mode="r")
        return pd.DataFrame({"part": [int(parts["part"].iloc[0]) // FAN_IN], "r": [r.tobytes()]})

    found = map_batches(vectors, reduce, "part long, r binary")
    left = vectors.rdd.getNumPartitions()
    while left > 1:
        found = found.groupBy(F.expr(f"part div {FAN_IN}")).applyInPandas(merge, "part long, r binary")
        left = -(-left // FAN_IN)
    r = np.frombuffer(bytes(found.first()["r"])).reshape(-1, length)
    return np.concatenate([r, np.zeros((length - len(r), length))])


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n x - sum)^2 over each row, exact; None beyond 64 bits."""
    most = max(int(np.abs(x).max(initial=0)), *(abs(s) // n + 1 for s in sums))
    if n * most < LIMIT // 2:
        d = n * x - np.array(sums, np.int64)
        if len(sums) * int(np.abs(d).max(initial=0)) ** 2 < LIMIT:
            return (d * d).sum(axis=1).tolist()
        d = d.astype(object)
    else:
        d = n * x.astype(object) - np.array(sums, object)
    return [t if t < 1 << 63 else None for t in (d * d).sum(axis=1).tolist()]


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> DataFrame:
    """Each vector's coordinates along the ``most`` strongest components, scaled to variance one.

    Entries are first brought to integer steps. Returns one row per vector and
    component, numbered from 1 by falling variance: ``id``, ``component``, ``n``
    (vectors fitted), ``deviation`` (n^2 times the squared distance from the
    mean, exact; null if beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (the largest
    entry by which the coordinates' covariance, measured on all rows, differs
    from the identity).

    Vectors that are null, empty or hold null or non-finite entries have no
    rows, nor have those of another than the most frequent length. Components
    without variance are left out, so equal vectors and empty tables give no
    rows. Repeated rows count and are returned each.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = T.StructType([field(vectors, "id"), *T._parse_datatype_string(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields])
    n, sums = totals(vectors)
    values, directions = singular(triangle(vectors, n, sums)) if n else (np.zeros(0), np.zeros((0, 0)))
    # A direction in which integers differ at all has a variance far above rounding.
    kept = min(most, int((values[:directions.shape[1]] > 8 * len(values) * EPS * values.max(initial=0)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    scale = directions[:, :kept] * (np.sqrt(n) / values[:kept])
    explained = values[:kept] ** 2 / (values ** 2).sum()
    project = _projector(n, sums, scale)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept + 1))
        for batch in batches:
            for _, _, w in project(batch):
                w = np.c_[w, np.ones(len(w))]
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    sums_of = map_batches(vectors, products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    moments = np.array([r["total"] for r in sums_of.orderBy("at").collect()]).reshape(kept + 1, kept + 1) / n
    error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(kept)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                for place, x, w in project(part):
                    size = w.size
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array(np.repeat(place, kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(w))),
                        pa.array(np.full(size, n)), pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(w)), kept))),
                        pa.array(w.ravel()), pa.array(np.tile(explained, len(w))), pa.array(np.full(size, error))], names=schema.names)

    return map_batches(vectors, rows, schema)


def _projector(n: int, sums: list[int], scale: np.ndarray) -> Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]]:
    """Gives places, integer vectors and coordinates of a batch's vectors of the fitted length."""

    def project(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for place, x in entries(batch):
            if x.shape[1] == len(sums) and len(x):
                yield place, x, centred(x, n, sums) @ scale

    return project


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in up to 32 whitened coordinates."""
    return whitened(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
