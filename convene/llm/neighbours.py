"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convene.llm.common import read, written
from convene.session import ship_package

#: Vectors in a leaf of a tree.
LEAF = 64
#: Queries whose differences to a leaf are held at once.
STEP = 256


class VantageTree:
    """Vectors split again and again by their distance to a vantage point.

    A node is (vantage vector, median distance, inside, outside); a leaf holds
    ids and vectors. Vectors that a median cannot part stay in one leaf.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.root = self._build(ids, points)

    def _build(self, ids: np.ndarray, points: np.ndarray):
        if len(ids) > LEAF:
            vantage = points[len(ids) // 2]
            d = distances(vantage[None], points)[0]
            middle = np.partition(d, len(d) // 2 - 1)[len(d) // 2 - 1]
            inside = d <= middle
            if not inside.all():
                return vantage, middle, self._build(ids[inside], points[inside]), self._build(ids[~inside], points[~inside])
        return ids, points

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors of other ids, nearest first, ties to smaller ids.

        The side of a node that a query is not on can hold nothing nearer than
        the query's gap to the dividing sphere. It is skipped when ``factor``
        times that gap exceeds the k-th distance so far: 1 is exact, more skips
        more. Missing neighbours have infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if len(node) == 2:
                ids, points = node
                for at in range(0, len(q), STEP):
                    for start in range(0, len(ids), LEAF):
                        part, there = q[at:at + STEP], ids[start:start + LEAF]
                        d = distances(queries[part], points[start:start + LEAF])
                        d[query_ids[part][:, None] == there] = np.inf
                        d = np.concatenate([best[part], d], axis=1)
                        i = np.concatenate([found[part], np.broadcast_to(there, (len(part), len(there)))], axis=1)
                        order = np.lexsort((i, d), axis=1)[:, :k]
                        best[part], found[part] = np.take_along_axis(d, order, 1), np.take_along_axis(i, order, 1)
                return
            vantage, middle, inside, outside = node
            gap = distances(vantage[None], queries[q])[0] - middle
            near = gap <= 0
            for side, here in ((inside, near), (outside, ~near)):
                visit(side, q[here])
            for side, there in ((outside, near), (inside, ~near)):
                # The tolerance covers rounding, so that equal distances are never skipped.
                visit(side, q[there & (factor * np.abs(gap) <= best[q, -1] * (1 + 1e-9) + 1e-12)])

        visit(self.root, np.arange(len(queries)))
        return found, best


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of a to all rows of b."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, factor: float = 1.0, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance.

    Vectors fall by a hash into shards of about ``shard_rows``, each with a tree
    of its own, built once. All queries pass through every shard, a batch at a
    time, and the shards' results are merged. Only vectors of one length are
    compared. Null and zero vectors and those with null or non-finite
    components take no part. A query never finds its own id; a repeated query
    id is searched once. With fewer than ``k`` others all are found; empty
    tables give no rows.
    """
    ship_package(vectors.sparkSession)
    usable = "vec is not null and forall(vec, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vec, x -> x <> 0)"

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec")) \
            .where(usable).where("id is not null").withColumn("length", F.size("vec"))

    vectors, queries = clean(vectors), written(clean(queries).dropDuplicates(["id"]), "queries")
    shards = max(1, -(-vectors.count() // shard_rows))
    held = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vec"), F.lit(shards))).withColumn("asks", F.lit(False))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).withColumn("asks", F.lit(True))
    # A shard's vectors come before the queries, so that only one tree and one batch of queries are in memory.
    # With more partitions than shards, few of them hold more than one.
    ordered = held.unionByName(asked).repartition(4 * shards, "length", "shard").sortWithinPartitions("length", "shard", "asks", "id")
    found = ordered.mapInPandas(lambda frames: search_shards(frames, k, factor), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_shards(frames: Iterator[pd.DataFrame], k: int, factor: float) -> Iterator[pd.DataFrame]:
    """Each shard's nearest vectors of each query, from rows in the order of length, shard and ``asks``."""
    shard, parts, tree = None, [], None
    for frame in frames:
        for (*key, asks), rows in frame.groupby(["length", "shard", "asks"]):
            if key != shard:
                shard, parts, tree = key, [], None
            ids, points = rows["id"].to_numpy(), np.stack(rows["vec"].to_numpy())
            if not asks:
                parts.append((ids, points))
                continue
            if parts:
                tree, parts = VantageTree(*map(np.concatenate, zip(*parts, strict=True))), []
            if tree:
                near, d = tree.nearest(ids, points, k, factor)
                real = np.isfinite(d)
                yield pd.DataFrame({"query_id": np.repeat(ids, k).reshape(-1, k)[real], "vec_id": near[real], "score": d[real]})


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
