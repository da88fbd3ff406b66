"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, slices, utf8, words, written
from convene.llm.graph import component_labels

SEED = 42
#: Entries below one index node.
FANOUT = 8
#: Candidate (query, node) pairs that one search step holds.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    A bit is set when more than half of the shingle hashes have it. A text
    with fewer words than a shingle has one shingle, all its words; one
    without words has the fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = len(tokens) - shingle + 1
    if n <= 1:
        return xxhash.xxh64_intdigest(joined, SEED)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()][:n], [*spaces.tolist(), len(joined)][shingle - 1:]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """The id and ``fp``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fps = np.array([fingerprint(x, shingle) for x in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], names=["id", "fp"])

    schema = T.StructType([field(docs, id_col, "id"), T.StructField("fp", T.LongType())])
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema)


def gray_rank(fps: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the reflected Gray code, where neighbours differ in one bit."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over fingerprints in Gray order, one tree for each bucket.

    ``bucket`` must be sorted, and fingerprints within a bucket in Gray order.
    A node covers up to FANOUT neighbours of the level below and keeps the
    bits on which all its members agree. Going down, a search adds the
    differences on bits that the parent did not fix yet; the sum is a lower
    bound for every member, so a node above the limit goes as a whole.
    """

    def __init__(self, bucket: np.ndarray, fps: np.ndarray):
        self.fps, n = fps, len(fps)
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[first, n])
        #: For each level: the members' common ones, their common bits, and where its children start.
        self.levels = [(fps, np.full(n, ~np.uint64(0)), np.zeros(0, np.int64))]
        ones, zeros = fps, ~fps
        while True:
            nodes = -(-sizes // FANOUT)
            at = np.r_[0, np.cumsum(nodes)]
            inner = np.arange(at[-1]) - np.repeat(at[:-1], nodes)
            starts = np.repeat(np.r_[0, np.cumsum(sizes)][:-1], nodes) + inner * FANOUT
            if len(starts):
                ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels.append((ones, ones | zeros, np.r_[starts, len(self.levels[-1][0])]))
            sizes = nodes
            if not len(sizes) or sizes.max() == 1:
                break
        self.root = np.repeat(np.arange(len(first)), np.diff(np.r_[first, n]))

    def pairs(self, queries: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs (query, later entry of its bucket) that differ in at most ``limit`` bits."""
        top = len(self.levels) - 1
        todo = [(top, queries, self.root[queries], np.zeros(len(queries), np.uint8), np.zeros(len(queries), np.uint64))]
        while todo:
            level, q, node, sum_, fixed = todo.pop()
            ones, common, starts = self.levels[level]
            sum_ = sum_ + np.bitwise_count((self.fps[q] ^ ones[node]) & common[node] & ~fixed)
            near = sum_ <= limit
            q, node, sum_ = q[near], node[near], sum_[near]
            if level == 0:
                later = node > q
                yield q[later], node[later]
                continue
            counts = starts[node + 1] - starts[node]
            total = np.cumsum(counts)
            cuts = np.searchsorted(total, np.arange(FRONTIER, total[-1] if len(total) else 0, FRONTIER))
            for part in np.split(np.arange(len(q)), cuts):
                if len(part):
                    c = counts[part]
                    inner = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                    below = np.repeat(starts[node[part]], c) + inner
                    up = np.repeat(part, c)
                    todo.append((level - 1, q[up], below, sum_[up], common[node[up]]))


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is its group's smallest index."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := label[label]).tobytes() != label.tobytes():
            label = up


def bucket_links(bucket: np.ndarray, fps: np.ndarray, limit: int, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the fingerprints connected within each bucket, one at most for each entry."""
    order = np.lexsort((gray_rank(fps), bucket))
    bucket, fps = bucket[order], fps[order]
    index, label = GrayIndex(bucket, fps), np.arange(len(fps))
    for at in range(0, len(fps), step):
        for a, b in index.pairs(np.arange(at, min(at + step, len(fps))), limit):
            label = _union(label, a, b)
    moved = np.flatnonzero(label != np.arange(len(fps)))
    return fps[moved], fps[label[moved]]


def fingerprint_links(fps: DataFrame, limit: int = 4, blocks: int = 6) -> DataFrame:
    """Edges (a, b) that connect all fingerprints ``fp`` within ``limit`` bits of each other.

    The 64 bits fall into ``blocks`` blocks. Two fingerprints that differ in
    at most ``limit`` bits agree on ``blocks - limit`` whole blocks at least, so
    every such choice of blocks is a table whose buckets are searched on
    their own; no link is missed. More blocks give more, smaller buckets.
    """
    edge = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(edge[i + 1] - edge[i])) - 1) << int(edge[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - limit)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            t = pa.Table.from_batches(parts)
            bucket, fp = t.column(0).to_numpy(), t.column(1).to_numpy().view(np.uint64)
            a, b = bucket_links(bucket, fp, limit)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by bucket: whole buckets are searched as soon as enough have come
            if sum(b.num_rows for b in held) > 1 << 18:
                key = batch.column(0).to_numpy()
                cut = int(np.searchsorted(key, held[-1].column(0)[-1].as_py(), side="right"))
                if cut < len(key):
                    yield links([*held, batch.slice(0, cut)])
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield links(held)

    tables = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)
    ])).alias("bucket")
    routed = fps.select(tables, "fp")
    return map_batches(routed.repartition("bucket").sortWithinPartitions("bucket"), run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, limit: int = 4, blocks: int = 6) -> DataFrame:
    """``id``, ``fp`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``limit`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's
    own included. Equal fingerprints count once in the search. Null texts
    count as empty; texts without words share fingerprint 0. Rows with a
    null id take part, and a component of such rows alone has a null id.
    Repeated rows give repeated results; an empty table gives none.
    """
    fps = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = written(fps.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(distinct.select("fp"), limit, blocks))
    labelled = distinct.join(labels, F.col("fp") == F.col("node"), "left") \
        .select("fp", "first_id", F.coalesce("label", "fp").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return fps.join(labelled.join(smallest, "label").select("fp", "component_id"), "fp") \
        .select("id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 4, limit: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group only the row with the smallest id stays.

    Columns and their order are those of ``docs``. Of repeated rows with that
    id one stays. Rows with a null id are never dropped as copies.
    """
    groups = written(near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle, limit), "groups")
    first = groups.where("id = component_id").groupBy("id").count()
    once = first.where("count = 1").select(F.col("id").alias("_kept_id"))
    more = first.where("count > 1").select(F.col("id").alias("_kept_id"))
    keep = docs.join(once, F.col(id_col) == F.col("_kept_id"), "left_semi")
    repeated = docs.join(more, F.col(id_col) == F.col("_kept_id"), "left_semi").dropDuplicates([id_col])
    return keep.unionByName(repeated).unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
