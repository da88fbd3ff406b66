"""Ranked lexical search: term at a time, rarest first, with a limited set of accumulators."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, slices, utf8

#: ASCII letters in lower case, digits and all bytes beyond ASCII as they are, the rest as space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Texts, and about as many bytes, whose postings a task holds at once.
SHARD_ROWS, SHARD_BYTES = 8192, 16 << 20
#: Bytes of queries that are searched in one pass over the texts.
QUERY_BYTES = 4 << 20


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return text.translate(PLAIN).split()


class Queries:
    """Distinct queries by their terms: for each the numbers of its terms and how often it has them."""

    def __init__(self, texts: list[bytes]):
        self.term: dict[bytes, int] = {}
        self.counts = [{self.term.setdefault(t, len(self.term)): n for t, n in Counter(terms(x)).items()} for x in texts]

    def found(self, text: bytes) -> tuple[int, dict[int, int]]:
        """How many terms a text has, and how often it has each of the queries' terms."""
        all_terms = terms(text)
        held = Counter(all_terms)
        return len(all_terms), {self.term[t]: held[t] for t in self.term.keys() & held.keys()}


def weights(df: np.ndarray, documents: int) -> np.ndarray:
    """Each term's weight by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)


class Shard:
    """Postings of some texts: for each term the texts that hold it and what one unit of weight earns there."""

    def __init__(self, lengths: list[int], found: list[dict[int, int]], documents: int, total: int):
        grown = [75 + 25 * n * documents // max(total, 1) for n in lengths]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        text = np.repeat(np.arange(len(found)), sizes)
        term = np.fromiter((t for x in found for t in x), np.int64, len(text))
        times = np.fromiter((n for x in found for n in x.values()), np.int64, len(text))
        order = np.argsort(term, kind="stable")
        self.text, times = text[order], times[order]
        self.earned = 1_000_000_000 * times // (1000 * times + 12 * np.array(grown, np.int64)[self.text])
        known, start = np.unique(term[order], return_index=True)
        self.place = {t: slice(a, b) for t, a, b in zip(known.tolist(), start, [*start[1:], len(text)], strict=True)}
        self.most = dict(zip(known.tolist(), np.maximum.reduceat(self.earned, start).tolist() if len(start) else (), strict=True))
        self.size = len(found)

    def search(self, query: dict[int, int], weight: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Texts and scores of all that may be among the ``k`` best, each with its full score.

        Terms go from the heaviest, thus rarest, to the lightest. A text gets an
        accumulator with the first term it shares, until all remaining terms
        together can earn less than the k-th partial score so far, or than
        ``floor``, a score that k texts elsewhere reach. From then on only texts
        with an accumulator go on collecting, so their scores stay exact.
        """
        held = sorted(((-int(weight[t]), t) for t in query if t in self.place and weight[t]))
        left = sum(-w * query[t] * self.most[t] for w, t in held)
        score, open_ = np.zeros(self.size, np.int64), True
        for w, t in held:
            if open_ and left < floor:
                open_ = False
            here = self.place[t]
            text, more = self.text[here], self.earned[here] * (-w * query[t])
            if not open_:
                known = score[text] > 0
                text, more = text[known], more[known]
            score[text] += more
            left -= -w * query[t] * self.most[t]
            if open_ and left < score.max() and left < top(score, k):
                open_ = False
        best = np.flatnonzero(score >= max(1, floor))
        return best, score[best]


def top(score: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(score, len(score) - k)[len(score) - k]) if len(score) >= k else 0


def first(keys: pa.Array, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of some rows, of equal ones those with the smaller keys."""
    near = score >= top(score, k)
    row, score = row[near], score[near]
    if len(row) > k:
        table = pa.table({"score": score, "key": keys.take(pa.array(row))})
        best = pc.sort_indices(table, sort_keys=[("score", "descending"), ("key", "ascending")], null_placement="at_start").to_numpy()[:k]
        row, score = row[best], score[best]
    return row, score


def query_blocks(queries: DataFrame, block_bytes: int = QUERY_BYTES) -> Iterator[list]:
    """All queries (id, text), in blocks small enough to ship to every task. Equal rows count once."""
    rows = queries.where("text is not null").distinct()
    blocks = (rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // block_bytes + 1
    for number in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).orderBy("id", "text").collect()
        if part:
            yield part


def ranked(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best texts for each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``, an integer above 0.

    A text's score sums, over the query's terms with repeats, the term's weight
    (the rarer the more) times a share that grows with the term's occurrences
    and shrinks with the text's length. Equal scores rank by smaller id.

    Each task builds postings for its own texts, a bounded shard at a time, and
    hands on every text that may still be among the best; one ranking over
    those few follows. Null and empty texts have no terms and are never found;
    queries without terms find nothing. Repeated rows of ``docs`` count and rank
    each; rows of ``queries`` with one id are ranked together, as if they were one text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).cast("string").alias("text")) \
        .where("text is not null").distinct().groupBy("id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    schema = T.StructType([field(queries, query_id, "query_id"), field(docs, id_col, "id"), T.StructField("score", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for block in query_blocks(asked):
        searched = Queries([r["text"].encode() for r in block])
        out = out.union(_search(texts, searched, pa.array([r["id"] for r in block]), k, schema))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return out.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(texts: DataFrame, queries: Queries, ids: pa.Array, k: int, schema: T.StructType) -> DataFrame:
    """Texts that may be among the best of one block of queries, with their scores."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, documents, total = np.zeros(len(shared.value.term), np.int64), 0, 0
        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                n, found = shared.value.found(text)
                df[list(found)] += 1
                documents, total = documents + (n > 0), total + n
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, held]), pa.array(np.r_[documents, total, df[held]])], names=["term", "n"])

    counted = {r["term"]: r["n"] for r in map_batches(texts.select("text"), count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = counted.pop(-2, 0), counted.pop(-1, 0)
    df = np.zeros(len(queries.term), np.int64)
    df[list(counted)] = list(counted.values())
    weight = weights(df, documents)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        floors = [np.zeros(0, np.int64)] * len(queries.counts)
        for keys, lengths, found in shards(batches):
            shard = Shard(lengths, found, documents, total)
            rows, scores, asked = [], [], []
            for number, query in enumerate(queries.counts):
                floor = top(floors[number], k)
                row, score = shard.search(query, weight, k, floor)
                row, score = first(keys, row, score, k)
                floors[number] = np.sort(np.r_[floors[number], score])[-k:]
                rows.append(row)
                scores.append(score)
                asked.append(np.full(len(row), number))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(asked))), keys.take(pa.array(np.concatenate(rows))),
                                              pa.array(np.concatenate(scores))], names=schema.names)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[int], list[dict[int, int]]]]:
        keys, lengths, found, size = [], [], [], 0
        for batch in slices(batches):
            for text in utf8(batch.column(1)):
                n, held = shared.value.found(text)
                lengths.append(n)
                found.append(held)
                size += len(text)
            keys.append(batch.column(0))
            if len(lengths) >= SHARD_ROWS or size >= SHARD_BYTES:
                yield pa.concat_arrays(keys), lengths, found
                keys, lengths, found, size = [], [], [], 0
        if keys:
            yield pa.concat_arrays(keys), lengths, found

    return map_batches(texts, search, schema)


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that resemble each benchmark item most."""
    found = ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
