"""Find benchmark items in training text: BM25 index with block-max WAND, then question and answer overlap."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, slices, spaced, utf8

#: ASCII letters in lower case, digits and all other UTF-8 bytes as they are, the rest as space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SENTENCE = re.compile(r"(?<=[.?!:])\s+|(?<=[。！])|\n+")
#: Question marks of other scripts.
ASKING = str.maketrans("？؟", "??")
K1, B = 1.2, 0.75
#: Items in a block of a posting list.
BLOCK = 8
#: A term in no more blocks than this tells them all.
RARE = 4


def terms(text: bytes) -> list[bytes]:
    """Words, and single characters where a script has no spaces."""
    return spaced(text).translate(PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Terms of the question and of the answer of a test item.

    The answer follows the last question mark, or else is the last sentence;
    of a single sentence it is the last quarter.
    """
    text = text.translate(ASKING)
    head, mark, tail = text.rpartition("?")
    if not (mark and terms(tail.encode())):
        parts = [x for x in SENTENCE.split(text) if terms(x.encode())]
        head, tail = " ".join(parts[:-1]), parts[-1] if parts else ""
    question, answer = terms(head.encode()), terms(tail.encode())
    if not question:
        cut = len(answer) - max(1, len(answer) // 4)
        question, answer = answer[:cut], answer[cut:]
    return question, answer


def shingles(tokens: list[bytes], n: int = 3) -> set[bytes]:
    n = max(1, min(n, len(tokens)))
    return {b" ".join(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} if tokens else set()


class ItemIndex:
    """Inverted index of test items, with BM25 weights relative to an item's score for its own text.

    So a passage that holds all of an item scores 1, however long either is.
    Items longer than ``longest`` terms are indexed in parts of that length.
    Posting lists are in item order, in blocks of BLOCK parts with their
    highest weight. Parts that score ``least`` or more are found. Items of
    fewer than ``shortest`` terms are kept as phrases instead.
    """

    def __init__(self, items: list[tuple[object, str]], least: float = 0.7, longest: int = 128, shortest: int = 5):
        self.least = least
        self.ids, self.sides, self.part_of, parts = [], [], [], []
        self.phrases: dict[int, dict[bytes, list[object]]] = {}
        for item, text in items:
            tokens = terms(text.encode())
            if len(tokens) < shortest:
                if tokens:
                    self.phrases.setdefault(len(tokens), {}).setdefault(b" ".join(tokens), []).append(item)
                continue
            for at in range(0, len(tokens), longest):
                part = tokens[at:at + longest] if len(tokens) - at >= longest or not at else tokens[-longest:]
                self.part_of.append(len(self.ids))
                parts.append(Counter(part))
            self.ids.append(item)
            self.sides.append(tuple(map(shingles, question_and_answer(text))))
        self.span = max((sum(p.values()) for p in parts), default=0)
        df = Counter(t for p in parts for t in p)
        mean = sum(sum(p.values()) for p in parts) / max(1, len(parts))
        idf = {t: np.log(1 + (len(parts) - n + 0.5) / (n + 0.5)) for t, n in df.items()}
        self.term = {t: i for i, t in enumerate(df)}
        lists: list[tuple[list[int], list[float]]] = [([], []) for _ in df]
        for number, part in enumerate(parts):
            length = K1 * (1 - B + B * sum(part.values()) / mean)
            weight = {t: idf[t] * n * (K1 + 1) / (n + length) for t, n in part.items()}
            own = sum(weight.values())
            parts[number] = {self.term[t]: w / own for t, w in weight.items()}
            for t, w in parts[number].items():
                lists[t][0].append(number)
                lists[t][1].append(w)
        self.lists = lists
        self.highest = [max(w) for _, w in lists]
        self.blocks: list[dict[int, float]] = []
        for where, weights in lists:
            best: dict[int, float] = defaultdict(float)
            for number, w in zip(where, weights, strict=True):
                best[number // BLOCK] = max(best[number // BLOCK], w)
            self.blocks.append(dict(best))
        # Terms of many blocks say little: ``common`` is the most that they give any part of a block.
        # A passage must earn the rest with telling terms, whose block maxima lie here as one array.
        # Each part's rarest terms are telling until the others give it less than half of ``least``,
        # so a part made of frequent words has some too.
        telling: list[set[int]] = [set(b) if len(b) <= RARE else set() for b in self.blocks]
        for number, part in enumerate(parts):
            rest = 1.0
            for t in sorted(part, key=lambda t: (len(self.blocks[t]), t)):
                if rest < least / 2:
                    break
                telling[t].add(number // BLOCK)
                rest -= part[t]
        self.common = np.zeros(-(-len(parts) // BLOCK))
        for number, part in enumerate(parts):
            block = number // BLOCK
            self.common[block] = max(self.common[block], sum(w for t, w in part.items() if block not in telling[t]))
        self.sizes = np.array([*map(len, telling), 0])
        self.first = np.cumsum(self.sizes) - self.sizes
        kept = [(x, b[x]) for b, where in zip(self.blocks, telling, strict=True) for x in sorted(where)]
        self.telling_block = np.array([x for x, _ in kept], np.int64)
        self.telling_weight = np.array([x for _, x in kept], np.float64)

    def candidates(self, ids: np.ndarray, passages: int) -> list[tuple[int, int]]:
        """Pairs (passage, block) whose block maxima allow a score of ``least``.

        Passage k holds the terms from k to k + 2 spans. This is the shallow
        step of the search for all passages and blocks of a text at once.
        """
        told = np.flatnonzero(self.sizes[ids])
        at, ids = told // self.span, ids[told]
        at, ids = np.r_[at, at - 1], np.r_[ids, ids]
        inside = (at >= 0) & (at < passages)
        # A term counts once in a passage, however often it stands there.
        at, ids = np.divmod(np.unique(at[inside] * len(self.sizes) + ids[inside]), len(self.sizes))
        n = self.sizes[ids]
        up = np.repeat(self.first[ids] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair, where = np.unique(np.repeat(at, n) * len(self.common) + self.telling_block[up], return_inverse=True)
        bound = np.bincount(where, self.telling_weight[up], len(pair)) + self.common[pair % len(self.common)]
        return [divmod(x, len(self.common)) for x in pair[bound >= self.least - 1e-9].tolist()]

    def search(self, query: list[int], block: int, least: float) -> list[tuple[int, float]]:
        """Parts of a block that score at least ``least`` for the query's terms, by WAND with the block's maxima."""
        start, end = block * BLOCK, (block + 1) * BLOCK
        cursors = []
        for t in query:
            if block in self.blocks[t]:
                at = bisect_left(self.lists[t][0], start)
                cursors.append((self.lists[t][0][at], at, t))
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (_, _, t) in enumerate(cursors):
                bound += self.blocks[t][block]
                if bound >= least - 1e-9:
                    pivot = i
                    break
            if pivot is None:
                break
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = sum(self.lists[t][1][at] for number, at, t in cursors if number == target)
                if score >= least - 1e-9:
                    found.append((target, score))
                target += 1
            moved = []
            for number, at, t in cursors:
                where = self.lists[t][0]
                if number < target:
                    at = bisect_left(where, target, at)
                if at < len(where) and where[at] < end:
                    moved.append((where[at], at, t))
            cursors = moved
        return found

    def matches(self, text: bytes, overlap: float) -> list[tuple[object, float, float, float]]:
        """Items in a text: id, BM25 share, and the shares of question and answer shingles found there.

        Every passage of twice the longest part, half overlapping, is a query,
        so any part lies whole in one of them. Phrases must stand there word
        for word.
        """
        tokens = terms(text)
        short = [(item, 1.0, 1.0, 1.0) for n, phrases in self.phrases.items()
                 for phrase in phrases.keys() & shingles(tokens, n) for item in phrases[phrase]]
        if not tokens or not self.span:
            return short
        ids = np.fromiter(map(self.term.get, tokens, repeat(-1)), np.int64, len(tokens))
        starts = np.arange(0, max(1, len(tokens) - self.span), self.span)
        ends = np.minimum(starts + 2 * self.span, len(tokens))
        best: dict[int, tuple[object, float, float, float]] = {}
        for at, block in self.candidates(ids, len(starts)):
            known = np.unique(ids[starts[at]:ends[at]])
            for part, score in self.search(known[known >= 0].tolist(), block, self.least):
                item = self.part_of[part]
                question, answer = self.sides[item]
                around = len(question) + len(answer) + 8
                here = tokens[max(0, starts[at] - around):ends[at] + around]
                q, a = (len(side & shingles(here, next(iter(side)).count(b" ") + 1)) / len(side) if side else 1.0
                        for side in (question, answer))
                if q >= overlap and a >= overlap and (item not in best or score > best[item][1]):
                    best[item] = (self.ids[item], float(score), float(q), float(a))
        return short + list(best.values())


def item_indexes(items: DataFrame, id_col: str, text_col: str, least: float, block_bytes: int = 4 << 20) -> Iterator[ItemIndex]:
    """Indexes over all items, each of about ``block_bytes`` of text at most, so each can be shipped to every task."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for number in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        yield ItemIndex([tuple(r) for r in part.orderBy("id", "text").collect()], least)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", least: float = 0.7, overlap: float = 0.6) -> DataFrame:
    """Each document and test item found in it: ``id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    A passage is retrieved at ``least`` of an item's own BM25 score and
    confirmed if it holds ``overlap`` of the three-word shingles of both its
    question and its answer. Items of fewer than five terms must stand there
    word for word, so an item of one word is found wherever that word is.
    Null and empty texts match nothing, repeated rows repeat their results,
    and empty tables give no rows.
    """
    schema = T.StructType([field(docs, id_col, "id"), field(items, item_id, "item_id"),
                           *[T.StructField(x, T.DoubleType()) for x in ("score", "question_overlap", "answer_overlap")]])
    out = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item_id, item_text, least):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = [(i, *m) for i, text in enumerate(utf8(batch.column(1))) for m in shared.value.matches(text, overlap)]
                if found:
                    at, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], names=schema.names)

        out = out.union(map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema))
    return out


def decontaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                   item_text: str = "text", least: float = 0.7, overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    at = docs.columns.index(text_col)
    for index in item_indexes(items, item_id, item_text, least):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield batch.filter(pa.array([not shared.value.matches(x, overlap) for x in utf8(batch.column(at))], pa.bool_()))

        docs = map_batches(docs, run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark")) \
        .withColumnRenamed("id", "doc_id")
