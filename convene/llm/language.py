"""Language of a text by known words, backing off to ever shorter character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, remainder, slices, word_numbers, written

#: All ASCII but letters ends a word.
BREAKS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"
#: Longest character n-gram that an unseen word is tried with.
LONGEST = 4
#: Longest word that is learned as such. A paragraph in a script without spaces is one long word.
WORD = 64
#: An unseen word outside ASCII weighs as one word for every so many characters, so that such a paragraph is not one vote.
VOTE = 16
#: N-grams that a task counts before it passes them on.
COUNTED = 1 << 19


def letter_runs(text: str) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return text.lower().encode().translate(BREAKS).split()


def grams(word: str, length: int) -> list[str]:
    """Character n-grams; from two characters on, the word's ends count as spaces."""
    marked = word if length == 1 else f" {word} "
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


#: Language, word or n-gram, and how often it occurs.
Counts = list[tuple[str, str, int]]


class LanguageModel:
    """Log frequencies of words and of their character n-grams in each language.

    ``words`` has (language, word, count), and ``pieces`` (language, n-gram, count);
    without ``pieces`` they are those of the words. A word is scored by its own
    frequencies if any language knows it, else by the mean of its known
    n-grams of the greatest length, from four characters down to one, that
    has any.
    """

    def __init__(self, words: Counts, pieces: Counts | None = None):
        if pieces is None:
            pieces = [(lang, gram, n) for lang, word, n in words for size in range(1, LONGEST + 1) for gram in grams(word, size)]
        self.languages = sorted({x for x, _, _ in chain(words, pieces)})
        number = {x: i for i, x in enumerate(self.languages)}
        sized: list[tuple[dict[str | bytes, int], list[int], list[int], list[int]]] = [({}, [], [], []) for _ in range(LONGEST + 1)]
        for language, text, count, size in chain(((*x, 0) for x in words), ((*x, len(x[1])) for x in pieces)):
            keys, at, lang, n = sized[size]
            at.append(keys.setdefault(text if size else text.encode(), len(keys)))
            lang.append(number[language])
            n.append(count)
        self.tables = []
        for keys, at, lang, counts in sized:
            n = np.zeros((len(keys), len(number)))
            np.add.at(n, (np.array(at, np.int64), np.array(lang, np.int64)), counts)
            self.tables.append((keys, np.log((n + 0.1) / (n.sum(axis=0) + 0.1 * (len(keys) + 1))).astype(np.float32)))

    def _unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words that no language knows; NaN where not even a letter is known."""
        scores = np.full((len(words), len(self.languages)), np.nan)
        open_ = np.arange(len(words))
        for length in range(LONGEST, 0, -1):
            keys, logs = self.tables[length]
            parts = [grams(words[i], length) for i in open_.tolist()]
            n = np.fromiter(map(len, parts), np.int64, len(parts))
            ids = np.fromiter(map(keys.get, chain.from_iterable(parts), repeat(-1)), np.int64, n.sum())
            word = np.repeat(np.arange(len(parts)), n)[ids >= 0]
            known = np.bincount(word, minlength=len(parts))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            if len(starts):
                sums = np.add.reduceat(logs[ids[ids >= 0]], starts, axis=0)
                scores[open_[known > 0]] = sums / known[known > 0, None]
            open_ = open_[known == 0]
        return scores * np.array([1.0 if x.isascii() else max(1.0, len(x) / VOTE) for x in words]).reshape(-1, 1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language, and its probability times the share of words with any evidence."""
        keys, logs = self.tables[0]
        told_apart = [x.lower().encode().translate(BREAKS) if x and self.languages and any(map(str.isalpha, x)) else b"" for x in texts]
        distinct, numbers, sizes = word_numbers(told_apart)
        place = np.fromiter(map(keys.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = [distinct[i] for i in np.flatnonzero(place < 0).tolist()]
        scores = np.zeros((len(distinct), len(self.languages)))
        scores[place >= 0] = logs[place[place >= 0]]
        scores[place < 0] = self._unseen([x.decode(errors="replace") for x in new])
        told = np.isfinite(scores).all(axis=1)
        scores[~told] = 0
        text = np.repeat(np.arange(len(texts)), sizes)
        total = np.stack([np.bincount(text, scores[numbers, i], len(texts)) for i in range(len(self.languages))] or [np.zeros(len(texts))], axis=1)
        evident = np.bincount(text, told[numbers], len(texts)) / np.maximum(sizes, 1)
        best = total.argmax(axis=1)
        share = evident / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
        return [(self.languages[i], min(1.0, s)) if n else (UNKNOWN, 0.0)
                for i, s, n in zip(best.tolist(), share.tolist(), sizes.tolist(), strict=True)]


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 3000, most_docs: int = 30_000) -> LanguageModel:
    """Fit the model on a bounded sample of the rows that have a text and a language.

    The sample holds about ``docs_per_language`` documents of each language,
    drawn by a hash of the id, or fewer where that would make more than
    ``most_docs``, but ten at least. The model knows all words that the sample
    has more than once, and the n-grams of all its words.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    each = min(docs_per_language, max(10, most_docs // len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, each / n)])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < F.try_element_at(share, F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            found, pieces = Counter(), Counter()
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for word in letter_runs(text.as_py()):
                    if len(word) > WORD and len(long := word.decode()) > WORD:
                        for size in range(1, LONGEST + 1):
                            pieces.update(zip(repeat(lang), grams(long, size)))
                    else:
                        found[lang, word] += 1
                if len(pieces) > COUNTED:
                    yield counts(pieces, [len(x) for _, x in pieces])
                    pieces.clear()
            yield counts({(lang, word.decode()): n for (lang, word), n in found.items()}, [0] * len(found))
            yield counts(pieces, [len(x) for _, x in pieces])

    def counts(found: dict[tuple[str, str], int], sizes: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([x for x, _ in found], pa.string()), "size": pa.array(sizes, pa.int32()),
            "word": pa.array([x for _, x in found], pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    # Whole words have size 0, n-grams their length.
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_384):
            found: Counter[tuple[str, str]] = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        found[lang, gram] += n
            yield counts(found, [len(x) for _, x in found])

    columns = "lang string, size int, word string, n long"
    counted = written(map_batches(rows.where(drawn).select("text", "lang"), count, columns)
                      .groupBy("lang", "size", "word").agg(F.sum("n").alias("n")), "word-counts")
    parts = map_batches(counted.where("size = 0").select("lang", "word", "n"), pieces, columns) \
        .unionByName(counted.where("size > 0")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words, parts = (x.select("lang", "word", "n").toArrow() for x in (counted.where("size = 0 and n > 1"), parts))
    return LanguageModel(*(list(zip(*(c.to_pylist() for c in x.columns), strict=True)) for x in (words, parts)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Null, empty and letterless texts are ``und`` with score 0. Whole texts
    count, repeated rows alike, and only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            found = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["id", "lang_pred", "score"])

    schema = T.StructType([field(docs, id_col, "id"), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema)


def identifiable(docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose language the model can tell.

    Rejects texts without letters and those scoring below ``least``: mostly
    words that resemble none of the learned languages.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            told = shared.value.predict(batch.column(at).to_pylist())
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in told], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def training_rows(id_col: str = "doc_id") -> Column:
    """Documents to learn from; the others measure accuracy."""
    return remainder(id_col, 4) != 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    found = identify(docs, learn(docs.where(training_rows())))
    return found.select(F.col("id").alias("doc_id"), (~training_rows("id")).alias("held_out"), "lang_pred", "score")
