"""What the corpus operators share: text batches, tokens, and written intermediates."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.session import checkpoint_root, ship_package

#: Rows, and about as many bytes, that a Python task holds as Python objects at a time.
SLICE_ROWS, SLICE_BYTES = 256, 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs its own tasks, never the work
    before this point.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of the key as text, modulo ``modulus``; null keys count as the empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def map_batches(df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so few texts are Python objects at once."""
    for batch in batches:
        step = max(1, min(rows, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and return, A-Z in lower case."""
    return text.lower().split()


#: Signs outside ASCII that end a word, or, as the group, a character of a script written
#: without spaces (Thai, Lao, Burmese, Khmer, kana, Han) with the marks on it.
UNSPACED = re.compile(
    "[\u060c\u061b\u061f\u06d4\u0964\u0965\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u200b\u200e-\u206f\u2190-\u2bff\u2e00-\u2e7f"
    "\u3000-\u3004\u3008-\u3020\u3030\u303d\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
    "|([\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3021-\u302f\u3031-\u303c\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
    "[\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0ebc\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3\u3099\u309a\uff9e\uff9f]*)")


def spaced(text: bytes) -> bytes:
    """The text with spaces for signs outside ASCII, and around each character of a script written without spaces."""
    return text if text.isascii() else UNSPACED.sub(r" \1 ", text.decode()).encode()


#: A-Z in lower case, and all ASCII white space as the space.
PLAIN = bytes(32 if c in b"\t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def field(df: DataFrame, column: str, name: str | None = None) -> T.StructField:
    """The column's own type, under ``name``."""
    return T.StructField(name or column, df.schema[column].dataType, True)


#: An odd multiplier, and the bytes whose words are hashed at once.
MULTIPLIER, HASH_BYTES = 0x9E3779B97F4A7C15, 1 << 19
_powers = np.zeros(0, np.uint64)


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end of every word of a text whose only white space is the space."""
    global _powers
    if len(_powers) < len(text) + 1:
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(len(text), HASH_BYTES + 1), MULTIPLIER, np.uint64)])
    raw = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * _powers[:len(raw)], dtype=np.uint64)]
    hashes = (sums[ends] - sums[starts]) * _powers[len(text) - starts]
    # Brought to a common power, so that a word has one hash wherever it stands.
    return hashes * _inverse(len(text)), starts, ends


def _inverse(n: int) -> np.uint64:
    return np.uint64(pow(MULTIPLIER, -n, 1 << 64))


@dataclass
class Words:
    """The words of some texts in a row, told apart by 64-bit hashes."""

    joined: bytes
    #: Hash of each different word, ascending, and where one occurrence of it lies in ``joined``.
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Number of each word among the different ones, and how many words each text has.
    numbers: np.ndarray
    sizes: np.ndarray

    def spelled(self, at: np.ndarray | slice = slice(None)) -> list[bytes]:
        """The different words, or those at some numbers."""
        return list(map(self.joined.__getitem__, map(slice, self.starts[at].tolist(), self.ends[at].tolist())))


def hashed_words(texts: list[bytes]) -> Words:
    """The words of texts that have no white space but the space; hashes are computed for all of a text at once."""
    joined, sizes = b" ".join(texts), np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    parts, at = [], 0
    while at < len(joined):
        end = at + HASH_BYTES
        if end < len(joined):
            end = joined.rfind(b" ", at, end) + 1 or joined.find(b" ", end) + 1 or len(joined)
        hashes, starts, ends = _word_hashes(joined[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(joined, none.astype(np.uint64), none, none, none, np.zeros(len(texts), np.int64))
    hashes, starts, ends = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    first = order[new]
    return Words(joined, hashes[new], starts[first], ends[first], numbers, np.diff(np.searchsorted(starts, np.r_[0, np.cumsum(sizes)])))


def word_numbers(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, the number of each word in a row, and how many words each text has.

    Takes texts as :func:`hashed_words` does.
    """
    words = hashed_words(texts)
    return words.spelled(), words.numbers, words.sizes
