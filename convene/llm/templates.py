"""Drop recurring lines by their template in a log-template tree."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, slices, utf8, written

#: A token with a digit is a field that varies: a date, number, amount, address or id.
VARIABLE = re.compile(rb"[0-9]")
FIELD = b"<*>"
LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
#: Bytes from which a line is too long to recur by chance.
LONG = 100


def template(line: bytes, constant: int = 3) -> int | None:
    """The line's template in the tree, as a hash; None if the line is blank or holds only values.

    The tree parts lines by their number of tokens, then by their leading
    tokens, with variable fields generalised; the templates in a leaf differ in
    the fixed tokens that follow. So lines of one template differ in nothing but
    their fields, and no text of its own is lost with one. Where fewer than
    ``constant`` fixed tokens would be left, nothing is generalised.
    """
    path = tokens = line.split()
    if VARIABLE.search(line):
        path = [FIELD if VARIABLE.search(t) else t for t in tokens]
        if len(path) - path.count(FIELD) < constant:
            if not LETTER.search(line):
                return None
            path = tokens
    if not path:
        return None
    return xxhash.xxh64_intdigest(b"%d " % len(tokens) + b" ".join(path)) - (1 << 63)


def passage(line: bytes) -> int | None:
    """Hash of the whole text of a long line; None for a shorter one."""
    text = b" ".join(line.split()) if len(line) >= LONG else b""
    return xxhash.xxh64_intdigest(text, 1) - (1 << 63) if len(text) >= LONG else None


def document_templates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``templates`` and ``passages``: the different templates of the document's lines, and its long lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.split(b"\n") for text in utf8(batch.column(1))]
            found = [[list({key(line) for line in lines} - {None}) for lines in texts] for key in (template, passage)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(pa.int64())) for x in found)], names=schema.names)

    schema = T.StructType([field(docs, id_col, "id"), *(T.StructField(x, T.ArrayType(T.LongType())) for x in ("templates", "passages"))])
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema)


def without_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            min_docs: int = 10, count_col: str = "lines_dropped") -> DataFrame:
    """``docs`` without lines whose template recurs, plus ``count_col``, the lines dropped.

    A template recurs when at least ``min_docs`` documents have it; a line of
    LONG bytes or more also when a second document has the same text. The
    document with the smallest id keeps its lines, so no text leaves the
    corpus altogether. Rows are never dropped; a text may become empty. Null
    texts stay null. Documents with null ids, and repeated rows, count one by
    one; an id's rows are all spared where it is the smallest. A column named
    ``count_col`` is replaced.
    """
    docs = docs.drop(count_col)
    held = written(document_templates(docs, id_col, text_col), "line-templates")
    lines = held.select("id", F.explode("templates").alias("template"), F.lit(min_docs).alias("least")) \
        .union(held.select("id", F.explode("passages"), F.lit(min(2, min_docs))))
    # Written, so that its size is known before the join: few templates recur, and a common one has many lines.
    recurring = written(lines.groupBy("template").agg(F.count("*").alias("docs"), F.min("id").alias("first"), F.min("least").alias("least")) \
        .where("docs >= least").select("template", "first"), "recurring-templates")
    drops = lines.join(recurring, "template").where(~F.col("id").eqNullSafe(F.col("first"))) \
        .groupBy("id").agg(F.collect_set("template").alias("_drop")).withColumnRenamed("id", "_drop_id")
    at, schema = docs.columns.index(text_col), T.StructType([*docs.schema.fields, T.StructField(count_col, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts = [], []
            for text, drop in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                text, drop = text.as_py(), set(drop.as_py() or ())
                n = 0
                if drop and text:
                    old = text.encode().split(b"\n")
                    new = [line for line in old if template(line) not in drop and passage(line) not in drop]
                    n = len(old) - len(new)
                    text = b"\n".join(new).decode() if n else text
                texts.append(text)
                counts.append(n)
            columns = [pa.array(texts, c.type) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=schema.names)

    joined = docs.join(drops, F.col(id_col).eqNullSafe(F.col("_drop_id")), "left").drop("_drop_id")
    return map_batches(joined, run, schema)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many it lost."""
    return without_recurring_lines(read(spark, folder, "documents")).select("doc_id", "lines_dropped", "text")
