"""Mix sources to target weights: Sainte-Laguë quotas of equal-token blocks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convene.functions.ranking import global_position
from convene.llm.common import read, written

#: Words that count: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def capped_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all sizes, by ``weight``.

    A source stops at ``most`` times its own ``source_size``; the excess goes to
    the others by weight until none is above. Each round costs one small
    aggregate, whatever the number of sources.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        over = (F.col("weight") * F.lit(level) >= limit) if full >= 0 else F.lit(False)
        n, taken, weight = sources.agg(
            F.count(F.when(over, 1)), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight").cast("double")))
        ).first()
        if not weight:
            return sources.withColumn("target", limit)
        if n == full:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level, full = (total - (taken or 0.0)) / weight, n


def shard_quotas(shards: DataFrame) -> DataFrame:
    """Add ``quota``: the blocks each shard gives of its source's ``seats``.

    Sainte-Laguë within the source: a shard's k-th block has the quotient
    size / (k - 1/2), and the highest quotients win. Every shard surely gets
    all blocks but one of its exact share; only the next four compete.
    """
    exact = F.col("seats") * F.col("shard_size") / F.greatest(F.col("source_size"), F.lit(1))
    base = F.greatest(F.floor(exact) - 1, F.lit(0))
    source = Window.partitionBy("source_no")
    rows = shards.withColumn("_base", base).withColumn("_open", F.col("seats") - F.sum("_base").over(source)) \
        .withColumn("_next", F.explode(F.array(*[F.lit(i) for i in range(4)])))
    quotient = F.col("shard_size") / (F.col("_base") + F.col("_next") + 0.5)
    place = F.row_number().over(source.orderBy(quotient.desc(), "shard", "_next"))
    won = (place <= F.col("_open")) & (F.col("shard_size") > 0)
    return rows.withColumn("_won", won.cast("long")) \
        .groupBy("source_no", "shard").agg((F.first("_base") + F.sum("_won")).alias("quota"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
        block_words: int = 8, shard_docs: int = 5_000, seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``id``, ``key`` (a hash of the text), ``size`` in words,
    ``source_size``, ``target`` (its source's) and ``taken``. Sources in order of
    their names, null last, have the ``weights`` in turn. A source's target
    buys one block of ``block_words`` words for every quotient
    target / (k - 1/2) of at least the block's size. Its shards of about
    ``shard_docs`` documents share these blocks, and in each shard a seeded
    order of the documents, laid end to end and begun again at the end, gives
    the blocks: no document is taken more than ``most`` times, and reruns
    agree. Null and empty texts have size 0 and give nothing; repeated rows
    take part one by one; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    ), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    ordered = global_position(sources, [F.col("source").asc_nulls_last()], out="source_no")
    turn = (F.col("source_no") - 1) % len(weights)
    weight = reduce(lambda c, i: c.when(turn == i, weights[i]), range(1, len(weights)), F.when(turn == 0, weights[0]))
    sources = written(capped_targets(written(ordered.withColumn("weight", weight), "sources"), share, most), "targets") \
        .withColumn("seats", F.round(F.col("target") / block_words).cast("long")) \
        .withColumn("shards", F.ceil(F.col("docs") / shard_docs))

    draw = F.xxhash64(F.lit(seed), "id", "key")
    placed = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("draw", draw).withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("shards")))
    shards = placed.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("seats").alias("seats"))
    quotas = shards.join(shard_quotas(shards), ["source_no", "shard"]).select(
        "source_no", "shard", "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most).alias("words"))

    line = Window.partitionBy("source_no", "shard").orderBy("draw", "id", "key") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.greatest("shard_size", F.lit(1))
    passes = F.floor(F.col("words") / length)
    part = F.col("words") - passes * F.col("shard_size") - (F.col("_end") - F.col("size"))
    return placed.join(quotas, ["source_no", "shard"]).withColumn("_end", F.sum("size").over(line)).select(
        "id", "key", "size", "source_size", "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", part))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with ``words_taken`` beside its columns.

    A document taken in part keeps its first words, joined by single spaces.
    Equal rows share evenly what all of them take. A ``words_taken`` of ``docs`` is
    replaced.
    """
    docs = docs.drop("words_taken")
    taken = mix(docs, id_col, text_col, source_col, **options).groupBy("id", "key").agg(
        F.first("size").alias("_size"), F.floor(F.avg("taken")).cast("long").alias("_taken")).where("_taken > 0")
    taken = taken.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "_size", "_taken")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.join(taken, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key"))) \
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    here = F.least(F.col("_size"), F.col("_taken") - (F.col("_pass") - 1) * F.col("_size"))
    first_words: Column = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(f"({WORD})")), F.lit(1), here.cast("int")), " ")
    columns = [F.when(here < F.col("_size"), first_words).otherwise(docs[c]).alias(c) if c == text_col else docs[c]
               for c in docs.columns]
    return rows.select(*columns, here.alias("words_taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each."""
    return mix(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", F.col("target").cast("double").alias("target"), "taken")
