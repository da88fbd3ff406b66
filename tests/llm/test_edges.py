"""Odd rows, repeated rows and empty tables through every operator and pipeline stage. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from convene.llm import decontamination, mixing, neighbours

# Columns named like those the operators make themselves.
SCHEMA = "doc_id long, text string, lang string, source string, id long, size long, key string, count long, word string, page string"
PLAIN = "the cat sat on the mat and looked at the moon for a while"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, PLAIN, "en", "a"), (1, PLAIN, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \t\n ", None, "b"),
            (None, PLAIN + " again", "en", None), (5, "x" * 50_000, "en", "b"), (6, "word " * 20_000, "en", "b"), (7, "12 34 !!", None, "a")]
    return spark.createDataFrame([(*r, 9, 9, "k", 9, "w", "p") for r in rows], SCHEMA).repartition(3)


def items(spark):
    return spark.createDataFrame([(1, "what did the fox say to the hen ? nothing at all"), (2, None), (3, "")], "item_id long, text string")


def test_benchmark_search_takes_odd_rows(spark, odd_docs):
    assert decontamination.contaminated(odd_docs, items(spark)).count() == 0
    assert decontamination.decontaminated(odd_docs, items(spark).where(F.lit(False))).count() == 9


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, odd_docs, scratch, name, stage):
    items(spark).write.parquet(f"{scratch}/benchmark.parquet")
    out = stage(spark, odd_docs, scratch)
    if name != "source mixing":
        assert out.columns == odd_docs.columns
    assert 0 < out.count() <= 20
    assert stage(spark, odd_docs.where(F.lit(False)), scratch).count() == 0


def test_vectors_without_a_place(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0, 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(v, v.where("vec_id in (0, 2, 3)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 7, 1.0)]
    assert neighbours.nearest_neighbours(v.where("vec_id < 0"), v.where("vec_id < 0")).count() == 0
