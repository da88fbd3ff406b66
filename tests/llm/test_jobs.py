"""Every corpus job over stored tables: its columns, and a result for each row it should cover."""

import zlib

import corpus_pipeline
import pytest
from convene.llm import  neighbours, ranked, whitening


def test_searches_rank_from_one(spark, data_root):
    for job, columns in ((neighbours.embedding_neighbours, ["query_id", "rank", "vec_id", "score"]),
                         (ranked.benchmark_rankings, ["item_id", "rank", "doc_id", "score"])):
        found = job(spark, f"{data_root}/sf0.001")
        assert found.columns[:4] == columns
        ranks = {}
        for r in found.collect():
            ranks.setdefault(r[0], []).append(r[1])
        assert ranks and all(sorted(x) == list(range(1, len(x) + 1)) for x in ranks.values())


def test_whitened_rows_name_their_component(spark, data_root):
    found = whitening.whitened_embeddings(spark, f"{data_root}/sf0.001")
    assert found.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert {r.component for r in found.select("component").distinct().collect()} == set(range(1, 33))


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mix = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert set(docs.columns) <= set(mix.columns)
    assert mix.count() > 0 and mix.join(docs, "doc_id", "left_anti").count() == 0
