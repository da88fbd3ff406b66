"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; it is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm import decontamination, language, mixing, simhash, templates
from convene.llm.common import read, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language.identifiable(docs, language.learn(docs.where(language.training_rows())))


def no_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that were nothing else."""
    count = "_lines_dropped"
    cut = templates.without_recurring_lines(docs, count_col=count)
    return cut.where((F.col(count) == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs, shingle=4, limit=4)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.decontaminated(docs, read(spark, folder, "benchmark"))


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", no_recurring_lines),
    ("near-duplicate removal", no_near_duplicates),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", target_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
