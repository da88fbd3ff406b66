"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.llm.common import written


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """One star step: link each node's neighbours to the smallest node around it.

    The large step moves the neighbours above the node, the small step those
    below it and the node itself. Neighbourhoods are never gathered: only
    their minimum is.
    """
    if small:
        around = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(around, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(around.select("a", F.col("m").alias("b"))).where("a > b").distinct()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to.

    ``edges`` has columns a and b of one sortable type; order, repeats and
    loops don't matter. Nodes that are the smallest of their component have
    no row. Alternates large and small star steps, which keep components
    and end in one star each after few rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Every round is written to
    the shared folder.
    """
    edges = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
        edges = written(_stars(_stars(edges, small=False), small=True), "edges")
