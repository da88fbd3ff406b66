"""Skew-safe positions and ranks.

A window partitioned by a hot key (one contest holding a large share of all
entries, say) sends that whole key to one task. These helpers split the order
into fixed-width ranges first, number rows inside each (key, range) piece in
parallel, and add the running count of the earlier ranges, which is computed
on the small per-range count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.session import checkpoint_root


def _join_back(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null, keeping one copy of each key column."""
    renamed = table.select(*[F.col(c).alias(f"_k{i}") if c in keys else F.col(c)
                             for i, c in enumerate(table.columns)])
    cond = None
    for i, c in enumerate(table.columns):
        if c in keys:
            part = F.col(c).eqNullSafe(F.col(f"_k{i}"))
            cond = part if cond is None else cond & part
    joined = rows.join(renamed, cond, "inner")
    return joined.drop(*[f"_k{i}" for i, c in enumerate(table.columns) if c in keys])


def _piece(order_col: str, range_width: int):
    """Fixed-width id range of a row (integer division, exact for any bigint)."""
    return F.expr(f"CAST(`{order_col}` AS BIGINT) div {int(range_width)}")


def ordered_position(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    out: str = "position",
    range_width: int = 1 << 16,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``keys`` by ``order_col``.

    ``order_col`` must be an integer column that is unique within a key (an id).
    The result equals ``row_number() over (partition by keys order by order_col)``
    but no task holds more than one range of one key.
    """
    staged = df.withColumn("_piece", _piece(order_col, range_width))
    counts = staged.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    inner = Window.partitionBy(*keys, "_piece").orderBy(order_col)
    return (
        _join_back(staged, offsets, [*keys, "_piece"])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner))
        .drop("_piece", "_offset")
    )


def rank_desc(df: DataFrame, keys: list[str], value_col: str, out: str = "Rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same key with a strictly higher value.

    Ties share a rank (90, 90, 80 rank 1, 1, 3). Ranks are computed on the
    table of distinct (key, value) counts, which a partial aggregate builds
    without moving the rows, then joined back.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*keys).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.withColumn(
        out, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int")
    ).drop("_n")
    return _join_back(df, ranks, [*keys, value_col])


def global_position(df: DataFrame, order: list, keys: list[str] | None = None,
                    out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``keys`` under a total ``order``.

    ``order`` is a list of columns or sort expressions (``F.col(c).desc()``) that
    orders rows uniquely within a key. Rows are range-partitioned on
    (keys, order) so each task holds one contiguous slice; each slice numbers
    its rows locally and adds the counts of the earlier slices, taken from a
    table with one row per (slice, key). No task ever holds a whole key.

    Range boundaries come from sampling, and the sample differs between two
    evaluations of the same plan, so the numbered slices are written once
    with a reliable ``checkpoint()`` (to ``spark.checkpoint.dir``) and both the
    counts and the rows are read from that one copy.
    """
    keys = list(keys or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order) \
        .withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy("_slice", *keys).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local)).checkpoint(eager=True)
    counts = numbered.groupBy("_slice", *keys).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = _join_back(numbered, offsets, ["_slice", *keys])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_slice", "_local", "_offset")


def running_total(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out: str = "running_total",
    range_width: int = 1 << 16,
) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over rows of the same key up to and including this one.

    Same range-split scheme as :func:`ordered_position`: sums per (key, range)
    are accumulated on the small range table, then added to running sums
    inside each range. ``order_col`` must be an integer column unique within
    a key.
    """
    staged = df.withColumn("_piece", _piece(order_col, range_width))
    sums = staged.groupBy(*keys, "_piece").agg(F.sum(value_col).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    inner = Window.partitionBy(*keys, "_piece").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        _join_back(staged, offsets, [*keys, "_piece"])
        .withColumn(out, F.col("_offset") + F.sum(value_col).over(inner))
        .drop("_piece", "_offset")
    )
