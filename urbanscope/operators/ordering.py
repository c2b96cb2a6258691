"""Stable sorts that number rows, without funnelling a group through one task.

A ``row_number()`` window over a whole table, or over a group that may hold
a third of it (one city), sorts everything in a single task. Here the rows
are range-partitioned on the sort key instead, so every task sorts a slice;
each slice numbers its rows locally, and a small table of per-slice counts
(one row per slice and group) turns the local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.session import checkpoint_root


def number_rows(df: DataFrame, order: list[str], out: str = "seq",
                group: list[str] | None = None, num_slices: int | None = None) -> DataFrame:
    """Add ``out``, the 0-based position of each row in ``order`` within ``group``.

    ``order`` must make the order total (end it with a unique column), so the
    numbering is the same on every run and after any task is retried.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + list(order)
    # The slice of each row is fixed once: the range bounds come from a sample,
    # and the local numbers and the per-slice counts must see the same slices,
    # so the sliced rows are checkpointed and both read that copy.
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)) - 1,
    )
    counts = ranged.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_slice", *group, "_offset")
    # One row per slice and group. Without groups that is at most one row per
    # slice, a proven bound, so it is broadcast; with groups the size grows
    # with their number, and adaptive execution broadcasts it only when the
    # measured size is small, joining by shuffle otherwise.
    if not group:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, on=["_slice", *group], how="inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_slice", "_local", "_offset"
    )


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k, each task keeps only ``n``."""
    return df.orderBy(*order).limit(n)
