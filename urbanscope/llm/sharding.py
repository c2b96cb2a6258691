"""Contiguous shards of near-equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.llm.common import free_name, staged


def balanced_shards(docs: DataFrame, size: str, n_shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``) and ``slot``, its place there.

    The rows keep their order in the table and are cut where the running byte
    total passes equal targets, so shard sizes differ from the mean by at most
    one row. Every task sums its own partition; the running total over those
    sums (one row per partition) turns local positions into global ones, so no
    key, however frequent, meets in one task.

    A null or negative ``size`` counts as 0; a table whose sizes are all 0 is
    cut by rows. Equal rows are separate rows with slots of their own. An
    empty table gives no rows. Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    docs = docs.drop("shard", "slot")
    part, pos, weight = (free_name(docs, n) for n in ("part", "pos", "weight"))
    # Row positions depend on how the table was split, so they are fixed once.
    fixed = staged(
        docs.withColumn(part, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id())
        .withColumn(weight, F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")),
        "shards",
    )
    totals = fixed.groupBy(part).agg(F.sum(weight).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(part).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts = totals.select(
        part,
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_all_bytes"),
        F.sum("_rows").over(everything).alias("_all_rows"),
    )
    own = Window.partitionBy(part).orderBy(pos)
    placed = fixed.join(starts, part).withColumns({
        "_row": F.col("_rows_before") + F.row_number().over(own) - 1,
        # the middle of the row decides, so a row that straddles a cut goes
        # to the side that holds more of it
        "_middle": F.col("_bytes_before") + F.sum(weight).over(own) - F.col(weight) / 2,
    })
    share = F.when(F.col("_all_bytes") > 0, F.col("_middle") / F.col("_all_bytes")).otherwise(
        F.col("_row") / F.col("_all_rows")
    )
    cut = placed.withColumn(
        "shard", F.least(F.floor(share * n_shards), F.lit(n_shards - 1)).cast("int")
    ).select(*docs.columns, "shard", "_row")
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(  # at most n_shards rows
        *docs.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )
