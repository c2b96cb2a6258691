"""Table profiles: value frequencies, null counts per column, exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each non-null value of several columns in one pass.

    Each row is unpivoted into (column_name, value) pairs and counted by one
    aggregation with a map-side combine, so a hot value costs one partial
    count per task. Doubles are written as decimal text (``2.0``); NaN is
    treated as null. Ordered by column, then count descending.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(~_is_missing(df, c), F.col(f"`{c}`").cast("string")).alias("value"),
                )
                for c in columns
            ]
        )
    )
    counted = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.orderBy("column_name", F.col("count").desc(), "value")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, null count and non-null count (NaN is null).

    One aggregation over the table computes every count; the per-column rows
    are then unpivoted from that single row.
    """
    aggs = []
    for name in df.columns:
        aggs.append(F.count_if(_is_missing(df, name)).alias(f"n{len(aggs)}"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("null_count"),
            (F.col("rows") - F.col(f"n{i}")).alias("non_null_count"),
        )
        for i, name in enumerate(df.columns)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def count_copies(df: DataFrame, out: str = "n_copies") -> DataFrame:
    """One row per distinct row with the number of its exact copies.

    Grouping compares null with null and NaN with NaN. The aggregation
    combines map-side, so a row repeated a million times is one partial count
    per task before the shuffle.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
