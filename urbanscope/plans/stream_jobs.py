"""Streaming jobs run to completion over the current input files.

Each job keeps its output and its progress in ``out_dir``: called again with
the same folder it takes up only files that landed since. Without one it starts
anew in a fresh work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanscope.operators.nearby import RESULT_COLUMNS
from urbanscope.plans.table_jobs import LOADED_COLUMNS
from urbanscope.session import new_work_dir
from urbanscope.sources.tables import table_path
from urbanscope.streaming import incremental


def stream_avg_by_metro(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-station average kept current by a checkpointed stream over the insert log."""
    out = out_dir or new_work_dir(spark, "stream_avg_by_metro")
    current = incremental.stream_avg_by_metro(spark, table_path(data_dir, "venue_inserts"), out)
    return spark.read.parquet(current).select("closest_metro", "avg_ratings_count")


def stream_nearby_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nearby-search results flattened by a checkpointed stream as pages land."""
    out = out_dir or new_work_dir(spark, "stream_nearby_results")
    results = incremental.stream_nearby_results(spark, table_path(data_dir, "nearby_pages"), out)
    return spark.read.parquet(results).select(*RESULT_COLUMNS)


def upsert_venue_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored venue table maintained by a checkpointed stream of upserts,
    newest arrival winning."""
    out = out_dir or new_work_dir(spark, "upsert_venue_table")
    table = incremental.upsert_venue_table(spark, table_path(data_dir, "venue_inserts"), out)
    columns = LOADED_COLUMNS[:3] + ["inserted_at"] + LOADED_COLUMNS[3:]
    return spark.read.parquet(table).select(*columns)
