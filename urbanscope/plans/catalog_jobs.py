"""Jobs over the saved catalogue: list pages, place ids and place details."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.operators import catalog
from urbanscope.session import new_work_dir
from urbanscope.sources import sinks
from urbanscope.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_details")


def ingest_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed places of the latest valid fetch of every page; skipped fetches
    are saved with their reason beside the run."""
    pages = _pages(spark, data_dir)
    out = new_work_dir(spark, "ingest_catalog_pages")
    catalog.skipped_pages(pages).write.parquet(os.path.join(out, "skipped"))
    return catalog.catalog_entries(pages)


def collect_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's id-sorted place list, saved as JSON Lines per city with a
    count report of pages read and skipped."""
    pages = _pages(spark, data_dir)
    ids = catalog.place_ids(pages)
    out = new_work_dir(spark, "collect_place_ids")
    sinks.write_json_lines(ids, os.path.join(out, "ids"), partition_by=["city"])
    read = catalog.counted_pages(pages).select("city", F.lit(True).alias("read"))
    skipped = catalog.skipped_pages(pages).select("city", F.lit(False).alias("read"))
    report = read.union(skipped).groupBy("city").agg(
        F.count_if("read").alias("pages_read"), F.count_if(~F.col("read")).alias("pages_skipped")
    )
    report.write.parquet(os.path.join(out, "report"))
    saved = spark.read.schema("seq bigint, id bigint, title string, city string").json(
        os.path.join(out, "ids")
    )
    return saved.select("city", "seq", "id", "title")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries of all cities and all page fetches in one table, repeats kept."""
    return catalog.all_fetched_entries(_pages(spark, data_dir))


def scan_detail_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable detail bodies; unreadable ones go to a rejects table."""
    readable, rejects = catalog.scan_detail_json(_details(spark, data_dir))
    out = new_work_dir(spark, "scan_detail_json")
    rejects.write.parquet(os.path.join(out, "rejects"))
    return readable


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed catalogue id with its current saved detail record."""
    return catalog.attach_details(_pages(spark, data_dir), _details(spark, data_dir))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed catalogue ids without a valid detail record, with the reason."""
    return catalog.missing_details(_pages(spark, data_dir), _details(spark, data_dir))


def expand_place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every listed id; save detail records and failures separately,
    with listed, detailed and failed counts.

    The join of listed ids to their latest valid details (which parses every
    detail body) is written once; the three outputs are read from that copy.
    """
    pages, details = _pages(spark, data_dir), _details(spark, data_dir)
    out = new_work_dir(spark, "expand_place_details")
    staged = os.path.join(out, "listed_with_details")
    catalog.listed_with_details(pages, details).write.parquet(staged)
    joined = spark.read.parquet(staged)
    sinks.write_json_lines(catalog.detailed(joined), os.path.join(out, "details"))
    sinks.write_json_lines(catalog.failed(joined), os.path.join(out, "failed"))
    expanded = catalog.expanded(joined)
    expanded.groupBy("city").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if("detail_ok").alias("detailed"),
        F.count_if(~F.col("detail_ok")).alias("failed"),
    ).write.parquet(os.path.join(out, "report"))
    return expanded


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every catalogue step per city, to check a run for lost rows."""
    return catalog.reconcile_counts(_pages(spark, data_dir), _details(spark, data_dir))


def current_place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested place, its current valid detail fetch and how many fetches it took."""
    return catalog.current_place_details(_details(spark, data_dir))


def sink_json_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id lists as JSON Lines, one folder per city, and read them
    back with the city restored from the folder name."""
    ids = catalog.place_ids(_pages(spark, data_dir)).select("city", "id", "title")
    out = os.path.join(new_work_dir(spark, "sink_json_by_key"), "by_city")
    sinks.write_json_lines(ids, out, partition_by=["city"])
    saved = spark.read.schema("id bigint, title string, city string").json(out)
    return saved.select("city", "id", "title")
