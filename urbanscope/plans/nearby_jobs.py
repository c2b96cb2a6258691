"""Jobs over the saved nearby-search pages and the venue crawl."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from urbanscope.operators import nearby
from urbanscope.operators.places import metro_stations
from urbanscope.session import new_work_dir, stored
from urbanscope.sources import sinks
from urbanscope.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nearby_pages")


def ingest_nearby_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened results; pages whose results do not parse go to rejects."""
    pages = _pages(spark, data_dir)
    out = new_work_dir(spark, "ingest_nearby_pages")
    nearby.nearby_rejects(pages).write.parquet(os.path.join(out, "rejects"))
    return nearby.nearby_results(pages)


def save_nearby_results_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save results as JSON Lines, one folder per search type, plus rejects;
    return the counts per type."""
    pages = _pages(spark, data_dir)
    out = new_work_dir(spark, "save_nearby_results_by_type")
    sinks.write_json_lines(nearby.nearby_results(pages), os.path.join(out, "results"),
                           partition_by=["search_type"])
    nearby.nearby_rejects(pages).write.parquet(os.path.join(out, "rejects"))
    return nearby.results_by_type(pages)


def dedupe_nearby_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per place found by the nearby-search crawl, from its latest sighting."""
    return nearby.dedupe_nearby_results(_pages(spark, data_dir))


def search_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned nearby-search requests that never got a usable answer."""
    return nearby.search_coverage_gaps(spark, _pages(spark, data_dir))


def saturated_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mesh points and types whose search filled every result page, so the mesh is too coarse."""
    return nearby.saturated_searches(_pages(spark, data_dir))


def venues_near_mesh_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search-mesh point, distinct crawled venues within the search radius."""
    return nearby.venues_near_mesh_points(spark, read_table(spark, data_dir, "venue_crawl"))


def raw_food_venues(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Food venues found by the crawl, with station and neighbour counts, saved at ``path``."""
    stations = metro_stations(read_table(spark, data_dir, "place_list"))
    found = nearby.dedupe_nearby_results(_pages(spark, data_dir))
    return stored(nearby.raw_food_venues(found, stations), "raw_food_venues", path)
