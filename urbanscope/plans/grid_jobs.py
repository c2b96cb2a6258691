"""Jobs over grid definitions and the nearby-search mesh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanscope.operators import grids
from urbanscope.sources.tables import read_table


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of every saved parallelogram grid."""
    return grids.geo_grid(read_table(spark, data_dir, "grid_specs"))


def grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved grid: its centre, side lengths and step lengths in km."""
    return grids.grid_summary(read_table(spark, data_dir, "grid_specs"))


def venues_per_grid_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node of each saved grid, the crawled venues within half a tile step."""
    return grids.venues_per_grid_node(
        read_table(spark, data_dir, "grid_specs"), read_table(spark, data_dir, "venue_crawl")
    )
