"""Jobs that turn catalogue details into unified place records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.functions import categories as C
from urbanscope.functions.hours import with_opening_hours
from urbanscope.operators import unified as U
from urbanscope.operators import matching, visits
from urbanscope.session import new_work_dir, stored
from urbanscope.sources import sinks
from urbanscope.sources.tables import read_table


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_details")


def unify_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified records, saved as JSON Lines per city; the saved row count is
    checked against the number of valid places."""
    details = _details(spark, data_dir)
    records = U.unify_places(details, keep=["city"])
    out = os.path.join(new_work_dir(spark, "unify_places"), "unified")
    sinks.write_json_lines(records, out, partition_by=["city"])
    saved = spark.read.schema(records.schema).json(out)
    expected = U.valid_details(details).count()
    written = saved.count()
    if written != expected:
        raise RuntimeError(f"unified {written} places, expected {expected}")
    return saved.select(*U.UNIFIED_COLUMNS)


def remap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current place's slugs mapped to the six target categories, first-seen order."""
    return U.place_hours(_details(spark, data_dir)).select(
        "place_id", C.remap_categories(F.col("slugs")).alias("categories")
    )


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current place's longest typical visit time among its mapped categories."""
    return U.place_hours(_details(spark, data_dir)).select(
        "place_id", C.visit_duration(C.remap_categories(F.col("slugs"))).alias("duration")
    )


def first_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current place's first image URL, null when it has none."""
    return U.place_hours(_details(spark, data_dir)).select(
        "place_id", C.first_image(F.col("images")).alias("image")
    )


def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current place's opening and closing times per weekday, parsed from its timetable."""
    hours = with_opening_hours(U.place_hours(_details(spark, data_dir)), "timetable")
    return hours.select("place_id", "open_hours")


def timetable_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct timetable texts by number of places, each with its parsed hours."""
    return U.timetable_frequency(_details(spark, data_dir))


def city_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label unified places by their city's geofence; save both sides per
    city and a count per city and side."""
    records = U.unify_places(_details(spark, data_dir), keep=["city"])
    centres = read_table(spark, data_dir, "city_centres")
    labelled = U.city_geofence(records, centres)
    out = new_work_dir(spark, "city_geofence")
    sinks.write_json_lines(labelled, os.path.join(out, "places"), partition_by=["city", "side"])
    saved = spark.read.schema(labelled.schema).json(os.path.join(out, "places"))
    saved.groupBy("city", "side").count().write.parquet(os.path.join(out, "report"))
    return saved.select("id_KudaGo", "city", "distance_km", "side")


def nearest_open_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query point, the nearest place of every target category open on Saturday at noon."""
    places = stored(U.unify_places(_details(spark, data_dir)), "unified-places")
    return visits.nearest_open_places(read_table(spark, data_dir, "probe_points"), places)


def opening_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday and hour, how many unified places are open."""
    timetables = U.timetable_frequency(_details(spark, data_dir))
    return visits.opening_hours_coverage(timetables.withColumnRenamed("first_request_id", "timetable_id"))


def merge_place_sources(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Unified places with the rating of the crawled venue that is the same place.

    Saves the merged ``places`` as JSON Lines per city, and a ``report`` of merged
    and other places per city, in the folder ``path``.
    """
    path = path or new_work_dir(spark, "merge_place_sources")
    places = stored(U.unify_places(_details(spark, data_dir), keep=["city"]), "unified-places")
    merged = stored(matching.merge_place_sources(places, read_table(spark, data_dir, "venue_recrawls")), "merged-places")
    sinks.write_json_lines(merged, os.path.join(path, "places"), partition_by=["city"])
    merged.groupBy("city").agg(
        F.count("venue_id").alias("n_merged"), F.count_if(F.col("venue_id").isNull()).alias("n_not_merged")
    ).write.parquet(os.path.join(path, "report"))
    return merged.select(F.col("id_KudaGo").alias("place_id"), "title", "venue_id", "venue_rating", "venue_ratings_total")
