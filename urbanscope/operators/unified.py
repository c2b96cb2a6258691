"""Catalogue details to the unified 28-field place record, and city geofences.

The unified record is shared with other place sources: four fields derived
from the catalogue (target categories, visit duration, first image and
weekday hours), nine carried over under source-specific names, and fifteen
that only other sources fill, kept as typed nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.functions.categories import first_image, remap_categories, visit_duration
from urbanscope.functions.geo import geodesic_km
from urbanscope.functions.hours import with_opening_hours
from urbanscope.operators.catalog import detail_summary

# Fields of the unified record that other sources fill, with their types.
OTHER_SOURCE_FIELDS = [
    ("city_brand", "string"), ("facebook_checkins", "bigint"), ("facebook_rating", "double"),
    ("foursquare_checkinsCount", "bigint"), ("foursquare_rating", "double"),
    ("foursquare_ratingVotes", "bigint"), ("foursquare_userCount", "bigint"),
    ("instagram_title", "string"), ("instagram_visitorsNumber", "bigint"),
    ("tripAdvisor_rating", "double"), ("tripAdvisor_reviewsNumber", "bigint"),
    ("wikipedia_page", "string"), ("wikipedia_title", "string"), ("x", "double"), ("y", "double"),
]

UNIFIED_COLUMNS = [
    "categories", "duration", "image", "open_hours", "id_KudaGo", "title",
    "favorites_count_KudaGo", "comments_count_KudaGo", "address", "events_count_KudaGo",
    "additional_categories", "lat", "lng", *[name for name, _ in OTHER_SOURCE_FIELDS],
]


def valid_details(details: DataFrame) -> DataFrame:
    """The latest valid detail per place_id: ``place_id``, ``request_id``,
    ``city`` and the parsed record ``d``."""
    s = detail_summary(details).filter(F.col("n_valid") > 0)
    return s.select("place_id", "latest.request_id", "latest.city", "latest.d")


def unify_places(details: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One unified record per valid place; ``keep`` adds extra columns
    (e.g. ``city``) after the 28 fields."""
    cur = valid_details(details)
    mapped = cur.withColumn("categories", remap_categories(F.col("d.categories")))
    staged = with_opening_hours(mapped.withColumn("_timetable", F.col("d.timetable")),
                                "_timetable", "open_hours")
    fields = [
        F.col("categories"),
        visit_duration(F.col("categories")).alias("duration"),
        first_image(F.col("d.images")).alias("image"),
        F.col("open_hours"),
        F.col("d.id").alias("id_KudaGo"),
        F.col("d.title").alias("title"),
        F.col("d.favorites_count").alias("favorites_count_KudaGo"),
        F.col("d.comments_count").alias("comments_count_KudaGo"),
        F.col("d.address").alias("address"),
        F.col("d.events_count").alias("events_count_KudaGo"),
        F.col("d.categories").alias("additional_categories"),
        F.col("d.coords.lat").alias("lat"),
        F.col("d.coords.lon").alias("lng"),
        *[F.lit(None).cast(t).alias(name) for name, t in OTHER_SOURCE_FIELDS],
    ]
    return staged.select(*fields, *(keep or []))


def place_hours(details: DataFrame) -> DataFrame:
    """Per valid place: ``place_id``, ``request_id`` and its ``timetable`` text."""
    return valid_details(details).select(
        "place_id", "request_id", F.col("d.timetable").alias("timetable"),
        F.col("d.categories").alias("slugs"), F.col("d.images").alias("images"),
    )


def timetable_frequency(details: DataFrame) -> DataFrame:
    """Distinct timetable texts (null is one value) by number of places, each
    parsed once, most frequent first."""
    counted = place_hours(details).groupBy("timetable").agg(
        F.count(F.lit(1)).alias("count"), F.min("request_id").alias("first_request_id")
    )
    parsed = with_opening_hours(counted, "timetable", "open_hours")
    return parsed.select("timetable", "count", "open_hours", "first_request_id").orderBy(
        F.col("count").desc(), "first_request_id"
    )


def city_geofence(unified: DataFrame, centres: DataFrame) -> DataFrame:
    """Label each unified place ``within`` or ``out_of`` its city's radius.

    ``unified`` carries ``city``. The centres table holds one row per city; it
    is small and bounded by the number of cities, so it is broadcast.
    """
    c = centres.select(
        "city", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"), "radius_km"
    )
    joined = unified.join(F.broadcast(c), "city", "left")
    d = geodesic_km(F.col("lat"), F.col("lng"), F.col("c_lat"), F.col("c_lng"))
    return joined.withColumn("distance_km", d).withColumn(
        "side",
        F.when(F.col("distance_km") < F.col("radius_km"), F.lit("within")).otherwise(
            F.lit("out_of")
        ),
    ).drop("c_lat", "c_lng", "radius_km")
