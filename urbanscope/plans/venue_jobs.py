"""Jobs over the raw venue crawl: cleaning steps, profiles and station ranking."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.operators import hotspots
from urbanscope.operators import profile, venues
from urbanscope.session import new_work_dir, stored
from urbanscope.sources import sinks
from urbanscope.sources.tables import read_table


def _crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_crawl")


def prepared_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared venue table, computed lazily from the crawl."""
    return venues.prepare_food_venues(_crawl(spark, data_dir))


def prepare_food_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the crawl, save it as CSV and as JSON Lines, and return the saved rows."""
    prepared = prepared_venues(spark, data_dir)
    out = new_work_dir(spark, "prepare_food_venues")
    # Materialise once; both exports and the result read the same files.
    staged = os.path.join(out, "prepared.parquet")
    prepared.write.parquet(staged)
    saved = spark.read.parquet(staged)
    sinks.write_csv(saved, os.path.join(out, "csv"))
    sinks.write_json_lines(saved, os.path.join(out, "json"))
    return sinks.read_json_lines(spark, os.path.join(out, "json"), saved.schema).select(
        *venues.PREPARED_COLUMNS
    )


def top_reviewed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by the mean review count of their prepared food venues."""
    ranked = venues.station_ranking(prepared_venues(spark, data_dir))
    return ranked.select(
        "closest_metro", "n_venues", "avg_ratings_count", F.col("rank").cast("int")
    )


def drop_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rows without the nine raw response columns (geometry, photos, icons and the like)."""
    return venues.drop_raw_columns(_crawl(spark, data_dir))


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic km from each crawled venue to the venue-cleaning centre point."""
    df = _crawl(spark, data_dir).select("id", "lat", "lng")
    return venues.add_distance_to_center(df)


def within_center_radius(spark: SparkSession, data_dir: str,
                         radius_km: float = venues.CLEANING_RADIUS_KM) -> DataFrame:
    """Crawled venues strictly closer than the cleaning radius to the centre, with the distance."""
    df = _crawl(spark, data_dir).select("id", "lat", "lng")
    return venues.within_center_radius(df, radius_km=radius_km).select(
        "id", "distance_to_center_km"
    )


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawled venue with its popularity score, rating times number of ratings."""
    df = _crawl(spark, data_dir).select("id", "rating", "user_ratings_total")
    return venues.add_popularity_score(df)


def drop_score_outliers(spark: SparkSession, data_dir: str,
                        cap: float = venues.SCORE_CAP) -> DataFrame:
    """Crawled venues whose popularity score is below the outlier cap; unscored venues drop."""
    df = venues.add_popularity_score(_crawl(spark, data_dir))
    return venues.drop_score_outliers(df, cap).select("id", "result")


def keep_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues of common type lists, then of common stations among those survivors."""
    df = _crawl(spark, data_dir).select("id", "types", "closest_metro")
    return venues.keep_frequent_groups(df).select("id", "types", "closest_metro")


def merge_station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rows with interchange station names collapsed into one station name."""
    df = _crawl(spark, data_dir).select("id", "closest_metro")
    return venues.merge_station_aliases(df)


def merge_type_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rows with equivalent type lists collapsed into one canonical list."""
    df = _crawl(spark, data_dir).select("id", "types")
    return venues.merge_type_aliases(df)


def rename_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-count and distance columns under short, SQL-safe names."""
    df = venues.rename_feature_columns(_crawl(spark, data_dir))
    return df.select(
        "id", "n_nearest_museums", "n_nearest_art_galleries", "n_nearest_shopping_malls",
        "n_nearest_tourist_attractions", "n_nearest_same_establishments",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each station, type list and price level in the crawl, most frequent first."""
    return profile.value_counts(
        _crawl(spark, data_dir), ["closest_metro", "types", "price_level"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl column: its type, null count and non-null count."""
    return profile.column_profile(_crawl(spark, data_dir))


def drop_repeated_venue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl without exact repeats that overlapping search circles produced."""
    return profile.count_copies(_crawl(spark, data_dir))


def scan_venue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl as CSV (null and NaN cells empty) and read it back
    with the crawl's schema."""
    crawl = _crawl(spark, data_dir)
    out = os.path.join(new_work_dir(spark, "scan_venue_csv"), "csv")
    sinks.write_csv(sinks.nan_as_null(crawl), out)
    return sinks.read_csv(spark, out, crawl.schema)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared venues written as CSV with a header and read back, proving the round trip."""
    prepared = prepared_venues(spark, data_dir)
    out = os.path.join(new_work_dir(spark, "sink_csv"), "csv")
    sinks.write_csv(prepared, out)
    return sinks.read_csv(spark, out, prepared.schema)


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared venues written as JSON Lines with explicit nulls and read back."""
    prepared = prepared_venues(spark, data_dir)
    out = os.path.join(new_work_dir(spark, "sink_json"), "json")
    sinks.write_json_lines(prepared, out)
    return sinks.read_json_lines(spark, out, prepared.schema)


def venue_hotspots(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Crawled venues with the hotspot they belong to.

    Saves the ``venues``, and a ``report`` of every hotspot's centre and size, in
    the folder ``path``.
    """
    path = path or new_work_dir(spark, "venue_hotspots")
    crawl = read_table(spark, data_dir, "venue_crawl").select("id", "lat", "lng")
    found = stored(hotspots.venue_hotspots(crawl), "", os.path.join(path, "venues"))
    hotspots.hotspot_report(found).write.parquet(os.path.join(path, "report"))
    return found.select("id", "role", "hotspot_id")
