"""Venues over repeated crawls: versions of their state, and how fast reviews come in.

A sighting is one row of a crawl: the venue's ``id``, when it was seen
(``crawled_at``) and the row's own number (``crawl_seq``). Where a venue was seen
twice at the same time, only the sighting with the higher number counts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.operators.venues import merge_station_aliases, nan_to_null
from urbanscope.session import stored

STATE = ["name", "types", "business_status", "price_level", "rating"]
SIGHTING = ["id", "crawled_at", "crawl_seq", *STATE, "user_ratings_total"]
# Folders of a saved history; a run rewrites only those whose venues it saw.
BUCKETS = 64


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join consecutive runs with equal ``state`` within ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("first_seen")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = runs.withColumn("changed", changed.cast("int")).withColumn(
        "run", F.sum("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "run").agg(
        F.first("state").alias("state"), F.max_by("reviews", "first_seen").alias("reviews"),
        F.sum("n_sightings").alias("n_sightings"), F.min("first_seen").alias("first_seen"),
    ).drop("run")


def venue_history(sightings: DataFrame) -> DataFrame:
    """One row per venue and version: a longest run of sightings with an unchanged state.

    Versions are numbered from 1 and hold from ``valid_from`` until the next one
    starts; the current one has no ``valid_to``. A state that comes back is a new
    version. Row order, repeated rows and late arrivals change nothing. NaN
    counts as null, and null equals null.

    Runs are formed within months first, so that a venue with very many
    sightings is spread over tasks and only its runs meet in one.
    """
    state = F.struct(*STATE[:3], *[nan_to_null(F.col(c)).alias(c) for c in STATE[3:]])
    seen = sightings.groupBy("id", F.col("crawled_at").alias("first_seen")).agg(
        F.max_by(F.struct(state.alias("state"), nan_to_null(F.col("user_ratings_total")).alias("reviews")), "crawl_seq").alias("s")
    ).select("id", F.date_trunc("month", "first_seen").alias("month"), "first_seen", "s.*", F.lit(1).alias("n_sightings"))
    versions = _merge_runs(_merge_runs(seen, ["id", "month"]), ["id"])
    in_time = Window.partitionBy("id").orderBy("first_seen")
    return versions.select(
        "id", F.row_number().over(in_time).alias("version_no"), "state.*", F.col("reviews").alias("user_ratings_total"),
        "n_sightings", F.col("first_seen").alias("valid_from"), F.lead("first_seen").over(in_time).alias("valid_to"),
    )


def _saved(like: DataFrame, path: str) -> DataFrame:
    """The table saved at ``path``, or no rows where there is none yet."""
    try:
        return like.sparkSession.read.schema(like.schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def extend_venue_history(sightings: DataFrame, path: str) -> DataFrame:
    """Add ``sightings`` to the history saved at ``path`` and return all of it.

    The folder keeps the sightings beside the versions, both in buckets of
    venues. Sightings it already has are skipped. A late one may split an old
    version, so the versions of every bucket with news are made again from its
    sightings; other buckets keep their files. News are added to the saved
    sightings last: a run that stops before that is simply repeated.
    """
    spark = sightings.sparkSession
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")
    given = sightings.select(*SIGHTING).withColumn("bucket", bucket)
    seen_path, history_path = os.path.join(path, "sightings"), os.path.join(path, "versions")
    saved = _saved(given, seen_path)
    news = stored(
        given.dropDuplicates(["id", "crawled_at", "crawl_seq"])
        .join(saved.select("bucket", "id", "crawled_at", "crawl_seq"), ["bucket", "id", "crawled_at", "crawl_seq"], "left_anti")
        .select(*given.columns), "new-sightings",
    )
    touched = [row[0] for row in news.select("bucket").distinct().collect()]
    versions = venue_history(saved.where(F.col("bucket").isin(touched)).unionByName(news)).withColumn("bucket", bucket)
    (versions.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(history_path))
    news.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(seen_path)
    return spark.read.schema(versions.schema).parquet(history_path).drop("bucket")


def review_growth_by_metro(sightings: DataFrame) -> DataFrame:
    """Per city and metro station, the reviews its venues gained between their first and last sighting.

    Only sightings with a review count matter, and only venues with such at two
    different times. A venue counts under the city and station of its last one;
    interchange stations count as one. ``gained_per_day`` divides the gains by
    the days the venues were watched, so stations crawled for longer do not
    come out ahead.
    """
    counted = merge_station_aliases(sightings).withColumn("reviews", nan_to_null(F.col("user_ratings_total")))
    venues = counted.where("reviews IS NOT NULL").groupBy("id").agg(
        F.min_by("reviews", F.struct("crawled_at", -F.col("crawl_seq"))).alias("before"),
        F.max_by(F.struct("reviews", "city", "closest_metro"), F.struct("crawled_at", "crawl_seq")).alias("now"),
        F.min("crawled_at").alias("first_seen"), F.max("crawled_at").alias("last_seen"),
    ).where("first_seen < last_seen")
    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 86_400_000_000
    return venues.groupBy("now.city", "now.closest_metro").agg(
        F.count("*").alias("n_venues"), F.sum(F.col("now.reviews") - F.col("before")).alias("reviews_gained"),
        F.sum(days).alias("venue_days"),
    ).withColumn("gained_per_day", F.col("reviews_gained") / F.col("venue_days"))
