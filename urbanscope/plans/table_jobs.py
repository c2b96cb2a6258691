"""Jobs over the venue insert log: the stored table and station averages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from urbanscope.operators import venue_history as H
from urbanscope.operators import venue_table as V
from urbanscope.session import new_work_dir
from urbanscope.sources.tables import read_table

STORED_COLUMNS = ["ingest_seq", *[name for name, _ in V.VENUE_SCHEMA]]


def _inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_inserts")


def write_venue_table(rows: DataFrame, path: str) -> None:
    """Store rows partitioned by type list, sorted by ``id`` within each file.

    Rows are range-partitioned on ``(types, id)``: a type list holding a third
    of all rows is split over several tasks by id range instead of landing in
    one, and every file covers a disjoint id range, so Parquet statistics skip
    files and row groups on id lookups.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.withColumn("type_folder", V.type_folder())
        .repartitionByRange(n, "type_folder", "id")
        .sortWithinPartitions("type_folder", "id")
        .write.partitionBy("type_folder")
        .parquet(path)
    )


def venue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted inserts, stored partitioned by type list; rejects saved with
    their failing column. Returns the stored rows read back."""
    accepted, rejects = V.enforce_schema(_inserts(spark, data_dir))
    out = new_work_dir(spark, "venue_table")
    rejects.write.parquet(os.path.join(out, "rejects"))
    write_venue_table(accepted.select(*STORED_COLUMNS), os.path.join(out, "table"))
    stored = spark.read.parquet(os.path.join(out, "table"))
    return stored.select(*STORED_COLUMNS)


def latest_venue_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest inserted version of each venue within its type-list partition."""
    rows = _inserts(spark, data_dir).select(
        "types", "id", "ingest_seq", "inserted_at", "user_ratings_total", "closest_metro"
    )
    return V.latest_version(rows)


LOADED_COLUMNS = [
    "types", "id", "ingest_seq", "name", "price_level", "rating", "user_ratings_total", "lat",
    "lng", "closest_metro", "closest_metro_km", "n_nearest_museums", "n_nearest_art_galleries",
    "n_nearest_shopping_malls", "n_nearest_tourist_attractions",
    "n_nearest_same_establishments", "opportunity_take_away", "distance_to_center_km", "result",
]


def load_venue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the schema, reject bad rows, keep each key's latest version and
    store it. The stored table is a pure function of the input, so a re-run
    writes the same rows."""
    accepted, rejects = V.enforce_schema(_inserts(spark, data_dir))
    latest = V.latest_version(accepted.drop("inserted_at"))
    out = new_work_dir(spark, "load_venue_table")
    rejects.write.parquet(os.path.join(out, "rejects"))
    write_venue_table(latest.select(*LOADED_COLUMNS), os.path.join(out, "table"))
    return spark.read.parquet(os.path.join(out, "table")).select(*LOADED_COLUMNS)


def avg_ratings_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review count per station over the stored venue table, ascending."""
    rows = _inserts(spark, data_dir).select(
        "types", "id", "ingest_seq", "user_ratings_total", "closest_metro"
    )
    return V.avg_ratings_by_metro(V.latest_version(rows))


def avg_state_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insert batch and station, the (sum, count) state whose merge gives
    the running average."""
    rows = _inserts(spark, data_dir).select("inserted_at", "closest_metro", "user_ratings_total")
    return V.avg_state_by_metro(rows)


def running_avg_by_metro(spark: SparkSession, data_dir: str, states_path: str | None = None) -> DataFrame:
    """Each station's average review count as it stood after every day with inserts.

    Computed from the states saved at ``states_path`` alone; a later run with
    the same folder adds only inserts that it has not counted yet.
    """
    path = states_path or os.path.join(new_work_dir(spark, "running_avg_by_metro"), "states")
    rows = _inserts(spark, data_dir).select(
        "ingest_seq", "inserted_at", "closest_metro", "user_ratings_total"
    )
    return V.running_avg_by_metro(V.extend_avg_states(rows, path))


def venue_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every venue's versions over repeated crawls, saved in the folder ``path``.

    A later run with the same folder adds the sightings it does not have yet.
    """
    sightings = read_table(spark, data_dir, "venue_recrawls")
    return H.extend_venue_history(sightings, path or new_work_dir(spark, "venue_history"))


def review_growth_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metro station, how fast its venues gain reviews from crawl to crawl."""
    return H.review_growth_by_metro(read_table(spark, data_dir, "venue_recrawls"))
