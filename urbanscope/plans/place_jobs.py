"""Jobs over the saved catalogue place list and the query points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.operators import places as P
from urbanscope.operators.ordering import first_rows, number_rows
from urbanscope.session import new_work_dir, stored
from urbanscope.sources import sinks
from urbanscope.sources.tables import read_table

# Default centre for radius splits of the place list (lat, lng).
SPLIT_CENTRE = (59.9342802, 30.3350986)
SPLIT_RADIUS_KM = 5.0


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_list")


def drop_uncategorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved catalogue places that have at least one category."""
    return P.drop_uncategorised(_places(spark, data_dir)).select("list_pos", "id")


def places_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved catalogue places that name no metro station."""
    return P.places_without_station(_places(spark, data_dir)).select("list_pos", "id", "title")


def normalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased titles and the first listed station, ready for name matching."""
    return P.normalise_names(_places(spark, data_dir)).select("list_pos", "title", "subway")


def category_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's categories joined into one ordered text key."""
    return P.with_category_key(_places(spark, data_dir)).select("list_pos", "category_key")


def flatten_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue places with their nested coordinates as top-level lat and lng."""
    return P.flatten_coords(_places(spark, data_dir)).select("list_pos", "id", "lat", "lng")


def distance_to_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each place to the catalogue entry of its named metro station."""
    df = P.normalise_names(P.flatten_coords(_places(spark, data_dir)))
    return P.distance_to_station(df).select("list_pos", "id", "distance_to_subway_km")


def distance_to_landmark(spark: SparkSession, data_dir: str,
                         landmark: str = P.DEFAULT_LANDMARK) -> DataFrame:
    """Distance from each place to the landmark place found by its title."""
    df = P.flatten_coords(_places(spark, data_dir))
    return P.distance_to_landmark(df, landmark).select("list_pos", "id", "distance_to_landmark_km")


def similar_places_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorised place, the places with the same category key between 0 and 1 km away."""
    df = P.with_category_key(P.flatten_coords(P.drop_uncategorised(_places(spark, data_dir))))
    return P.similar_places_nearby(df).select("list_pos", "id", "similar_nearby")


def category_count_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query point, catalogue places of its category within its radius."""
    points = read_table(spark, data_dir, "probe_points")
    return P.category_count_nearby(points, _places(spark, data_dir))


def places_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-named station: how many places list it and their mean distance to it."""
    return P.places_per_station(_places(spark, data_dir))


def radius_split(spark: SparkSession, data_dir: str, centre=SPLIT_CENTRE,
                 radius_km: float = SPLIT_RADIUS_KM) -> DataFrame:
    """Places labelled within or outside a radius of the split centre, with the distance."""
    df = P.flatten_coords(_places(spark, data_dir))
    return P.radius_split(df, centre, radius_km).select("list_pos", "id", "distance_km", "side")


def enrich_place_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched categorised places, saved as JSON Lines and read back."""
    enriched = P.enrich_place_list(_places(spark, data_dir))
    out = os.path.join(new_work_dir(spark, "enrich_place_list"), "enriched")
    sinks.write_json_lines(enriched, out)
    return sinks.read_json_lines(spark, out, enriched.schema).select(*enriched.columns)


def sort_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable ascending sort by id (ties by list position), numbered from 0."""
    df = _places(spark, data_dir).select("list_pos", "id")
    return number_rows(df, ["id", "list_pos"]).select("seq", "list_pos", "id")


def save_place_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorised places ordered by first category (ties by list position),
    saved as JSON Lines with the seven catalogue fields."""
    df = P.drop_uncategorised(_places(spark, data_dir)).withColumn(
        "first_category", F.get("categories", 0)
    )
    numbered = number_rows(df, ["first_category", "list_pos"])
    out = os.path.join(new_work_dir(spark, "save_place_list"), "places")
    # Each file holds one range of the list, and file names follow the ranges.
    sinks.write_json_lines(
        numbered.select("seq", "id", "title", "categories", "coords", "subway",
                        "favorites_count", "comments_count")
        .repartitionByRange("seq").sortWithinPartitions("seq"),
        out,
    )
    return numbered.select("seq", "list_pos", "id", "title", "first_category")


def sample_rows(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """The first ``head`` rows and the last row in list order.

    Both ends are top-k selections (each task keeps ``head`` rows), and the
    last row's rank is the row count minus one.
    """
    df = _places(spark, data_dir).select("list_pos", "id", "title")
    first = first_rows(df, [F.col("list_pos")], head)
    last = first_rows(df, [F.col("list_pos").desc()], 1)
    n = df.count()
    ranked_first = number_rows(first, ["list_pos"], out="rank", num_slices=1)
    ranked_last = last.select(
        F.lit(n - 1).cast("bigint").alias("rank"), "list_pos", "id", "title"
    )
    return ranked_first.select("rank", "list_pos", "id", "title").unionByName(ranked_last) \
        .dropDuplicates(["rank"])


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids grouped by real place: same title, less than 500 m apart."""
    return P.duplicate_places(_places(spark, data_dir))


def station_catchment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of metro stations, the crawled venues within 1 km of both."""
    venues = read_table(spark, data_dir, "venue_crawl")
    return P.station_catchment_overlap(venues, P.metro_stations(_places(spark, data_dir)))


def compare_cities(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Both cities side by side by target category; their enriched places are saved at ``path``."""
    cities = {"spb": _places(spark, data_dir), "msk": read_table(spark, data_dir, "place_list_msk")}
    return P.compare_cities(stored(P.enrich_cities(cities), "compare_cities", path))
