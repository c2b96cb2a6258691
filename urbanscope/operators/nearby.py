"""Nearby-search crawl: flattened results, distinct places, coverage and saturation.

The crawl asked for each place type at each mesh point and followed up to
two continuation pages (20 results each, 60 at most). Replaying the saved
pages answers which requests must be repeated, where the mesh is too coarse,
and which distinct places were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.operators import spatial
from urbanscope.operators.grids import SEARCH_RADIUS_KM, search_coverage, search_mesh
from urbanscope.operators.nearest import nearest_points
from urbanscope.session import stored
from urbanscope.sources import responses as R

# Results per page, and the last page the search returns.
PAGE_SIZE = 20
LAST_PAGE = 3

RESULT_COLUMNS = [
    "request_id", "search_type", "center_no", "page_no", "pos", "place_id", "name", "lat",
    "lng", "rating", "user_ratings_total", "price_level", "types", "vicinity",
]


def nearby_results(pages: DataFrame) -> DataFrame:
    """One row per result of each readable page, repeats kept."""
    flat = R.flatten_nearby_results(pages)
    return flat.withColumn("pos", F.col("pos").cast("int")).select(*RESULT_COLUMNS)


def nearby_rejects(pages: DataFrame) -> DataFrame:
    """OK pages whose results do not parse as a JSON array."""
    return R.nearby_page_status(pages).filter("rejected").select(
        "request_id", "search_type", "center_no", "page_no", F.col("results").alias("raw")
    )


def results_by_type(pages: DataFrame) -> DataFrame:
    """Per search type with results: result rows, distinct places, readable
    and rejected pages."""
    status = R.nearby_page_status(pages)
    page_counts = status.groupBy("search_type").agg(
        F.count_if("readable").alias("n_pages"), F.count_if("rejected").alias("n_rejected")
    )
    flat = R.flatten_nearby_results(pages)
    result_counts = flat.groupBy("search_type").agg(
        F.count(F.lit(1)).alias("n_results"), F.count_distinct("place_id").alias("n_places")
    )
    return result_counts.join(page_counts, "search_type", "left").select(
        "search_type", "n_results", "n_places", "n_pages", "n_rejected"
    )


def dedupe_nearby_results(pages: DataFrame) -> DataFrame:
    """One record per distinct place_id from its latest sighting.

    Latest means highest fetched_at, then highest request_id, then lowest
    pos; one aggregation with ``max_by`` keeps it, with hit counts and the
    (at most nine) search types that returned the place.
    """
    flat = R.flatten_nearby_results(pages).filter(F.col("place_id").isNotNull())
    order = F.struct("fetched_at", "request_id", (-F.col("pos")).alias("neg_pos"))
    rec = F.struct("name", "lat", "lng", "rating", "user_ratings_total")
    return flat.groupBy("place_id").agg(
        F.max_by(rec, order).alias("r"),
        F.count(F.lit(1)).alias("n_hits"),
        F.sort_array(F.collect_set("search_type")).alias("search_types"),
    ).select("place_id", "r.*", "n_hits", "search_types")


def search_coverage_gaps(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Planned (search_type, center_no) pairs without a usable first answer.

    Answered means a first page that is OK with parseable results, or a
    ZERO_RESULTS answer. ``n_attempts`` counts every saved page of the pair.
    """
    status = R.nearby_page_status(pages)
    answered = (F.col("page_no") == 1) & F.col("readable") | (F.col("status") == "ZERO_RESULTS")
    per_pair = status.groupBy("search_type", "center_no").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.coalesce(answered, F.lit(False)).cast("int")).alias("_answered"),
    )
    plan = search_coverage(spark).select("search_type", "center_no")
    joined = plan.join(per_pair, ["search_type", "center_no"], "left")
    return joined.filter(F.coalesce(F.col("_answered"), F.lit(0)) == 0).select(
        "search_type", "center_no",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
    )


def saturated_searches(pages: DataFrame) -> DataFrame:
    """Pairs whose readable last page holds a full page of results, with the
    distinct places over all their readable pages."""
    status = R.nearby_page_status(pages).filter("readable")
    full = (F.col("page_no") == LAST_PAGE) & (F.size("results_list") == PAGE_SIZE)
    saturated = (
        status.groupBy("search_type", "center_no")
        .agg(F.max(full.cast("int")).alias("_sat"))
        .filter(F.col("_sat") == 1)
        .select("search_type", "center_no")
    )
    flat = R.flatten_nearby_results(pages)
    places = flat.groupBy("search_type", "center_no").agg(
        F.count_distinct("place_id").alias("n_places")
    )
    return saturated.join(places, ["search_type", "center_no"], "left").select(
        "search_type", "center_no", F.coalesce("n_places", F.lit(0)).alias("n_places")
    )


def venues_near_mesh_points(spark: SparkSession, venues: DataFrame,
                            radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Per mesh point, distinct venue ids with a row strictly within the radius.

    Venue rows at one point with one id collapse first; the mesh points are
    exploded to the cells their radius touches and joined to the venues' cells.
    """
    mesh = search_mesh(spark)
    pts = venues.select("id", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng")) \
        .filter(spatial.has_point("r_lat", "r_lng")).distinct()
    pairs = spatial.pairs_within(mesh, pts, radius_km)
    counts = pairs.groupBy("center_no").agg(F.count_distinct("id").alias("_n"))
    return mesh.select("center_no").join(counts, "center_no", "left").select(
        "center_no", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_venues")
    )


# Search types of food venues, and what is counted around them.
FOOD_TYPES = ["bar", "restaurant", "cafe", "bakery", "meal_takeaway"]
NEIGHBOUR_COUNTS = {
    "n_nearest_museums": "museum", "n_nearest_art_galleries": "art_gallery",
    "n_nearest_shopping_malls": "shopping_mall", "n_nearest_tourist_attractions": "tourist_attraction",
}
NEIGHBOUR_RADIUS_KM = 1.0


def raw_food_venues(found: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """Food venues among the places ``found`` by the crawl, with their surroundings.

    ``found`` is what :func:`dedupe_nearby_results` returns, ``stations`` has
    ``station``, ``lat`` and ``lng``. Adds the nearest station as ``['Name']`` (ties:
    the first by code point) with its distance, whether the venue sells
    takeaway, and how many other places closer than ``radius_km`` are museums,
    galleries, malls and attractions or have the same search types. Without
    coordinates counts are 0 and the station is ``[]``.
    """
    found = stored(found, "found-places")
    food = found.where(F.arrays_overlap("search_types", F.array(*map(F.lit, FOOD_TYPES))))
    same = "n_nearest_same_establishments"
    kinds = found.where(F.arrays_overlap("search_types", F.array(*map(F.lit, NEIGHBOUR_COUNTS.values())))).groupBy("lat", "lng").agg(
        *(F.count_if(F.array_contains("search_types", kind)).alias(name) for name, kind in NEIGHBOUR_COUNTS.items())
    )
    counts = spatial.sums_within(food, kinds, radius_km, list(NEIGHBOUR_COUNTS))
    alike = found.groupBy("search_types", "lat", "lng").agg(F.count("*").alias(same))
    same_counts = spatial.sums_within(food, alike, radius_km, [same], keys=["search_types"])
    station = nearest_points(food, stations, "station").withColumnsRenamed(
        {"near_id": "station", "near_km": "closest_metro_km"}
    )

    def others(name: str, itself) -> Column:
        """The count without the venue, which lies at its own point."""
        return F.coalesce(F.col(name) - itself.cast("long"), F.lit(0)).cast("long").alias(name)

    counted = food.join(counts, ["lat", "lng"], "left").join(same_counts, ["search_types", "lat", "lng"], "left")
    return counted.join(station, ["lat", "lng"], "left").select(
        "place_id", "name", "lat", "lng", "rating", "user_ratings_total",
        F.coalesce(F.concat(F.lit("['"), "station", F.lit("']")), F.lit("[]")).alias("closest_metro"),
        "closest_metro_km",
        *(others(name, F.array_contains("search_types", kind)) for name, kind in NEIGHBOUR_COUNTS.items()),
        others(same, F.lit(1)),
        F.array_contains("search_types", "meal_takeaway").cast("long").alias("opportunity_take_away"),
    )
