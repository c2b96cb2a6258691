"""Catalogue place list: normalised names, station and landmark distances,
similar places nearby, category counts around query points.

The place list is one row per listed place with ``list_pos`` (its position in
the saved list), ``id``, ``title``, ``categories`` (slugs in listed order),
``coords`` (``lat``, ``lon``), ``subway`` (comma-separated station names),
``favorites_count`` and ``comments_count``. "First" always means the lowest
``list_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.functions.categories import remap_categories
from urbanscope.functions.geo import geodesic_km
from urbanscope.operators import spatial
from urbanscope.operators.links import near_groups
from urbanscope.session import stored

# Title under which the catalogue lists a metro station: prefix + name + suffix.
STATION_TITLE_PREFIX = "станция метро «"
STATION_TITLE_SUFFIX = "»"
# Landmark used for the landmark distance, lower-cased.
DEFAULT_LANDMARK = "казанский собор"
# Radius of the similar-places count, in km.
SIMILAR_RADIUS_KM = 1.0


def flatten_coords(places: DataFrame) -> DataFrame:
    """Lift ``coords.lat`` and ``coords.lon`` into ``lat`` and ``lng``."""
    return places.withColumn("lat", F.col("coords.lat")).withColumn("lng", F.col("coords.lon"))


def drop_uncategorised(places: DataFrame) -> DataFrame:
    """Keep places whose category list has at least one element."""
    return places.filter(F.coalesce(F.size("categories") > 0, F.lit(False)))


def places_without_station(places: DataFrame) -> DataFrame:
    """Places whose ``subway`` is exactly the empty string."""
    return places.filter(F.col("subway") == "")


def normalise_names(places: DataFrame) -> DataFrame:
    """Lower-case ``title``; cut ``subway`` before its first comma and lower-case it."""
    return places.withColumn("title", F.lower("title")).withColumn(
        "subway", F.lower(F.substring_index("subway", ",", 1))
    )


def with_category_key(places: DataFrame, out: str = "category_key") -> DataFrame:
    """Categories joined by ``', '`` in list order; null list gives null."""
    return places.withColumn(out, F.array_join("categories", ", "))


def station_title(subway_col) -> F.Column:
    return F.concat(F.lit(STATION_TITLE_PREFIX), subway_col, F.lit(STATION_TITLE_SUFFIX))


def distance_to_station(places: DataFrame, out: str = "distance_to_subway_km") -> DataFrame:
    """Distance to the first row titled as the row's (normalised) station.

    Station rows are found by title and reduced to the first per title with
    ``min_by`` (a map-side combined aggregate), then joined on the title; the
    table of stations is small and is broadcast by adaptive execution when its
    measured size allows. Expects normalised names and flat coordinates.
    """
    stations = (
        places.filter(F.col("title").startswith(STATION_TITLE_PREFIX))
        .groupBy("title")
        .agg(F.min_by(F.struct(F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
                      "list_pos").alias("_s"))
        .select(F.col("title").alias("_station_title"), "_s.s_lat", "_s.s_lng")
    )
    keyed = places.withColumn("_station_title", station_title(F.col("subway")))
    joined = keyed.join(stations, "_station_title", "left")
    return joined.withColumn(
        out, geodesic_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    ).drop("_station_title", "s_lat", "s_lng")


def distance_to_landmark(places: DataFrame, landmark: str = DEFAULT_LANDMARK,
                         out: str = "distance_to_landmark_km") -> DataFrame:
    """Distance to the first row whose lower-cased title equals ``landmark``.

    The landmark is one row from a global ``min_by``: each task keeps one
    candidate, so the aggregate is a single row however large the input. Its
    coordinates enter the plan as constants; no landmark gives null distances.
    """
    mark = (
        places.filter(F.lower("title") == landmark)
        .agg(F.min_by(F.struct("lat", "lng"), "list_pos").alias("m"))
        .first()["m"]
    )
    m_lat, m_lng = (mark["lat"], mark["lng"]) if mark is not None else (None, None)
    return places.withColumn(
        out, geodesic_km(F.col("lat"), F.col("lng"), F.lit(m_lat).cast("double"),
                         F.lit(m_lng).cast("double"))
    )


def similar_places_nearby(places: DataFrame, radius_km: float = SIMILAR_RADIUS_KM,
                          out: str = "similar_nearby") -> DataFrame:
    """Per row, the other rows with an equal ``category_key`` at 0 < d < radius.

    Rows at one point with one key become a single weighted point, the total
    within the radius is taken between weighted points, and what lies beside
    the point itself is joined back on (key, point). Rows without coordinates
    count 0.
    """
    spot = ["category_key", "lat", "lng"]
    pts = stored(spatial.weighted_points(places.filter(F.col("category_key").isNotNull()), ["category_key"]), "similar-places")
    around = spatial.sums_within(pts, pts, radius_km, ["w"], keys=["category_key"])
    counts = around.withColumnRenamed("w", "_around").join(pts, spot).select(*spot, (F.col("_around") - F.col("w")).alias("_n"))
    joined = places.join(counts, ["category_key", "lat", "lng"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop("_n")


def category_count_nearby(points: DataFrame, places: DataFrame, cell_km: float = 1.0,
                          out: str = "n_places") -> DataFrame:
    """Per query point, (place row, category element) pairs of the point's
    category strictly within the point's ``radius_km``; zero included.

    Places are exploded to one row per category element (a category listed
    twice counts twice) and merged into weighted points per (category, point).
    Each query point is exploded to the grid cells its own radius touches, so
    radii may differ per point.
    """
    elements = flatten_coords(places).select(
        F.explode("categories").alias("category"), "lat", "lng"
    )
    weighted = spatial.weighted_points(elements, ["category"]).select(
        "category", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"), "w"
    )
    cell = spatial.default_cell_deg(cell_km)
    pairs = spatial.pairs_within(
        points.select("point_id", "category", "lat", "lng", "radius_km"), weighted,
        "radius_km", keys=["category"], cell_deg=cell,
    )
    counts = pairs.groupBy("point_id").agg(F.sum("w").alias("_n"))
    return points.select("point_id").join(counts, "point_id", "left").select(
        "point_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(out)
    )


def radius_split(df: DataFrame, centre: tuple[float, float], radius_km: float,
                 lat: str = "lat", lng: str = "lng", dist: str = "distance_km",
                 side: str = "side") -> DataFrame:
    """Label rows ``within`` (distance < radius) or ``out_of`` (all others,
    null coordinates included)."""
    d = geodesic_km(F.col(lat), F.col(lng), centre[0], centre[1])
    return df.withColumn(dist, d).withColumn(
        side,
        F.when(F.col(dist) < F.lit(float(radius_km)), F.lit("within")).otherwise(F.lit("out_of")),
    )


def enrich_place_list(places: DataFrame, landmark: str = DEFAULT_LANDMARK) -> DataFrame:
    """Categorised places with normalised names, coordinates, station and
    landmark distances, category key and similar-places count."""
    df = flatten_coords(drop_uncategorised(places))
    df = normalise_names(df)
    df = distance_to_station(df)
    df = distance_to_landmark(df, landmark)
    df = with_category_key(df)
    df = similar_places_nearby(df)
    return df.select(
        "list_pos", "id", "title", "subway", "lat", "lng", "distance_to_subway_km",
        "distance_to_landmark_km", "category_key", "similar_nearby",
    )


def places_per_station(places: DataFrame) -> DataFrame:
    """Per non-empty normalised station: places naming it, how many of them
    have a distance, and their mean distance to the station."""
    df = distance_to_station(normalise_names(flatten_coords(drop_uncategorised(places))))
    return (
        df.filter(F.col("subway").isNotNull() & (F.col("subway") != ""))
        .groupBy("subway")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.count("distance_to_subway_km").alias("n_located"),
            F.avg("distance_to_subway_km").alias("avg_distance_km"),
        )
    )


def metro_stations(places: DataFrame) -> DataFrame:
    """The listed metro stations with coordinates: ``station``, ``lat``, ``lng``.

    A station is a distinct lower-cased title of the station form. Its first
    row gives its coordinates and its name as written there. Interchange
    stations stay separate.
    """
    title = F.lower("title")
    named = places.where(title.startswith(STATION_TITLE_PREFIX) & title.endswith(STATION_TITLE_SUFFIX))
    first = named.groupBy(title.alias("key")).agg(F.min_by(F.struct("title", "coords"), "list_pos").alias("s"))
    ends = len(STATION_TITLE_PREFIX), len(STATION_TITLE_PREFIX) + len(STATION_TITLE_SUFFIX)
    return first.select(
        F.substring("s.title", F.lit(ends[0] + 1), F.length("s.title") - ends[1]).alias("station"),
        F.col("s.coords.lat").alias("lat"), F.col("s.coords.lon").alias("lng"),
    ).where(spatial.has_point("lat", "lng"))


# Places with equal titles that are closer than this are one place, in km.
SAME_PLACE_KM = 0.5


def duplicate_places(places: DataFrame, radius_km: float = SAME_PLACE_KM) -> DataFrame:
    """Per distinct id its ``group_id`` and ``group_size``: places listed under several ids.

    Ids match when their titles are equal but for case and outer spaces and
    they lie closer than ``radius_km``; chains of matches form one group, named
    by its lowest id. An id listed twice counts as its first row. Ids without
    coordinates, or without a match, are groups of their own.
    """
    first = places.groupBy("id").agg(F.min_by(F.struct("title", "coords"), "list_pos").alias("p"))
    listed = stored(first.select(
        "id", F.trim(F.lower("p.title")).alias("name"), F.col("p.coords.lat").alias("lat"), F.col("p.coords.lon").alias("lng")
    ), "listed-places")
    groups = near_groups(listed.where("name IS NOT NULL"), "id", radius_km, keys=["name"])
    found = listed.select("id").join(groups.hint("merge"), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return found.join(sizes.hint("merge"), "group_id").select("id", "group_id", "group_size")


def station_catchment_overlap(venues: DataFrame, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per pair of stations, ``n_venues``: venues closer than ``radius_km`` to both.

    ``stations`` comes from :func:`metro_stations`. Each crawled point lists its
    stations, and only stations that share a point are paired. A venue with
    several rows counts once per pair; pairs without venues give no row.
    """
    points = venues.select("lat", "lng").distinct()
    near = spatial.pairs_within(
        points, stations.select("station", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng")), radius_km
    ).groupBy("lat", "lng").agg(F.sort_array(F.collect_set("station")).alias("names"))
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("station_a"), b.alias("station_b"))
    )))
    shared = near.where(F.size("names") > 1).select("lat", "lng", F.inline(pairs))
    return (
        venues.select("id", "lat", "lng").distinct().join(shared, ["lat", "lng"])
        .groupBy("station_a", "station_b").agg(F.count_distinct("id").alias("n_venues"))
    )


def enrich_cities(cities: dict[str, DataFrame]) -> DataFrame:
    """The enriched places of several catalogues as one table with their ``city``.

    An id listed twice counts as its first row. Every city is enriched on its
    own, since stations of two cities may share a name.
    """
    tables = []
    for city, places in cities.items():
        first = places.groupBy("id").agg(
            F.min_by(F.struct(*[c for c in places.columns if c != "id"]), "list_pos").alias("p")
        ).select("id", "p.*")
        tables.append(enrich_place_list(first).withColumn("city", F.lit(city)))
    together = tables[0]
    for table in tables[1:]:
        together = together.unionByName(table)
    return together


def compare_cities(enriched: DataFrame) -> DataFrame:
    """Per city and target category: places, mean distance to their station, mean similar places nearby.

    ``enriched`` comes from :func:`enrich_cities`. A place counts once in every
    target category that one of its slugs belongs to.
    """
    slugs = F.split("category_key", ", ")
    return enriched.withColumn("category", F.explode(remap_categories(slugs))).groupBy("city", "category").agg(
        F.count("*").alias("n_places"), F.avg("distance_to_subway_km").alias("avg_station_km"),
        F.avg("similar_nearby").alias("avg_similar_nearby"),
    )
