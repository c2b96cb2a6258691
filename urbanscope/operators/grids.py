"""Point grids: parallelogram grids from three corners, the nearby-search mesh
and the plan of search requests over it.

Grid nodes are generated on the executors from the grid definitions: each
grid row is exploded into its node rows by index arithmetic, so a large grid
is never built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.functions.geo import geodesic_km
from urbanscope.operators import spatial

# Nearby-search mesh: evenly spaced points over a box, both ends included,
# longitude varying fastest. Bounds are degrees.
MESH_LNG_RANGE = (30.122698, 30.707720)
MESH_LAT_RANGE = (59.811478, 60.101107)
MESH_LNG_POINTS = 34
MESH_LAT_POINTS = 33
# Search radius around each mesh point, km.
SEARCH_RADIUS_KM = 0.71
# Place types searched at every mesh point, in crawl order.
SEARCH_TYPES = [
    "bar", "art_gallery", "restaurant", "cafe", "bakery", "meal_takeaway", "museum",
    "shopping_mall", "tourist_attraction",
]


def _valid_grid(specs: DataFrame) -> DataFrame:
    return specs.filter(
        (F.col("x_tiles") > 0) & (F.col("y_tiles") > 0) & (F.size("corners") >= 3)
    )


def geo_grid(specs: DataFrame) -> DataFrame:
    """Nodes (x, y) of each grid: O + x (X - O) / x_tiles + y (Y - O) / y_tiles.

    Far edges are excluded (0 <= x < x_tiles, 0 <= y < y_tiles). Rows and then
    columns are exploded separately, so no array longer than one side is built.
    """
    o, xc, yc = (F.col("corners")[i] for i in range(3))
    g = _valid_grid(specs).select(
        "grid_id", "x_tiles", "y_tiles",
        o["lat"].alias("o_lat"), o["lng"].alias("o_lng"),
        ((xc["lat"] - o["lat"]) / F.col("x_tiles")).alias("dx_lat"),
        ((xc["lng"] - o["lng"]) / F.col("x_tiles")).alias("dx_lng"),
        ((yc["lat"] - o["lat"]) / F.col("y_tiles")).alias("dy_lat"),
        ((yc["lng"] - o["lng"]) / F.col("y_tiles")).alias("dy_lng"),
    )
    rows = g.withColumn("y", F.explode(F.sequence(F.lit(0), F.col("y_tiles") - 1)))
    nodes = rows.withColumn("x", F.explode(F.sequence(F.lit(0), F.col("x_tiles") - 1)))
    return nodes.select(
        "grid_id", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"),
        (F.col("y").cast("bigint") * F.col("x_tiles") + F.col("x")).alias("node_no"),
        (F.col("o_lat") + F.col("x") * F.col("dx_lat") + F.col("y") * F.col("dy_lat")).alias("lat"),
        (F.col("o_lng") + F.col("x") * F.col("dx_lng") + F.col("y") * F.col("dy_lng")).alias("lng"),
    )


def grid_summary(specs: DataFrame) -> DataFrame:
    """Per grid: centre (mean of X and Y), side lengths and tile steps in km."""
    o, xc, yc = (F.col("corners")[i] for i in range(3))
    side_x = geodesic_km(o["lat"], o["lng"], xc["lat"], xc["lng"])
    side_y = geodesic_km(o["lat"], o["lng"], yc["lat"], yc["lng"])
    g = specs.filter(F.size("corners") >= 3)
    return g.select(
        "grid_id",
        ((xc["lat"] + yc["lat"]) / 2).alias("center_lat"),
        ((xc["lng"] + yc["lng"]) / 2).alias("center_lng"),
        side_x.alias("side_x_km"),
        side_y.alias("side_y_km"),
    ).join(specs.select("grid_id", "x_tiles", "y_tiles"), "grid_id").select(
        "grid_id", "center_lat", "center_lng", "side_x_km", "side_y_km",
        F.when(F.col("x_tiles") > 0, F.col("side_x_km") / F.col("x_tiles")).alias("step_x_km"),
        F.when(F.col("y_tiles") > 0, F.col("side_y_km") / F.col("y_tiles")).alias("step_y_km"),
    )


def venues_per_grid_node(specs: DataFrame, venues: DataFrame) -> DataFrame:
    """Per grid node, ``n_venues``: distinct venue ids closer than half a tile step.

    ``radius_km`` is half the longer step of the grid. Grids whose radii are
    within a factor of two of each other share one distance join with cells of
    that size; there are few such sizes between a street and a continent.
    Without a radius (a corner lacks a coordinate) the count is 0.
    """
    steps = grid_summary(specs).select(
        "grid_id", F.when(
            F.col("step_x_km").isNotNull() & F.col("step_y_km").isNotNull(), F.greatest("step_x_km", "step_y_km") / 2
        ).alias("radius_km"),
    )
    nodes = geo_grid(specs).join(steps, "grid_id").select("grid_id", "node_no", "lat", "lng", "radius_km")
    points = venues.select("id", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng")).distinct()
    size = F.ceil(F.log2("radius_km"))
    sizes = [r["size"] for r in steps.where("radius_km > 0").select(size.alias("size")).distinct().collect()]
    result = nodes.select("grid_id", "node_no", "radius_km").withColumn("n_venues", F.lit(0).cast("long"))
    for power in sizes:
        near = spatial.pairs_within(nodes.where(size == power), points, "radius_km",
                                    cell_deg=spatial.default_cell_deg(2.0**power))
        counts = near.groupBy("grid_id", "node_no", "radius_km").agg(F.count_distinct("id").alias("n_venues"))
        result = result.union(counts)
    return result.groupBy("grid_id", "node_no", "radius_km").agg(F.max("n_venues").alias("n_venues"))


def _linspace(i, lo: float, hi: float, n: int):
    step = (hi - lo) / (n - 1)
    return F.when(i == n - 1, F.lit(hi)).otherwise(F.lit(lo) + i * F.lit(step))


def search_mesh(spark: SparkSession, lng_range=MESH_LNG_RANGE, lat_range=MESH_LAT_RANGE,
                n_lng: int = MESH_LNG_POINTS, n_lat: int = MESH_LAT_POINTS) -> DataFrame:
    """Mesh points ``center_no``, ``lat``, ``lng``; ``center_no = row * n_lng + col``."""
    ids = spark.range(n_lng * n_lat)
    col = F.col("id") % n_lng
    row = F.floor(F.col("id") / n_lng)
    return ids.select(
        F.col("id").cast("int").alias("center_no"),
        _linspace(row, lat_range[0], lat_range[1], n_lat).alias("lat"),
        _linspace(col, lng_range[0], lng_range[1], n_lng).alias("lng"),
    )


def search_coverage(spark: SparkSession, types: list[str] = SEARCH_TYPES,
                    radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Every planned request: search type x mesh point, with the radius."""
    mesh = search_mesh(spark)
    n = MESH_LNG_POINTS * MESH_LAT_POINTS
    plan = spark.range(n * len(types)).select(
        F.element_at(F.array(*[F.lit(t) for t in types]),
                     (F.floor(F.col("id") / n) + 1).cast("int")).alias("search_type"),
        (F.col("id") % n).cast("int").alias("center_no"),
    )
    return plan.join(mesh, "center_no").select(
        "search_type", "center_no", "lat", "lng", F.lit(radius_km).alias("radius_km")
    )
