"""Nearest-neighbour join: the closest point of another table, at any distance.

A join within a radius needs a radius. This one goes down a pyramid of grid
cells instead, from cells as wide as a continent to cells as wide as a house:

1. Every occupied cell of every level knows the box its points fill.
2. A query point starts with the widest cells. Of those it keeps the ones that
   may hold its nearest point: none may be surely farther than another is near.
3. It goes on with the occupied cells inside, and compares points in the last.

So a query point meets few cells on each level and few points at the end,
whether its nearest neighbour is next door or in another country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.functions.geo import geodesic_km
from urbanscope.operators.spatial import has_point
from urbanscope.session import stored

# Levels of cells, each with 8 x 8 cells in one of the level above.
LEVELS = 6
SPLIT = 8
# No degree of latitude or longitude is longer than this, in km.
KM_PER_DEG_MAX = 111.7
# Cells are pruned by distances on a sphere, which are within 0.6% of the geodesic.
SPHERE_KM = 6371.0
SLACK = 0.01


def _sphere_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    north, east = (F.sin(F.radians(F.col(b) - F.col(a)) / 2) for a, b in ((lat, other_lat), (lng, other_lng)))
    half = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return 2 * SPHERE_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(lat: Column, lng: Column, level: int) -> tuple[Column, Column]:
    width = 180 / SPLIT**level
    return F.floor((lat + 90) / width), F.floor((lng + 180) / width)


def cell_pyramid(points: DataFrame, keys: list[str]) -> DataFrame:
    """The occupied cells of all levels: ``level``, the cell ``cy``, ``cx``, the cell
    above it ``py``, ``px``, the middle of the box that its points fill, and how
    far (km) a point can be from there."""
    cells = F.array(*(
        F.struct(F.lit(level).alias("level"), y.alias("cy"), x.alias("cx"))
        for level in range(1, LEVELS + 1) for y, x in [_cell(F.col("lat"), F.col("lng"), level)]
    ))
    boxes = points.select(*keys, "lat", "lng", F.inline(cells)).groupBy(*keys, "level", "cy", "cx").agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"),
        F.min("lng").alias("west"), F.max("lng").alias("east"),
    )
    top = F.col("level") == 1
    return boxes.select(
        *keys, "level", "cy", "cx",
        F.when(top, 0).otherwise(F.floor(F.col("cy") / SPLIT)).alias("py"),
        F.when(top, 0).otherwise(F.floor(F.col("cx") / SPLIT)).alias("px"),
        ((F.col("south") + F.col("north")) / 2).alias("mid_lat"),
        ((F.col("west") + F.col("east")) / 2).alias("mid_lng"),
        (KM_PER_DEG_MAX / 2 * (F.col("north") - F.col("south") + F.col("east") - F.col("west"))).alias("reach"),
    )


def nearest_points(queries: DataFrame, points: DataFrame, point_id: str,
                   keys: list[str] | None = None) -> DataFrame:
    """For each distinct (``keys``, ``lat``, ``lng``) of ``queries``, the nearest of ``points``.

    Both tables hold ``lat``, ``lng`` and the equality ``keys``. Adds ``near_id``
    (``point_id`` of the nearest point; of equally near ones the lowest) and
    ``near_km``. Points without coordinates are never found; a query point that
    has none, or whose keys no point has, gives no row. A point at the query
    point itself is the nearest, at distance 0.
    """
    keys = list(keys or [])
    query = [*keys, "lat", "lng"]
    known = stored(
        points.where(has_point("lat", "lng")).groupBy(*query).agg(F.min(point_id).alias("near_id"))
        .withColumnsRenamed({"lat": "near_lat", "lng": "near_lng"}), "nearest-points",
    )
    pyramid = stored(
        cell_pyramid(known.withColumnsRenamed({"near_lat": "lat", "near_lng": "lng"}), keys), "nearest-cells"
    )
    open_cells = queries.where(has_point("lat", "lng")).select(*query).distinct().select(
        "*", F.lit(0).cast("long").alias("py"), F.lit(0).cast("long").alias("px")
    )
    for level in range(1, LEVELS + 1):
        inside = pyramid.where(F.col("level") == level).drop("level")
        away = _sphere_km("lat", "lng", "mid_lat", "mid_lng")
        open_cells = (
            open_cells.join(inside, [*keys, "py", "px"]).withColumn("away", away)
            .withColumn("surely", F.min(F.col("away") * (1 + SLACK) + F.col("reach")).over(Window.partitionBy(*query)))
            .where(F.col("away") * (1 - SLACK) - F.col("reach") <= F.col("surely"))
            .select(*query, F.col("cy").alias("py"), F.col("cx").alias("px"))
        )
    y, x = _cell(F.col("near_lat"), F.col("near_lng"), LEVELS)
    found = open_cells.join(known.withColumn("py", y).withColumn("px", x), [*keys, "py", "px"]).withColumn(
        "near_km", geodesic_km("lat", "lng", "near_lat", "near_lng")
    )
    return found.groupBy(*query).agg(F.min(F.struct("near_km", "near_id")).alias("n")).select(
        *query, "n.near_id", "n.near_km"
    )
