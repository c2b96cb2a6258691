"""Where venues crowd together: density-based groups of any shape and length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.operators.links import knot_cell, near_groups
from urbanscope.operators.spatial import cell_of, has_point, pairs_within, sums_within
from urbanscope.session import stored

# Venues closer than this are neighbours, in km; with so many a venue is in the thick of it.
NEIGHBOUR_KM = 0.1
CORE_NEIGHBOURS = 4


def venue_hotspots(venues: DataFrame, radius_km: float = NEIGHBOUR_KM, core: int = CORE_NEIGHBOURS) -> DataFrame:
    """Per distinct ``id`` its ``lat``, ``lng``, ``role`` and ``hotspot_id``.

    A ``core`` venue has at least ``core`` others closer than ``radius_km``. Chains
    of neighbouring core venues are one hotspot, named by their lowest id. An
    ``edge`` venue has too few neighbours but a core one among them, and belongs
    to the hotspot of the nearest (of equally near ones the lowest id). All
    others are ``alone``, as are venues without coordinates. An id with several
    rows stands at its southernmost, then westernmost point.

    Where more than ``core`` venues share a cell so small that all in it are
    neighbours, they are core without comparing any. Only the others count
    their neighbours, so crowded streets cost no more than their venues.
    """
    placed = stored(venues.groupBy("id").agg(
        F.coalesce(F.min(F.when(has_point("lat", "lng"), F.struct("lat", "lng"))), F.min(F.struct("lat", "lng"))).alias("p")
    ).select("id", "p.*"), "placed-venues")
    cy, cx = cell_of(F.col("lat"), F.col("lng"), knot_cell(radius_km))
    points = placed.where(has_point("lat", "lng")).groupBy("lat", "lng").agg(
        F.min("id").alias("head"), F.count("*").alias("n")
    ).withColumns({"cy": cy, "cx": cx})
    cells = points.groupBy("cy", "cx").agg(F.sum("n").alias("in_cell"))
    points = stored(points.join(cells.hint("merge"), ["cy", "cx"]).drop("cy", "cx"), "venue-points")
    # A venue counts among its own neighbours here.
    around = sums_within(points.where(F.col("in_cell") <= core), points.select("lat", "lng", "n"), radius_km, ["n"])
    counted = stored(points.drop("n").join(around.hint("merge"), ["lat", "lng"], "left").select(
        "head", "lat", "lng", ((F.col("in_cell") > core) | (F.col("n") > core)).alias("core")
    ), "counted-points")
    cores = counted.where("core").select("head", "lat", "lng")
    named = stored(near_groups(cores, "head", radius_km).withColumnRenamed("group_id", "hotspot_id"), "hotspot-points")
    nearest = pairs_within(
        counted.where("NOT coalesce(core, false)").select("head", "lat", "lng"),
        cores.select(F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"), F.col("head").alias("other")), radius_km,
    ).groupBy("head").agg(F.min(F.struct("dist_km", "other")).alias("c")).select(F.col("head").alias("at"), F.col("c.other").alias("head"))
    roles = named.select("head", "hotspot_id", F.lit("core").alias("role")).union(
        nearest.join(named, "head").select("at", "hotspot_id", F.lit("edge"))
    )
    found = points.join(roles, "head").select("lat", "lng", "role", "hotspot_id")
    return placed.join(found, ["lat", "lng"], "left").select(
        "id", "lat", "lng", F.coalesce("role", F.lit("alone")).alias("role"), "hotspot_id"
    )


def hotspot_report(hotspots: DataFrame) -> DataFrame:
    """Per hotspot its centre and ``n_venues``, those at the edge included."""
    return hotspots.where("hotspot_id IS NOT NULL").groupBy("hotspot_id").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count("*").alias("n_venues")
    )
