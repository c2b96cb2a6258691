"""Groups of ids that are connected by links, or of points by short steps, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.operators.spatial import (
    KM_PER_DEG_MAX, cell_of, has_point, pairs_within, straight_within, with_xyz,
)
from urbanscope.session import stored


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``id`` and ``group_id``, the lowest id connected to it, for all linked ids.

    Every round replaces each id by the first, in an order shuffled anew, of itself
    and its neighbours, and goes on with the links between those. So few ids are
    left after a few rounds, however long the chains. Each round is written out;
    a lost executor never repeats earlier ones. No side of a join is broadcast,
    since short files can hold very many links.
    """
    both = links.select(F.col(left).alias("id"), F.col(right).alias("other"))
    both = stored(both.union(both.select("other", "id")).where("id != other").distinct(), "links")
    rounds = []
    while not rounds or not both.isEmpty():
        def place(c: str):
            return F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("place"), F.col(c).alias("id"))

        picks = stored(both.groupBy("id").agg(F.min(place("other")).alias("first")).select(
            "id", F.least("first", place("id"))["id"].alias("pick")
        ), "groups")
        rounds.append(picks)
        ends = picks.withColumnsRenamed({"id": "other", "pick": "other_pick"})
        both = stored(both.join(picks.hint("merge"), "id").join(ends.hint("merge"), "other").where("pick != other_pick").select(
            F.col("pick").alias("id"), F.col("other_pick").alias("other")
        ).distinct(), "links")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("id").alias("pick"), F.col("pick").alias("last"))
        found = rounds.pop().join(later.hint("merge"), "pick", "left").select("id", F.coalesce("last", "pick").alias("pick"))
    found = stored(found, "groups")
    lowest = found.groupBy("pick").agg(F.min("id").alias("group_id"))
    return found.join(lowest.hint("merge"), "pick").select("id", "group_id")


def knot_cell(radius_km: float) -> tuple[float, float]:
    """Size in degrees of cells so small that all points in one are closer than ``radius_km``."""
    side = 0.99 * radius_km / KM_PER_DEG_MAX / 2**0.5
    return side, side


def near_groups(points: DataFrame, point_id: str, radius_km: float, keys: list[str] | None = None) -> DataFrame:
    """``point_id`` and ``group_id`` of points linked by steps shorter than ``radius_km``.

    Only points with equal ``keys`` are linked. A group is named by its lowest id;
    points without coordinates are left out. All points of a small cell are one
    knot. Knots are linked through one point of each first. Only for neighbouring
    knots that this leaves in different groups are all points compared, so a
    crowded area costs no more than its points.
    """
    keys = list(keys or [])
    cell = knot_cell(radius_km)
    cy, cx = cell_of(F.col("lat"), F.col("lng"), cell)
    placed = points.where(has_point("lat", "lng")).select(*keys, F.col(point_id).alias("point"), "lat", "lng", cy.alias("cy"), cx.alias("cx"))
    middle = F.abs(F.col("lat") / cell[0] - F.col("cy") - 0.5) + F.abs(F.pmod(F.col("lng") / cell[1], F.lit(1.0)) - 0.5)
    knots = placed.groupBy(*keys, "cy", "cx").agg(
        F.min("point").alias("knot"), F.min_by(F.struct("lat", "lng"), F.struct(middle, "point")).alias("p")
    )
    placed = stored(placed.join(knots.drop("p").hint("merge"), [*keys, "cy", "cx"]).select("point", "knot", "lat", "lng"), "placed-points")
    knots = stored(knots.select(*keys, "knot", "p.*"), "knots")

    def others(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"knot": "other", "lat": "r_lat", "lng": "r_lng", "group_id": "other_group"})

    # Two knots with near points have their middle points within three steps.
    pairs = pairs_within(knots, others(knots), 3 * radius_km, keys, out=None).where("knot < other")
    pairs = stored(with_xyz(with_xyz(pairs, "lat", "lng", "l"), "r_lat", "r_lng", "r").select(
        "knot", "other", straight_within(radius_km, "l", "r").alias("linked")
    ), "near-knots")
    sure = connected_groups(pairs.where("linked"), "knot", "other")
    groups = stored(knots.select("knot").join(sure.withColumnRenamed("id", "knot").hint("merge"), "knot", "left").select(
        "knot", F.coalesce("group_id", "knot").alias("group_id")
    ), "knot-groups")
    apart = pairs.where("NOT linked").join(groups.hint("merge"), "knot").join(others(groups).hint("merge"), "other").where("group_id != other_group")
    ends = with_xyz(placed, "lat", "lng", "l").select("knot", "lx", "ly", "lz")
    other_ends = with_xyz(placed, "lat", "lng", "r").select(F.col("knot").alias("other"), "rx", "ry", "rz")
    late = apart.join(ends.hint("merge"), "knot").join(other_ends.hint("merge"), "other").where(straight_within(radius_km, "l", "r"))
    joined = connected_groups(late.select("group_id", "other_group").distinct(), "group_id", "other_group").select(
        F.col("id").alias("group_id"), F.col("group_id").alias("joined")
    )
    named = groups.join(joined.hint("merge"), "group_id", "left").select("knot", F.coalesce("joined", "group_id").alias("group_id"))
    return placed.join(named.hint("merge"), "knot").select(F.col("point").alias(point_id), "group_id")
