"""When and where to go: places that are open, and the nearest of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.functions.categories import TAXONOMY
from urbanscope.functions.hours import is_open
from urbanscope.operators.nearest import nearest_points


def opening_hours_coverage(timetables: DataFrame) -> DataFrame:
    """Per ``weekday`` (0 Monday) and full ``hour``, ``n_open``: the places open then.

    ``timetables`` has a ``timetable_id``, its ``open_hours`` and the ``count`` of places
    with it, so what is listed per hour grows with the variety of timetables,
    not with the number of places. Always 168 rows.
    """
    days = timetables.select("timetable_id", "count", F.explode("open_hours").alias("key", "hours")).select(
        "timetable_id", "count", F.col("key").cast("int").alias("day"),
        F.get("hours", F.lit(0)).alias("start"), F.get("hours", F.lit(1)).alias("end"),
    )
    # Hours that run past midnight go on into the following day.
    late = F.col("start") >= F.col("end")
    stretches = days.select("timetable_id", "count", F.inline(F.array(
        F.struct(F.col("day").alias("weekday"), F.col("start").alias("first"),
                 F.when(late, 2400).otherwise(F.col("end")).alias("after")),
        F.struct(((F.col("day") + 1) % 7).alias("weekday"), F.lit(0).alias("first"),
                 F.when(late, F.col("end")).otherwise(0).alias("after")),
    )))
    begin = F.ceil(F.col("first") / 100).cast("int")
    stop = F.least(F.ceil(F.col("after") / 100).cast("int"), F.lit(24))
    listed = stretches.where(begin < stop).select(
        "timetable_id", "count", "weekday", F.explode(F.sequence(begin, stop - 1)).alias("hour")
    )
    # Late hours may overlap those of the following day.
    counts = listed.distinct().groupBy("weekday", "hour").agg(F.sum("count").alias("n_open"))
    hours = timetables.sparkSession.range(7 * 24).select(
        F.floor(F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return hours.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("n_open", F.lit(0)).alias("n_open")
    )


def nearest_open_places(points: DataFrame, unified: DataFrame, weekday: int = 5,
                        clock: int = 1200) -> DataFrame:
    """Per query point and target category, the nearest place open at that time.

    Distances have no limit and cities do not matter. Returns ``point_id``,
    ``category``, ``place_id`` (of equally near places the lowest), ``distance_km``
    and ``duration``, the place's usual visit time. Categories without any open
    place, and points without coordinates, give no row.
    """
    places = unified.where(is_open("open_hours", weekday, clock)).select(
        F.col("id_KudaGo").alias("place_id"), "lat", "lng", "duration", F.explode("categories").alias("category")
    )
    wanted = points.select("point_id", "lat", "lng", F.explode(F.array(*map(F.lit, TAXONOMY))).alias("category"))
    near = nearest_points(wanted, places, "place_id", ["category"])
    durations = places.select("place_id", "duration").distinct()
    return (
        wanted.join(near, ["category", "lat", "lng"]).withColumnRenamed("near_id", "place_id")
        .join(durations, "place_id")
        .select("point_id", "category", "place_id", F.col("near_km").alias("distance_km"), "duration")
    )
