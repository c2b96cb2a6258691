"""Groups of near points and pairs of alike names, found without comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from urbanscope.operators.links import near_groups
from urbanscope.operators.matching import alike_names
from urbanscope.operators.nearby import raw_food_venues


def test_near_groups_of_a_crowd_a_chain_and_a_gap(spark):
    # Made-up points: 200 in one street corner, a chain with steps of 89 m, and one 111 m beyond it.
    rows = [(n, "a", 60 + n % 20 * 1e-5, 30 + n // 20 * 1e-5) for n in range(200)]
    rows += [(300 - n, "a", 59 + n * 0.0008, 30.0) for n in range(50)] + [(400, "a", 59.0402, 30.0), (401, "b", 59.0, 30.0)]
    df = spark.createDataFrame(rows, "id long, name string, lat double, lng double")
    got = {r["id"]: r["group_id"] for r in near_groups(df, "id", 0.1, ["name"]).collect()}
    want = {n: 0 for n in range(200)} | {300 - n: 251 for n in range(50)} | {400: 400, 401: 401}
    assert got == want


def test_alike_names_equal_all_pairs(spark):
    rng = random.Random(8)
    words = ["кафе", "ресторан", "маяк", "бар", "сад", "x", ""]  # made-up names with slips
    names = {"".join(rng.choice(words) for _ in range(3)) for _ in range(60)}
    slips = {n[:i] + rng.choice("абв") + n[i + rng.randrange(2):] for n in names for i in [rng.randrange(len(n) + 1)]}
    left = spark.createDataFrame([(n,) for n in names if n], "place_key string")
    right = spark.createDataFrame([(n,) for n in slips | names if n], "venue_key string")
    longer = F.greatest(F.length("place_key"), F.length("venue_key"))
    edits = F.levenshtein("place_key", "venue_key")
    want = left.crossJoin(right).withColumn("edits", edits).where(F.col("edits") * 5 <= longer)
    assert sorted(alike_names(left, right).collect()) == sorted(want.collect())


def test_crowded_food_venues_count_all_neighbours(spark):
    # Made-up venues: 400 bars within 50 m, every fourth also a museum.
    rows = [(f"p{n:03}", "bar", 60 + n * 1e-6, 30.0, 4.0, n, ["bar", "museum"] if n % 4 == 0 else ["bar"]) for n in range(400)]
    found = spark.createDataFrame(
        rows, "place_id string, name string, lat double, lng double, rating double, user_ratings_total long, search_types array<string>"
    )
    stations = spark.createDataFrame([("Невский", 60.0, 30.0)], "station string, lat double, lng double")
    got = raw_food_venues(found, stations).groupBy("n_nearest_museums", "n_nearest_same_establishments").count().collect()
    assert {tuple(r) for r in got} == {(99, 99, 100), (100, 299, 300)}
