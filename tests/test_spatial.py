"""Distances and radius joins: reference distances, edge cases, and the cell
join against a brute-force all-pairs join in DuckDB on random points."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanscope.functions.geo import geodesic_km, geodesic_sql
from urbanscope.operators import places as P

# (from, to, km, tolerance): reference geodesic distances on WGS-84
DISTANCES = [
    ((60, 30), (60, 30), 0.0, 0.0),
    ((60, 30), (60.01, 30), 1.114124, 1e-6),
    ((60, 30), (60, 30.01), 0.558000, 1e-6),
    ((60, 30), (60, 30.01795), 1.001610, 1e-6),
    ((59.934199, 30.324456), (59.9342802, 30.3350986), 0.595104, 1e-6),
    ((59.9342802, 30.3350986), (55.75222, 37.61556), 634.836496, 2e-3),
    ((40.6, -73.8), (51.6, -0.5), 5551.759400, 1e-5),
    ((0, 0), (90, 0), 10001.965729, 1e-5),
    ((0, -170), (0, 100), 10018.754171, 1e-5),
    ((-90, 0), (45, 120), 14986.910107, 1e-5),
]


def test_reference_distances(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1])) for a, b, _, _ in DISTANCES]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()]
    for (_, _, km, tol), g in zip(DISTANCES, got):
        assert abs(g - km) <= tol, (km, g)
    assert got[0] == 0.0
    assert got == [r[0] for r in df.select(geodesic_km("c", "d", "a", "b")).collect()]


def test_short_and_long_lines_agree(spark):
    # Along a meridian, the steps of a long line add up to the whole.
    df = spark.range(-80, 80).select(F.col("id").cast("double").alias("a"))
    steps = df.agg(F.sum(geodesic_km("a", 31.5, F.col("a") + 1, 31.5))).first()[0]
    whole = df.limit(1).select(geodesic_km(-80.0, 31.5, 80.0, 31.5)).first()[0]
    assert steps == pytest.approx(whole, rel=1e-9)


def _places(spark, rows):
    return spark.createDataFrame(rows, "id int, category_key string, lat double, lng double")


def test_similar_places_excludes_same_point(spark):
    # A and B at one point, C 558 m east, D with the same categories in another order
    df = _places(spark, [(1, "park, museums", 60.0, 30.0), (2, "park, museums", 60.0, 30.0),
                         (3, "park, museums", 60.0, 30.01), (4, "museums, park", 60.0, 30.005),
                         (5, None, 60.0, 30.0), (6, "park, museums", None, None)])
    got = {r["id"]: r["similar_nearby"] for r in P.similar_places_nearby(df).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 0, 5: 0, 6: 0}


def test_neighbours_across_the_date_line(spark):
    df = _places(spark, [(1, "park", 0.0, 179.999), (2, "park", 0.0, -179.999),
                         (3, "park", 0.0, 180.0), (4, "park", 0.0, 0.0)])
    got = {r["id"]: r["similar_nearby"] for r in P.similar_places_nearby(df).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 0}


def test_category_count_counts_repeats_and_zero_distance(spark):
    places = spark.createDataFrame(
        [(1, ["bar", "bar"], (60.0, 30.0)), (2, ["bar"], (60.0, 30.01795)),
         (3, ["cafe"], (60.0, 30.0)), (4, ["bar"], None)],
        "id int, categories array<string>, coords struct<lat:double,lon:double>",
    )
    points = spark.createDataFrame(
        [(1, 60.0, 30.0, "bar", 1.0), (2, 60.0, 30.0, "bar", 1.1), (3, 60.0, 30.0, "spa", 5.0),
         (4, 60.0, 30.0, "bar", 40.0)],
        "point_id int, lat double, lng double, category string, radius_km double",
    )
    got = {r["point_id"]: r["n_places"] for r in P.category_count_nearby(points, places).collect()}
    # 1.00161 km is outside 1 km and inside 1.1 km
    assert got == {1: 2, 2: 3, 3: 0, 4: 3}


def test_radius_split_zero_radius_and_null(spark):
    df = spark.createDataFrame([(1, 60.0, 30.0), (2, None, None)], "id int, lat double, lng double")
    got = {r["id"]: r["side"] for r in P.radius_split(df, (60.0, 30.0), 0.0).collect()}
    assert got == {1: "out_of", 2: "out_of"}


@pytest.mark.parametrize("seed", [1, 2])
def test_cell_join_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    # points packed near cell edges and on top of each other, three keys
    lat = 59.9 + rng.integers(0, 40, n) * 0.004 + rng.choice([0, 1e-7, -1e-7], n)
    lng = 30.2 + rng.integers(0, 40, n) * 0.008 + rng.choice([0, 1e-7, -1e-7], n)
    keys = rng.choice(["a", "b", "c"], n)
    rows = [(i, str(k), float(la), float(ln)) for i, (k, la, ln) in enumerate(zip(keys, lat, lng))]
    got = {r["id"]: r["similar_nearby"] for r in
           P.similar_places_nearby(_places(spark, rows)).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE p (id INT, k VARCHAR, lat DOUBLE, lng DOUBLE)")
    con.executemany("INSERT INTO p VALUES (?, ?, ?, ?)", rows)
    want = dict(con.execute(f"""
        SELECT id, count(d) FILTER (WHERE d > 0 AND d < 1) FROM (
          SELECT a.id, {geodesic_sql('a.lat', 'a.lng', 'b.lat', 'b.lng', 'd')}
          FROM p a JOIN p b ON a.k = b.k) GROUP BY id""").fetchall())
    assert got == want
