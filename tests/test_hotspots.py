"""Hotspots against a density search over all pairs."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import duckdb

from urbanscope.functions.geo import geodesic_sql
from urbanscope.operators.hotspots import venue_hotspots
from urbanscope.plans import venue_jobs
from urbanscope.sources.tables import read_table


def by_loop(rows) -> set[tuple]:
    spot = {}
    for i, lat, lng in rows:
        spot[i] = min(spot.get(i, (lat, lng)), (lat, lng))
    ids = sorted(spot)
    con = duckdb.connect()
    con.execute("CREATE TABLE a (i INT, lat DOUBLE, lng DOUBLE)")
    con.executemany("INSERT INTO a VALUES (?, ?, ?)", [(n, *spot[i]) for n, i in enumerate(ids)])
    near = defaultdict(dict)
    con.execute("""CREATE TABLE pairs AS SELECT a.i, b.i AS j, a.lat, a.lng, b.lat AS r_lat, b.lng AS r_lng FROM a, a b
                   WHERE abs(a.lat - b.lat) < 0.002 AND abs(a.lng - b.lng) < 0.01 AND a.i != b.i""")
    for i, j, km in con.execute(f"""WITH found AS MATERIALIZED (
            SELECT i, j, {geodesic_sql('lat', 'lng', 'r_lat', 'r_lng', 'd')} FROM pairs)
            SELECT i, j, d FROM found WHERE d < 0.1""").fetchall():
        near[i][j] = km
    core = [i for i in range(len(ids)) if len(near[i]) >= 4]
    hotspot = {}
    for first in core:  # in order of ids, so the first one found names its hotspot
        todo = [first] if first not in hotspot else []
        while todo:
            i = todo.pop()
            if i not in hotspot:
                hotspot[i] = first
                todo += [j for j in near[i] if len(near[j]) >= 4]
    out = set()
    for i, name in enumerate(ids):
        close = [(km, j) for j, km in near[i].items() if j in hotspot]
        role = "core" if i in hotspot else "edge" if close else "alone"
        at = hotspot[i] if i in hotspot else hotspot[min(close)[1]] if close else None
        out.add((name, role, None if at is None else ids[at]))
    return out


def test_hotspots_of_made_up_streets(spark):
    rng = random.Random(4)
    rows = [(f"v{rng.randrange(10**6):06}", 60 + street / 50, 30 + rng.random() / 30) for street in range(3) for _ in range(90)]
    rows += [(f"w{n}", 59.0, 30.0) for n in range(5)] + [(f"x{n}", 58.0, 30.0) for n in range(4)] + [rows[0]]
    rows += [("w0", 59.5, 30.0), ("w5", 59.0005, 30.0)]
    found = venue_hotspots(spark.createDataFrame(rows, "id string, lat double, lng double"))
    got = {(r["id"], r["role"], r["hotspot_id"]) for r in found.collect()}
    assert got == by_loop(rows) and {role for _, role, _ in got} == {"core", "edge", "alone"}
    lost = spark.createDataFrame([("a", None, 1.0), (None, None, None)], "id string, lat double, lng double")
    assert [r["role"] for r in venue_hotspots(lost).collect()] == ["alone", "alone"]


def test_hotspots_of_the_crawl(spark, sf_dir, tmp_path):
    got = venue_jobs.venue_hotspots(spark, sf_dir, os.path.join(tmp_path, "out")).collect()
    rows = read_table(spark, sf_dir, "venue_crawl").select("id", "lat", "lng").collect()
    assert {tuple(r) for r in got} == by_loop(rows) and len(got) == len({r["id"] for r in rows})
    report = spark.read.parquet(os.path.join(tmp_path, "out", "report")).collect()
    assert sum(r["n_venues"] for r in report) == sum(r["hotspot_id"] is not None for r in got)
