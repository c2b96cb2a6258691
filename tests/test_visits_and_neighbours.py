"""Nearest places, neighbour counts, groups and coverage against plain loops over all rows."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from urbanscope.functions.geo import geodesic_sql
from urbanscope.operators import grids, nearby
from urbanscope.operators import unified as U
from urbanscope.operators.links import connected_groups
from urbanscope.operators.nearest import nearest_points
from urbanscope.plans import nearby_jobs, place_jobs, table_jobs, unified_jobs
from urbanscope.sources import json_arrays
from urbanscope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def distances(left: list[tuple], right: list[tuple]) -> dict[tuple, float]:
    """Kilometres between all points (id, lat, lng) of two lists."""
    con = duckdb.connect()
    for name, rows in (("a", left), ("b", right)):
        con.execute(f"CREATE TABLE {name} (i INT, lat DOUBLE, lng DOUBLE)")
        con.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", rows or [(-1, None, None)])
    found = con.execute(f"""
        SELECT i, j, d FROM (SELECT a.i, b.i AS j, {geodesic_sql('a.lat', 'a.lng', 'b.lat', 'b.lng', 'd')}
                             FROM a, b)""").fetchall()
    a, b = ({row[0]: row[1:3] for row in rows} for rows in (left, right))
    return {(i, j): long_line_km(*a[i], *b[j]) if d > 1000 else d  # the SQL formula holds up to 1,000 km
            for i, j, d in found if d is not None and not math.isnan(d)}


def long_line_km(lat: float, lng: float, other_lat: float, other_lng: float) -> float:
    """The WGS-84 geodesic by Vincenty's inverse formula, for points that are not nearly opposite."""
    f, axis = 1 / 298.257223563, 6378.137
    u, v = (math.atan((1 - f) * math.tan(math.radians(x))) for x in (lat, other_lat))
    apart = lam = math.remainder(math.radians(other_lng - lng), 2 * math.pi)
    for _ in range(50):
        east = math.cos(v) * math.sin(lam)
        north = math.cos(u) * math.sin(v) - math.sin(u) * math.cos(v) * math.cos(lam)
        sin_s, cos_s = math.hypot(east, north), math.sin(u) * math.sin(v) + math.cos(u) * math.cos(v) * math.cos(lam)
        sigma, sin_a = math.atan2(sin_s, cos_s), math.cos(u) * east / sin_s
        cos2_a = 1 - sin_a**2
        mid = cos_s - 2 * math.sin(u) * math.sin(v) / cos2_a if cos2_a > 1e-15 else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        lam = apart + (1 - c) * f * sin_a * (sigma + c * sin_s * (mid + c * cos_s * (2 * mid**2 - 1)))
    k = cos2_a * (1 / (1 - f) ** 2 - 1)
    big = 1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))
    small = k / 1024 * (256 + k * (-128 + k * (74 - 47 * k)))
    bend = cos_s * (2 * mid**2 - 1) - small / 6 * mid * (4 * sin_s**2 - 3) * (4 * mid**2 - 3)
    return axis * (1 - f) * big * (sigma - small * sin_s * (mid + small / 4 * bend))


def is_open_at(hours: dict | None, weekday: int, clock: int) -> bool:
    if not hours:
        return False
    today, before = hours.get(str(weekday)), hours.get(str((weekday - 1) % 7))
    if today and (today[0] <= clock < today[1] or today[0] >= today[1] and clock >= today[0]):
        return True
    return bool(before and before[0] >= before[1] and clock < before[1])


def test_nearest_point_at_any_distance(spark):
    rng = random.Random(3)
    spots = [(59.93, 30.3), (55.75, 37.6), (0.0, 179.99), (0.01, -179.98), (-35.0, 10.0), (90.0, 0.0)]
    points = [(i, a + rng.choice([0, rng.gauss(0, 0.02)]), b + rng.choice([0, rng.gauss(0, 0.02)]), rng.choice("xy"))
              for i in range(200) for a, b in [rng.choice(spots[:4])]] + [(900, None, 1.0, "x")]
    queries = [(a + d, b, k) for a, b in spots for d in (0.0, -0.003) for k in "xyz"] + [(None, None, "x")]
    found = nearest_points(
        spark.createDataFrame(queries, "lat double, lng double, kind string"),
        spark.createDataFrame(points, "id int, lat double, lng double, kind string"), "id", ["kind"],
    )
    away = distances([(i, *q[:2]) for i, q in enumerate(queries)], [(j, *p[1:3]) for j, p in enumerate(points)])
    want = []
    for i, (lat, lng, kind) in enumerate(queries):
        near = [(d, points[j][0]) for (q, j), d in away.items() if q == i and points[j][3] == kind]
        if near:
            want.append((kind, lat, lng, min(near)[1], min(near)[0]))
    assert_same_rows(found.collect(), want)


def test_nearest_open_places(spark, folder):
    places = U.unify_places(read_table(spark, folder, "place_details")).where("lat is not null and lng is not null").collect()
    places = [p for p in places if is_open_at(p["open_hours"], 5, 1200)]
    points = read_table(spark, folder, "probe_points").collect()
    away = distances([(i, p["lat"], p["lng"]) for i, p in enumerate(points)],
                     [(j, p["lat"], p["lng"]) for j, p in enumerate(places)])
    best = {}
    for (i, j), d in away.items():
        for category in places[j]["categories"]:
            key = points[i]["point_id"], category
            best[key] = min(best.get(key, (math.inf,)), (d, places[j]["id_KudaGo"], places[j]["duration"] or 0))
    found = unified_jobs.nearest_open_places(spark, folder).fillna({"duration": 0})
    assert_same_rows(found.select("point_id", "category", "distance_km", "place_id", "duration").collect(),
                     [(*key, *value) for key, value in best.items()])


def test_opening_hours_coverage(spark, folder):
    counts = Counter()
    for row in U.unify_places(read_table(spark, folder, "place_details")).select("open_hours").collect():
        counts.update((d, h) for d in range(7) for h in range(24) if is_open_at(row["open_hours"], d, 100 * h))
    found = unified_jobs.opening_hours_coverage(spark, folder).collect()
    assert {(r["weekday"], r["hour"]): r["n_open"] for r in found} == {
        (d, h): counts[d, h] for d in range(7) for h in range(24)
    }


def stations_of(places: list) -> list[tuple]:
    first = {}
    for p in sorted(places, key=lambda p: p["list_pos"]):
        if p["title"].lower().startswith("станция метро «") and p["title"].endswith("»"):
            first.setdefault(p["title"].lower(), (p["title"][15:-1], p["coords"]))
    return [(name, c["lat"], c["lon"]) for name, c in first.values() if c and None not in (c["lat"], c["lon"])]


def test_raw_food_venues(spark, folder):
    found = nearby.dedupe_nearby_results(read_table(spark, folder, "nearby_pages")).collect()
    stations = stations_of(read_table(spark, folder, "place_list").collect())
    spots = [(i, p["lat"], p["lng"]) for i, p in enumerate(found)]
    near = defaultdict(list)
    for (i, j), d in distances(spots, spots).items():
        if d < 1 and i != j:
            near[i].append(found[j]["search_types"])
    to_station = defaultdict(list)
    for (i, j), d in distances(spots, [(j, *s[1:]) for j, s in enumerate(stations)]).items():
        to_station[i].append((d, stations[j][0]))
    want = []
    for i, p in enumerate(found):
        types = p["search_types"]
        if set(types) & {"bar", "restaurant", "cafe", "bakery", "meal_takeaway"}:
            km, name = min(to_station[i], default=(None, None))
            want.append((
                p["place_id"], p["name"], p["lat"], p["lng"], p["rating"], p["user_ratings_total"],
                f"['{name}']" if name else "[]", km,
                *(sum(kind in t for t in near[i]) for kind in ("museum", "art_gallery", "shopping_mall", "tourist_attraction")),
                sum(t == types for t in near[i]), int("meal_takeaway" in types),
            ))
    assert_same_rows(nearby_jobs.raw_food_venues(spark, folder).collect(), want)


def test_food_venues_go_to_the_named_folder(spark, data_root, tmp_path):
    path = str(tmp_path / "venues")
    found = nearby_jobs.raw_food_venues(spark, os.path.join(data_root, "sf0.001"), path)
    assert spark.read.parquet(path).count() == found.count() > 0


def test_places_without_coordinates_have_no_neighbours(spark):
    rows = [("a", "A", None, None, None, None, 1, ["bar"]), ("b", "B", 60.0, 30.0, 1.0, 2, 1, ["bar", "museum"]),
            ("c", "C", 60.0, 30.0, 1.0, 2, 1, ["bar", "museum"])]
    found = spark.createDataFrame(rows, "place_id string, name string, lat double, lng double, rating double, "
                                  "user_ratings_total bigint, n_hits bigint, search_types array<string>")
    none = spark.createDataFrame([], "station string, lat double, lng double")
    got = {r["place_id"]: (r["closest_metro"], r["closest_metro_km"], r["n_nearest_museums"],
                           r["n_nearest_same_establishments"]) for r in nearby.raw_food_venues(found, none).collect()}
    assert got == {"a": ("[]", None, 0, 0), "b": ("[]", None, 1, 1), "c": ("[]", None, 1, 1)}


def test_duplicate_places(spark, folder):
    first = {}
    for p in sorted(read_table(spark, folder, "place_list").collect(), key=lambda p: p["list_pos"]):
        first.setdefault(p["id"], p)
    ids = list(first)
    spots = [(i, *(first[k]["coords"] or (None, None))) for i, k in enumerate(ids)]
    group = {k: k for k in ids}
    links = [(ids[i], ids[j]) for (i, j), d in distances(spots, spots).items()
             if d < 0.5 and first[ids[i]]["title"].lower().strip(" ") == first[ids[j]]["title"].lower().strip(" ")]
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a, b in links):
            break
    sizes = Counter(group.values())
    found = place_jobs.duplicate_places(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted((k, group[k], sizes[group[k]]) for k in ids)


def test_long_chains_are_one_group(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 700)
    links = [*zip(ids[:600], ids[1:600]), *((ids[650], i) for i in ids[651:]), (5_000_000, 5_000_001)]
    rng.shuffle(links)
    groups = {r["id"]: r["group_id"] for r in
              connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert groups == {**{i: min(ids[:600]) for i in ids[:600]}, **{i: min(ids[650:]) for i in ids[650:]},
                      5_000_000: 5_000_000, 5_000_001: 5_000_000}


def test_station_catchment_overlap(spark, folder):
    stations = stations_of(read_table(spark, folder, "place_list").collect())
    venues = sorted({tuple(r) for r in read_table(spark, folder, "venue_crawl").select("id", "lat", "lng").collect()}, key=str)
    near = defaultdict(set)
    for (i, j), d in distances([(i, *v[1:]) for i, v in enumerate(venues)], [(j, *s[1:]) for j, s in enumerate(stations)]).items():
        if d < 1:
            near[i].add(stations[j][0])
    shared = defaultdict(set)
    for i, names in near.items():
        for a in names:
            for b in names:
                if a < b:
                    shared[a, b].add(venues[i][0])
    found = place_jobs.station_catchment_overlap(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, len(v)) for (a, b), v in shared.items())


def test_venues_per_grid_node(spark, data_root):
    corners = [(59.8, 30.1), (59.8, 30.6), (60.05, 30.1)]  # made-up grids of very different steps
    specs = spark.createDataFrame(
        [(1, 12, 9, corners), (2, 3, 2, corners), (3, 2, 2, [corners[0], (None, 30.6), corners[2]])],
        "grid_id long, x_tiles int, y_tiles int, corners array<struct<lat double, lng double>>",
    )
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "venue_crawl")
    nodes, steps = grids.geo_grid(specs).collect(), {r["grid_id"]: r for r in grids.grid_summary(specs).collect()}
    venues = sorted({tuple(r) for r in rows.select("id", "lat", "lng").collect()}, key=str)
    near = defaultdict(set)
    for (i, j), d in distances([(i, n["lat"], n["lng"]) for i, n in enumerate(nodes)],
                               [(j, *v[1:]) for j, v in enumerate(venues)]).items():
        step = steps[nodes[i]["grid_id"]]
        if d < max(step["step_x_km"], step["step_y_km"]) / 2:
            near[i].add(venues[j][0])
    found = {(r["grid_id"], r["node_no"]): (r["radius_km"], r["n_venues"])
             for r in grids.venues_per_grid_node(specs, rows).collect()}
    assert {k: n for k, (_, n) in found.items()} == {
        (n["grid_id"], n["node_no"]): len(near[i]) for i, n in enumerate(nodes)
    }
    assert any(near.values()) and found[3, 0] == (None, 0)


def test_running_averages_count_every_insert_once(spark, data_root, tmp_path):
    whole = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, whole, "venue_inserts")
    half = rows.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    rows.where(F.col("ingest_seq") <= half).write.parquet(str(tmp_path / "first" / "venue_inserts.parquet"))
    states = str(tmp_path / "states")
    table_jobs.running_avg_by_metro(spark, str(tmp_path / "first"), states)
    for _ in range(2):  # the second run finds nothing new
        found = table_jobs.running_avg_by_metro(spark, whole, states).collect()
    sums = defaultdict(lambda: [0.0, 0])
    for r in rows.select(F.date_format("inserted_at", "yyyy-MM-dd").alias("day"), "closest_metro", "user_ratings_total").collect():
        state = sums[r["closest_metro"], r["day"]]
        if r["user_ratings_total"] is not None:
            state[0] += r["user_ratings_total"]
            state[1] += 1
    want, total = [], [0.0, 0]
    for (station, day), state in sorted(sums.items()):
        if not want or want[-1][1] != station:
            total = [0.0, 0]
        total = [a + b for a, b in zip(total, state)]
        want.append((day, station, total[1], total[0] / total[1] if total[1] else None))
    assert_same_rows([(str(r["batch_day"]), *r[1:]) for r in found], want)


def test_json_array_files(spark, tmp_path):
    # made-up files, most of them damaged
    rows = [{"id": 1, "title": "Дом\n «Ё» "}, {"id": None, "title": None}]
    texts = {"whole": json.dumps(rows, indent=1, ensure_ascii=False), "empty": "[]", "cut": json.dumps(rows)[:30],
             "two": "[][]", "more": "[{}] x", "object": '{"id": 1}', "bracket": "[{}]]", "nothing": ""}
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
    files = json_arrays.read_files(spark, str(tmp_path))
    found = json_arrays.array_elements(files, "id bigint, title string").drop("file").collect()
    assert [tuple(r) for r in found] == [(i, r["id"], r["title"]) for i, r in enumerate(rows)]
    names = {os.path.basename(r["file"]) for r in json_arrays.unreadable_files(files).collect()}
    assert names | {"nothing.json"} == {f"{n}.json" for n in ("cut", "two", "more", "object", "bracket", "nothing")}
