"""Venue histories, review growth, expected review counts, merged sources and
compared cities against plain loops over all rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from compare import assert_same_rows
from urbanscope.functions.categories import TAXONOMY
from urbanscope.functions.geo import geodesic_sql
from urbanscope.models import review_counts as R
from urbanscope.operators import matching
from urbanscope.operators import places as P
from urbanscope.operators import venue_history as H
from urbanscope.operators.venues import STATION_ALIASES
from urbanscope.plans import place_jobs, table_jobs, unified_jobs
from urbanscope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def clean(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def counted_sightings(rows) -> dict[str, list]:
    """Per venue its sightings in time order, one for each time."""
    seen = {}
    for r in sorted(rows, key=lambda r: r["crawl_seq"]):
        seen[r["id"], r["crawled_at"]] = r
    venues = defaultdict(list)
    for (venue, _), r in sorted(seen.items()):
        venues[venue].append(r)
    return venues


def history_by_loop(rows) -> list[tuple]:
    out = []
    for venue, seen in counted_sightings(rows).items():
        versions = []
        for r in seen:
            state = tuple(clean(r[c]) for c in H.STATE)
            if not versions or versions[-1][0] != state:
                versions.append([state, None, 0, r["crawled_at"]])
            versions[-1][1] = clean(r["user_ratings_total"])
            versions[-1][2] += 1
        for n, (state, reviews, count, start) in enumerate(versions, 1):
            out.append((venue, n, *state, reviews, count, start, versions[n][3] if n < len(versions) else None))
    return out


def test_history_equals_a_loop(spark, folder):
    sightings = read_table(spark, folder, "venue_recrawls")
    assert_same_rows(table_jobs.venue_history(spark, folder).collect(), history_by_loop(sightings.collect()))


def made_up_sightings(spark, count: int = 400):
    """Venues that change, change back and lose values, over several months."""
    rng = random.Random(5)
    start = datetime(2020, 1, 30, tzinfo=timezone.utc)
    rows = [(
        rng.choice("abc"), start + timedelta(days=rng.randrange(90)), n, "name", "types", rng.choice(["OPEN", None]),
        rng.choice([1.0, 1.0, 1.0, None, math.nan]), 4.0, rng.choice([float(n), None, math.nan]),
    ) for n in range(count)]
    return spark.createDataFrame(
        rows, "id string, crawled_at timestamp, crawl_seq long, name string, types string, business_status string, "
              "price_level double, rating double, user_ratings_total double")


def test_saved_history_takes_late_and_repeated_sightings(spark, tmp_path):
    sightings = made_up_sightings(spark)
    expected = history_by_loop(sightings.collect())
    assert_same_rows(H.venue_history(sightings).collect(), expected)
    path = str(tmp_path / "history")
    # The third batch is the latest in time for none of the venues, the fourth is a repeat.
    for part in ("crawl_seq % 3 = 2", "crawl_seq % 3 = 0", "crawl_seq % 3 = 1", "crawl_seq % 3 = 0"):
        found = H.extend_venue_history(sightings.where(part), path).collect()
    assert_same_rows(found, expected)
    assert spark.read.parquet(path + "/sightings").count() == sightings.count()


def test_a_batch_leaves_the_files_of_other_venues_alone(spark, tmp_path):
    sightings = made_up_sightings(spark)
    H.extend_venue_history(sightings.where("id != 'c'"), str(tmp_path))
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "versions").rglob("*.parquet")}
    H.extend_venue_history(sightings.where("id = 'c'"), str(tmp_path))
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "versions").rglob("*.parquet")}
    assert before.items() < after.items()


def test_empty_history(spark, tmp_path):
    none = made_up_sightings(spark).limit(0)
    assert H.extend_venue_history(none, str(tmp_path / "h")).collect() == []
    assert H.extend_venue_history(none, str(tmp_path / "h")).collect() == []


def test_review_growth_equals_a_loop(spark, folder):
    rows = [r for r in read_table(spark, folder, "venue_recrawls").collect() if clean(r["user_ratings_total"]) is not None]
    groups = defaultdict(lambda: [0, 0.0, 0.0])
    for seen in counted_sightings(rows).values():
        if len(seen) > 1:
            first, last = seen[0], seen[-1]
            station = STATION_ALIASES.get(last["closest_metro"], last["closest_metro"])
            group = groups[last["city"], station]
            group[0] += 1
            group[1] += last["user_ratings_total"] - first["user_ratings_total"]
            group[2] += (last["crawled_at"] - first["crawled_at"]).total_seconds() / 86400
    expected = [(*key, n, gained, days, gained / days) for key, (n, gained, days) in groups.items()]
    assert_same_rows(table_jobs.review_growth_by_metro(spark, folder).collect(), expected)


def test_location_guesses_lean_on_near_venues(spark):
    rows = [(60.0, 30.0, "train", 99.0)] * 50 + [(61.0, 30.0, "train", 0.0)] * 50 + [
        (60.0, 30.0, None, None), (61.0, 30.0, "test", 5.0), (0.0, 0.0, None, None), (None, 30.0, None, None)]
    places = spark.createDataFrame(rows, "lat double, lng double, split string, y double")
    got = {(r["lat"], r["lng"]): r["prediction"] for r in R.predict_from_location(places).where("split IS NULL OR split = 'test'").collect()}
    assert got[60.0, 30.0] > 90 and got[61.0, 30.0] < 0.1
    assert got[0.0, 0.0] == pytest.approx(9.0) == got[None, 30.0]
    assert R.predict_from_location(places.where("split IS NULL")).where("prediction IS NOT NULL").isEmpty()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pairs_by_loop(places, venues) -> set[tuple]:
    """Mutual best matches over all pairs; both lists hold (id, name, lat, lng)."""
    con = duckdb.connect()
    key = lambda text: "".join(c for c in (text or "").lower() if c.isalpha() or c.isnumeric())
    for table, rows in (("a", places), ("b", venues)):
        con.execute(f"CREATE TABLE {table} (i INT, lat DOUBLE, lng DOUBLE)")
        con.executemany(f"INSERT INTO {table} VALUES (?, ?, ?)", [(i, r[2], r[3]) for i, r in enumerate(rows)])
    near = con.execute(f"""SELECT i, j, d FROM (
        SELECT a.i, b.i AS j, {geodesic_sql('a.lat', 'a.lng', 'b.lat', 'b.lng', 'd')} FROM a, b
        WHERE abs(a.lat - b.lat) < 0.01) WHERE d < 0.2""").fetchall()
    by_place, by_venue = defaultdict(list), defaultdict(list)
    for i, j, km in near:
        a, b = key(places[i][1]), key(venues[j][1])
        if a and b and 5 * (edits := edit_distance(a, b)) <= max(len(a), len(b)):
            by_place[places[i][0]].append((edits, km, venues[j][0]))
            by_venue[venues[j][0]].append((edits, km, places[i][0]))
    best = {p: min(found)[2] for p, found in by_place.items()}
    return {(p, v) for p, v in best.items() if min(by_venue[v])[2] == p}


def test_mutual_best_matches(spark):
    rng = random.Random(2)
    names = ["Café Neva", "cafe neva", "Кафе «Нева»", "Кафе Нева 2", "", None, "!!"]
    places, venues = (
        [(make(n), rng.choice(names), 60.0 + rng.choice([0, rng.random() / 500]), 30.0) for n in range(60)]
        for make in (int, "v{:03}".format)
    )
    got = matching.same_places(
        spark.createDataFrame(places, "place_id long, title string, lat double, lng double"),
        spark.createDataFrame(venues, "id string, name string, lat double, lng double"),
    ).collect()
    assert {tuple(r) for r in got} == pairs_by_loop(places, venues) and len(got) > 3


def test_merged_sources(spark, folder, tmp_path):
    found = unified_jobs.merge_place_sources(spark, folder, str(tmp_path / "out")).collect()
    unified = [(r["id_KudaGo"], r["title"], r["lat"], r["lng"]) for r in unified_jobs.unify_places(spark, folder).collect()]
    latest = {venue: seen[-1] for venue, seen in counted_sightings(read_table(spark, folder, "venue_recrawls").collect()).items()}
    venues = [(v, r["name"], r["lat"], r["lng"]) for v, r in latest.items()]
    merged = {(r["place_id"], r["venue_id"]) for r in found if r["venue_id"] is not None}
    assert len(found) == len(unified) and merged == pairs_by_loop(unified, venues) and merged
    assert all(clean(r["venue_rating"]) == clean(latest[r["venue_id"]]["rating"]) for r in found if r["venue_id"])
    report = spark.read.parquet(str(tmp_path / "out" / "report")).collect()
    assert sum(r["n_merged"] for r in report) == len(merged) and sum(r["n_not_merged"] for r in report) == len(found) - len(merged)


def test_compared_cities(spark, folder):
    expected = []
    for city, table in (("spb", "place_list"), ("msk", "place_list_msk")):
        first = {r["id"]: r for r in sorted(read_table(spark, folder, table).collect(), key=lambda r: -r["list_pos"])}
        kept = spark.createDataFrame(list(first.values()), read_table(spark, folder, table).schema)
        groups = defaultdict(list)
        for r in P.enrich_place_list(kept).collect():
            for category, slugs in TAXONOMY.items():
                if set(slugs) & set(first[r["id"]]["categories"]):
                    groups[category].append(r)
        for category, rows in groups.items():
            km = [r["distance_to_subway_km"] for r in rows if r["distance_to_subway_km"] is not None]
            expected.append((city, category, len(rows), sum(km) / len(km) if km else None,
                             sum(r["similar_nearby"] for r in rows) / len(rows)))
    assert_same_rows(place_jobs.compare_cities(spark, folder).collect(), expected)
