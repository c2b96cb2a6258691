"""Reference SQL (DuckDB) for the venue-table jobs over the insert log."""

from __future__ import annotations

from urbanscope.operators.venue_table import REQUIRED, VENUE_SCHEMA

_STORED = ", ".join(name for name, _ in VENUE_SCHEMA)
_ACCEPTED = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
_LATEST = "QUALIFY row_number() OVER (PARTITION BY types, id ORDER BY ingest_seq DESC) = 1"

VENUE_TABLE_SQL = f"SELECT ingest_seq, {_STORED} FROM venue_inserts WHERE {_ACCEPTED}"

LATEST_VENUE_VERSION_SQL = f"""
SELECT types, id, ingest_seq, inserted_at, user_ratings_total, closest_metro
FROM venue_inserts {_LATEST}
"""

LOAD_VENUE_TABLE_SQL = f"""
SELECT types, id, ingest_seq, name, price_level, rating, user_ratings_total, lat, lng,
       closest_metro, closest_metro_km, n_nearest_museums, n_nearest_art_galleries,
       n_nearest_shopping_malls, n_nearest_tourist_attractions,
       n_nearest_same_establishments, opportunity_take_away, distance_to_center_km, result
FROM venue_inserts WHERE {_ACCEPTED} {_LATEST}
"""

AVG_RATINGS_BY_METRO_SQL = f"""
SELECT closest_metro, avg(user_ratings_total) AS avg_ratings_count
FROM (SELECT * FROM venue_inserts {_LATEST})
GROUP BY closest_metro
"""

AVG_STATE_BY_METRO_SQL = """
SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS batch_day, closest_metro,
       coalesce(sum(user_ratings_total), 0) AS ratings_sum,
       count(user_ratings_total) AS ratings_count
FROM venue_inserts GROUP BY ALL
"""

STREAM_AVG_BY_METRO_SQL = """
SELECT closest_metro, avg(user_ratings_total) AS avg_ratings_count
FROM venue_inserts GROUP BY closest_metro
"""

UPSERT_VENUE_TABLE_SQL = f"""
SELECT types, id, ingest_seq, inserted_at, name, price_level, rating, user_ratings_total,
       lat, lng, closest_metro, closest_metro_km, n_nearest_museums, n_nearest_art_galleries,
       n_nearest_shopping_malls, n_nearest_tourist_attractions,
       n_nearest_same_establishments, opportunity_take_away, distance_to_center_km, result
FROM venue_inserts WHERE types IS NOT NULL AND id IS NOT NULL {_LATEST}
"""
