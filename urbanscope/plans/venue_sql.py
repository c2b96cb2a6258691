"""Reference SQL (DuckDB) for the venue-crawl jobs, over tables registered as
views under their names. Tests compare each job with its statement here."""

from __future__ import annotations

from urbanscope.functions.geo import geodesic_sql
from urbanscope.operators import venues as V


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _case(column: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
    return f"CASE {column} {whens} ELSE {column} END"


_LAT0, _LNG0 = (repr(x) for x in V.CLEANING_CENTRE)
_RATING = "CASE WHEN isnan(rating) THEN NULL ELSE rating END"
_RATINGS = "CASE WHEN isnan(user_ratings_total) THEN NULL ELSE user_ratings_total END"

DISTANCE_TO_CENTER_SQL = f"""
SELECT id, lat, lng, distance_to_center_km FROM (
  SELECT id, lat, lng, {geodesic_sql('lat', 'lng', _LAT0, _LNG0, 'distance_to_center_km')}
  FROM venue_crawl)
"""

WITHIN_CENTER_RADIUS_SQL = f"""
SELECT id, distance_to_center_km FROM ({DISTANCE_TO_CENTER_SQL})
WHERE distance_to_center_km < {V.CLEANING_RADIUS_KM}
"""

DROP_RAW_COLUMNS_SQL = """
SELECT id, name, price_level, rating, types, user_ratings_total, lat, lng, closest_metro,
       closest_metro_km, quantity_of_nearest_museum, quantity_of_nearest_art_gallery,
       quantity_of_nearest_shopping_mall, quantity_of_nearest_places_tourist_attraction,
       quantity_of_same_establishment, opportunity_take_away
FROM venue_crawl
"""

POPULARITY_SCORE_SQL = f"""
SELECT id, rating, user_ratings_total, ({_RATING}) * ({_RATINGS}) AS result FROM venue_crawl
"""

DROP_SCORE_OUTLIERS_SQL = f"""
SELECT id, result FROM ({POPULARITY_SCORE_SQL}) WHERE result < {V.SCORE_CAP}
"""

KEEP_FREQUENT_GROUPS_SQL = f"""
WITH t AS (
  SELECT * FROM venue_crawl WHERE types IN (
    SELECT types FROM venue_crawl WHERE types IS NOT NULL GROUP BY types
    HAVING count(*) >= {V.MIN_TYPE_ROWS}))
SELECT id, types, closest_metro FROM t WHERE closest_metro IN (
  SELECT closest_metro FROM t WHERE closest_metro IS NOT NULL GROUP BY closest_metro
  HAVING count(*) >= {V.MIN_STATION_ROWS})
"""

MERGE_STATION_ALIASES_SQL = f"""
SELECT id, {_case('closest_metro', V.STATION_ALIASES)} AS closest_metro FROM venue_crawl
"""

MERGE_TYPE_ALIASES_SQL = f"""
SELECT id, {_case('types', V.TYPE_ALIASES)} AS types FROM venue_crawl
"""

RENAME_FEATURE_COLUMNS_SQL = """
SELECT id, quantity_of_nearest_museum AS n_nearest_museums,
       quantity_of_nearest_art_gallery AS n_nearest_art_galleries,
       quantity_of_nearest_shopping_mall AS n_nearest_shopping_malls,
       quantity_of_nearest_places_tourist_attraction AS n_nearest_tourist_attractions,
       quantity_of_same_establishment AS n_nearest_same_establishments
FROM venue_crawl
"""

PREPARE_FOOD_VENUES_SQL = f"""
WITH measured AS (
  SELECT *, {geodesic_sql('lat', 'lng', _LAT0, _LNG0, 'distance_to_center_km')}
  FROM venue_crawl),
scored AS (
  SELECT *, ({_RATING}) * ({_RATINGS}) AS result FROM measured
  WHERE distance_to_center_km < {V.CLEANING_RADIUS_KM}),
capped AS (SELECT * FROM scored WHERE result < {V.SCORE_CAP}),
typed AS (
  SELECT * FROM capped WHERE types IN (
    SELECT types FROM capped WHERE types IS NOT NULL GROUP BY types
    HAVING count(*) >= {V.MIN_TYPE_ROWS})),
stationed AS (
  SELECT * FROM typed WHERE closest_metro IN (
    SELECT closest_metro FROM typed WHERE closest_metro IS NOT NULL GROUP BY closest_metro
    HAVING count(*) >= {V.MIN_STATION_ROWS}))
SELECT id, name, price_level, rating, {_case('types', V.TYPE_ALIASES)} AS types,
       user_ratings_total, lat, lng,
       {_case('closest_metro', V.STATION_ALIASES)} AS closest_metro, closest_metro_km,
       quantity_of_nearest_museum AS n_nearest_museums,
       quantity_of_nearest_art_gallery AS n_nearest_art_galleries,
       quantity_of_nearest_shopping_mall AS n_nearest_shopping_malls,
       quantity_of_nearest_places_tourist_attraction AS n_nearest_tourist_attractions,
       quantity_of_same_establishment AS n_nearest_same_establishments,
       opportunity_take_away, distance_to_center_km, result
FROM stationed
"""

TOP_REVIEWED_STATIONS_SQL = f"""
SELECT closest_metro, count(*) AS n_venues, avg(user_ratings_total) AS avg_ratings_count,
       CAST(rank() OVER (ORDER BY avg(user_ratings_total) DESC NULLS LAST) AS INTEGER) AS rank
FROM ({PREPARE_FOOD_VENUES_SQL})
GROUP BY closest_metro
"""

VALUE_COUNTS_SQL = """
SELECT 'closest_metro' AS column_name, closest_metro AS value, count(*) AS count
FROM venue_crawl WHERE closest_metro IS NOT NULL GROUP BY closest_metro
UNION ALL
SELECT 'types', types, count(*) FROM venue_crawl WHERE types IS NOT NULL GROUP BY types
UNION ALL
SELECT 'price_level', CAST(price_level AS VARCHAR), count(*) FROM venue_crawl
WHERE price_level IS NOT NULL AND NOT isnan(price_level) GROUP BY price_level
"""

_CRAWL_COLUMNS = [
    ("id", "string"), ("business_status", "string"), ("geometry", "string"), ("icon", "string"),
    ("name", "string"), ("opening_hours", "string"), ("photos", "string"),
    ("plus_code", "string"), ("price_level", "double"), ("rating", "double"),
    ("reference", "string"), ("scope", "string"), ("types", "string"),
    ("user_ratings_total", "double"), ("vicinity", "string"), ("lat", "double"),
    ("lng", "double"), ("closest_metro", "string"), ("closest_metro_km", "double"),
    ("quantity_of_nearest_museum", "bigint"), ("quantity_of_nearest_art_gallery", "bigint"),
    ("quantity_of_nearest_shopping_mall", "bigint"),
    ("quantity_of_nearest_places_tourist_attraction", "bigint"),
    ("quantity_of_same_establishment", "bigint"), ("opportunity_take_away", "bigint"),
]


def _missing(name: str, kind: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if kind == "double" else f"{name} IS NULL"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing(name, kind)}) AS null_count, "
    f"count(*) FILTER (WHERE NOT ({_missing(name, kind)})) AS non_null_count FROM venue_crawl"
    for name, kind in _CRAWL_COLUMNS
)

DROP_REPEATED_VENUE_ROWS_SQL = (
    "SELECT " + ", ".join(name for name, _ in _CRAWL_COLUMNS)
    + ", count(*) AS n_copies FROM venue_crawl GROUP BY ALL"
)

SCAN_VENUE_CSV_SQL = (
    "SELECT " + ", ".join(
        f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if kind == "double"
        else name
        for name, kind in _CRAWL_COLUMNS
    ) + " FROM venue_crawl"
)

SINK_CSV_SQL = PREPARE_FOOD_VENUES_SQL
SINK_JSON_SQL = PREPARE_FOOD_VENUES_SQL
