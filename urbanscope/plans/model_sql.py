"""Reference SQL (DuckDB) for the deterministic model-input jobs."""

from __future__ import annotations

from urbanscope.plans.venue_sql import PREPARE_FOOD_VENUES_SQL

ENCODE_CATEGORIES_SQL = f"""
WITH p AS ({PREPARE_FOOD_VENUES_SQL}),
t AS (SELECT types, CAST(row_number() OVER (ORDER BY types) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT types FROM p WHERE types IS NOT NULL)),
s AS (SELECT closest_metro, CAST(row_number() OVER (ORDER BY closest_metro) - 1 AS INTEGER)
             AS code
      FROM (SELECT DISTINCT closest_metro FROM p WHERE closest_metro IS NOT NULL))
SELECT p.id, p.types, coalesce(t.code, -1) AS types_code, p.closest_metro,
       coalesce(s.code, -1) AS closest_metro_code
FROM p LEFT JOIN t ON t.types = p.types LEFT JOIN s ON s.closest_metro = p.closest_metro
"""

IMPUTE_MEAN_SQL = f"""
WITH p AS ({PREPARE_FOOD_VENUES_SQL})
SELECT id, coalesce(price_level, (SELECT avg(price_level) FROM p)) AS price_level FROM p
"""
