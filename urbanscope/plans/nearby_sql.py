"""Reference SQL (DuckDB) for the nearby-search jobs."""

from __future__ import annotations

from urbanscope.functions.geo import geodesic_sql
from urbanscope.operators import grids as G

# Results that are not valid JSON become null before any JSON function reads them.
_PAGES = ("(SELECT * REPLACE (CASE WHEN json_valid(results) THEN results END AS results) "
          "FROM nearby_pages)")
_READABLE = """coalesce(status = 'OK' AND json_type(results) = 'ARRAY', false)"""
_REJECTED = """coalesce(status = 'OK' AND NOT coalesce(json_type(results) = 'ARRAY', false),
          false)"""

_ELEMENTS = f"""
SELECT request_id, search_type, center_no, page_no, fetched_at,
       unnest(json_extract(results, '$[*]')) AS e,
       unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos
FROM {_PAGES} WHERE {_READABLE}
"""

RESULTS = f"""
SELECT request_id, search_type, center_no, page_no, fetched_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.place_id') AS place_id,
       json_extract_string(e, '$.name') AS name,
       TRY_CAST(json_extract(e, '$.geometry.location.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract(e, '$.geometry.location.lng') AS DOUBLE) AS lng,
       TRY_CAST(json_extract(e, '$.rating') AS DOUBLE) AS rating,
       TRY_CAST(json_extract(e, '$.user_ratings_total') AS BIGINT) AS user_ratings_total,
       TRY_CAST(json_extract(e, '$.price_level') AS BIGINT) AS price_level,
       from_json(json_extract(e, '$.types'), '["VARCHAR"]') AS types,
       json_extract_string(e, '$.vicinity') AS vicinity
FROM ({_ELEMENTS})
"""

INGEST_NEARBY_PAGES_SQL = f"""
SELECT request_id, search_type, center_no, page_no, pos, place_id, name, lat, lng, rating,
       user_ratings_total, price_level, types, vicinity
FROM ({RESULTS})
"""

STREAM_NEARBY_RESULTS_SQL = INGEST_NEARBY_PAGES_SQL

SAVE_NEARBY_RESULTS_BY_TYPE_SQL = f"""
WITH r AS (SELECT search_type, count(*) AS n_results, count(DISTINCT place_id) AS n_places
           FROM ({RESULTS}) GROUP BY search_type),
p AS (SELECT search_type, count(*) FILTER (WHERE {_READABLE}) AS n_pages,
             count(*) FILTER (WHERE {_REJECTED}) AS n_rejected
      FROM {_PAGES} GROUP BY search_type)
SELECT r.search_type, n_results, n_places, n_pages, n_rejected
FROM r LEFT JOIN p ON p.search_type IS NOT DISTINCT FROM r.search_type
"""

DEDUPE_NEARBY_RESULTS_SQL = f"""
WITH r AS (SELECT * FROM ({RESULTS}) WHERE place_id IS NOT NULL),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (
             PARTITION BY place_id ORDER BY fetched_at DESC, request_id DESC, pos ASC) = 1),
agg AS (SELECT place_id, count(*) AS n_hits, list_sort(list_distinct(list(search_type)))
               AS search_types FROM r GROUP BY place_id)
SELECT l.place_id, l.name, l.lat, l.lng, l.rating, l.user_ratings_total, a.n_hits,
       a.search_types
FROM latest l JOIN agg a USING (place_id)
"""

_N_MESH = G.MESH_LNG_POINTS * G.MESH_LAT_POINTS
_TYPES = ", ".join(f"'{t}'" for t in G.SEARCH_TYPES)

_MESH = f"""
SELECT CAST(i AS INTEGER) AS center_no,
       CASE WHEN i // {G.MESH_LNG_POINTS} = {G.MESH_LAT_POINTS - 1} THEN {G.MESH_LAT_RANGE[1]}
            ELSE {G.MESH_LAT_RANGE[0]} + (i // {G.MESH_LNG_POINTS})
                 * (({G.MESH_LAT_RANGE[1]} - {G.MESH_LAT_RANGE[0]}) / {G.MESH_LAT_POINTS - 1})
       END AS lat,
       CASE WHEN i % {G.MESH_LNG_POINTS} = {G.MESH_LNG_POINTS - 1} THEN {G.MESH_LNG_RANGE[1]}
            ELSE {G.MESH_LNG_RANGE[0]} + (i % {G.MESH_LNG_POINTS})
                 * (({G.MESH_LNG_RANGE[1]} - {G.MESH_LNG_RANGE[0]}) / {G.MESH_LNG_POINTS - 1})
       END AS lng
FROM range({_N_MESH}) t(i)
"""

SEARCH_COVERAGE_GAPS_SQL = f"""
WITH plan AS (SELECT unnest([{_TYPES}]) AS search_type, center_no FROM ({_MESH})),
per_pair AS (
  SELECT search_type, center_no, count(*) AS n_attempts,
         bool_or(coalesce((page_no = 1 AND {_READABLE}) OR status = 'ZERO_RESULTS', false))
           AS answered
  FROM {_PAGES} GROUP BY search_type, center_no)
SELECT p.search_type, p.center_no, coalesce(a.n_attempts, 0) AS n_attempts
FROM plan p LEFT JOIN per_pair a
  ON a.search_type = p.search_type AND a.center_no = p.center_no
WHERE NOT coalesce(a.answered, false)
"""

SATURATED_SEARCHES_SQL = f"""
WITH sat AS (
  SELECT DISTINCT search_type, center_no FROM {_PAGES}
  WHERE {_READABLE} AND page_no = {3} AND json_array_length(results) = 20),
places AS (SELECT search_type, center_no, count(DISTINCT place_id) AS n_places
           FROM ({RESULTS}) GROUP BY search_type, center_no)
SELECT s.search_type, s.center_no, coalesce(p.n_places, 0) AS n_places
FROM sat s LEFT JOIN places p
  ON p.search_type = s.search_type AND p.center_no = s.center_no
"""

VENUES_NEAR_MESH_POINTS_SQL = f"""
WITH mesh AS ({_MESH}),
v AS (SELECT DISTINCT id, lat, lng FROM venue_crawl
      WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)),
pairs AS (SELECT m.center_no, v.id,
                 {geodesic_sql('m.lat', 'm.lng', 'v.lat', 'v.lng', 'd')}
          FROM mesh m JOIN v ON abs(v.lat - m.lat) < 0.02 AND abs(v.lng - m.lng) < 0.04),
counts AS (SELECT center_no, count(DISTINCT id) AS n FROM pairs
           WHERE d < {G.SEARCH_RADIUS_KM} GROUP BY center_no)
SELECT m.center_no, coalesce(c.n, 0) AS n_venues FROM mesh m LEFT JOIN counts c USING (center_no)
"""
