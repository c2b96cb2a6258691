"""Reference SQL (DuckDB) for the place-list and grid jobs. Distance joins are
written as brute-force joins over all candidate pairs, which is what the
cell joins must reproduce."""

from __future__ import annotations

from urbanscope.functions.geo import geodesic_sql
from urbanscope.operators import places as P
from urbanscope.plans.place_jobs import SPLIT_CENTRE, SPLIT_RADIUS_KM

_PREFIX, _SUFFIX = P.STATION_TITLE_PREFIX, P.STATION_TITLE_SUFFIX
_LANDMARK = P.DEFAULT_LANDMARK

# Place list with normalised names and flat coordinates.
_NORMALISED = """
SELECT list_pos, id, lower(title) AS title, lower(split_part(subway, ',', 1)) AS subway,
       categories, coords.lat AS lat, coords.lon AS lng
FROM place_list
"""

DROP_UNCATEGORISED_SQL = """
SELECT list_pos, id FROM place_list WHERE coalesce(len(categories) > 0, false)
"""

PLACES_WITHOUT_STATION_SQL = "SELECT list_pos, id, title FROM place_list WHERE subway = ''"

NORMALISE_NAMES_SQL = "SELECT list_pos, title, subway FROM (" + _NORMALISED + ")"

CATEGORY_KEY_SQL = """
SELECT list_pos, array_to_string(categories, ', ') AS category_key FROM place_list
"""

FLATTEN_COORDS_SQL = "SELECT list_pos, id, coords.lat AS lat, coords.lon AS lng FROM place_list"


def _station_distance(source: str) -> str:
    return f"""
WITH p AS ({source}),
st AS (SELECT title AS st_title, lat AS s_lat, lng AS s_lng FROM p
       QUALIFY row_number() OVER (PARTITION BY title ORDER BY list_pos) = 1)
SELECT p.*, {geodesic_sql('p.lat', 'p.lng', 'st.s_lat', 'st.s_lng', 'distance_to_subway_km')}
FROM p LEFT JOIN st ON st.st_title = '{_PREFIX}' || p.subway || '{_SUFFIX}'
"""


DISTANCE_TO_STATION_SQL = (
    "SELECT list_pos, id, distance_to_subway_km FROM (" + _station_distance(_NORMALISED) + ")"
)


def _landmark_distance(source: str) -> str:
    return f"""
WITH p AS ({source}),
m AS (SELECT lat AS m_lat, lng AS m_lng FROM p WHERE lower(title) = '{_LANDMARK}'
      ORDER BY list_pos LIMIT 1)
SELECT p.*, {geodesic_sql('p.lat', 'p.lng', 'm.m_lat', 'm.m_lng', 'distance_to_landmark_km')}
FROM p LEFT JOIN m ON true
"""


DISTANCE_TO_LANDMARK_SQL = (
    "SELECT list_pos, id, distance_to_landmark_km FROM ("
    + _landmark_distance(FLATTEN_COORDS_SQL.replace("SELECT list_pos, id,", "SELECT list_pos, id, title,"))
    + ")"
)

_CATEGORISED = _NORMALISED + " WHERE coalesce(len(categories) > 0, false)"


def _similar(source: str) -> str:
    return f"""
WITH p AS (SELECT *, array_to_string(categories, ', ') AS k FROM ({source})),
pairs AS (
  SELECT a.list_pos AS a_pos, {geodesic_sql('a.lat', 'a.lng', 'b.lat', 'b.lng', 'd')}
  FROM p a JOIN p b ON a.k = b.k),
counts AS (SELECT a_pos, count(*) AS n FROM pairs WHERE d > 0 AND d < {P.SIMILAR_RADIUS_KM}
           GROUP BY a_pos)
SELECT p.*, coalesce(counts.n, 0) AS similar_nearby FROM p LEFT JOIN counts
ON counts.a_pos = p.list_pos
"""


SIMILAR_PLACES_NEARBY_SQL = (
    "SELECT list_pos, id, similar_nearby FROM (" + _similar(_CATEGORISED) + ")"
)

CATEGORY_COUNT_NEARBY_SQL = f"""
WITH e AS (SELECT unnest(categories) AS category, coords.lat AS lat, coords.lon AS lng
           FROM place_list),
pairs AS (
  SELECT q.point_id, q.radius_km,
         {geodesic_sql('q.lat', 'q.lng', 'e.lat', 'e.lng', 'd')}
  FROM probe_points q JOIN e ON e.category = q.category),
counts AS (SELECT point_id, count(*) AS n FROM pairs WHERE d < radius_km GROUP BY point_id)
SELECT q.point_id, coalesce(counts.n, 0) AS n_places
FROM probe_points q LEFT JOIN counts ON counts.point_id = q.point_id
"""

PLACES_PER_STATION_SQL = f"""
SELECT subway, count(*) AS n_places, count(distance_to_subway_km) AS n_located,
       avg(distance_to_subway_km) AS avg_distance_km
FROM ({_station_distance(_CATEGORISED)})
WHERE subway IS NOT NULL AND subway <> ''
GROUP BY subway
"""

RADIUS_SPLIT_SQL = f"""
SELECT list_pos, id, distance_km,
       CASE WHEN distance_km < {SPLIT_RADIUS_KM} THEN 'within' ELSE 'out_of' END AS side
FROM (SELECT list_pos, id,
             {geodesic_sql('coords.lat', 'coords.lon', repr(SPLIT_CENTRE[0]),
                           repr(SPLIT_CENTRE[1]), 'distance_km')}
      FROM place_list)
"""

ENRICH_PLACE_LIST_SQL = f"""
WITH s AS ({_station_distance(_CATEGORISED)}),
m AS ({_landmark_distance("SELECT list_pos, id, title, subway, categories, lat, lng, "
                          "distance_to_subway_km FROM s")}),
k AS ({_similar("SELECT list_pos, id, title, subway, categories, lat, lng, "
                "distance_to_subway_km, distance_to_landmark_km FROM m")})
SELECT list_pos, id, title, subway, lat, lng, distance_to_subway_km, distance_to_landmark_km,
       k AS category_key, similar_nearby
FROM k
"""

SORT_PLACES_SQL = """
SELECT row_number() OVER (ORDER BY id, list_pos) - 1 AS seq, list_pos, id FROM place_list
"""

SAVE_PLACE_LIST_SQL = """
SELECT row_number() OVER (ORDER BY categories[1], list_pos) - 1 AS seq, list_pos, id, title,
       categories[1] AS first_category
FROM place_list WHERE coalesce(len(categories) > 0, false)
"""

SAMPLE_ROWS_SQL = """
SELECT rank, list_pos, id, title FROM (
  SELECT row_number() OVER (ORDER BY list_pos) - 1 AS rank, count(*) OVER () AS n,
         list_pos, id, title FROM place_list)
WHERE rank < 5 OR rank = n - 1
"""

GEO_GRID_SQL = """
WITH g AS (
  SELECT grid_id, x_tiles, y_tiles, corners[1] AS o, corners[2] AS xc, corners[3] AS yc,
         unnest(range(y_tiles)) AS y
  FROM grid_specs WHERE x_tiles > 0 AND y_tiles > 0 AND len(corners) >= 3),
n AS (SELECT *, unnest(range(x_tiles)) AS x FROM g)
SELECT grid_id, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
       CAST(y * x_tiles + x AS BIGINT) AS node_no,
       o.lat + x * (xc.lat - o.lat) / x_tiles + y * (yc.lat - o.lat) / y_tiles AS lat,
       o.lng + x * (xc.lng - o.lng) / x_tiles + y * (yc.lng - o.lng) / y_tiles AS lng
FROM n
"""

GRID_SUMMARY_SQL = f"""
SELECT grid_id, center_lat, center_lng, side_x_km, side_y_km,
       CASE WHEN x_tiles > 0 THEN side_x_km / x_tiles END AS step_x_km,
       CASE WHEN y_tiles > 0 THEN side_y_km / y_tiles END AS step_y_km
FROM (
  SELECT grid_id, x_tiles, y_tiles,
         (corners[2].lat + corners[3].lat) / 2 AS center_lat,
         (corners[2].lng + corners[3].lng) / 2 AS center_lng,
         {geodesic_sql('corners[1].lat', 'corners[1].lng', 'corners[2].lat', 'corners[2].lng',
                       'side_x_km', '_x')},
         {geodesic_sql('corners[1].lat', 'corners[1].lng', 'corners[3].lat', 'corners[3].lng',
                       'side_y_km', '_y')}
  FROM grid_specs WHERE len(corners) >= 3)
"""
