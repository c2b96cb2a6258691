"""Reference SQL (DuckDB) for unified-place jobs that have no map columns."""

from __future__ import annotations

from urbanscope.functions.categories import TAXONOMY, VISIT_MINUTES
from urbanscope.functions.geo import geodesic_sql
from urbanscope.plans.catalog_sql import CURRENT_DETAILS

_SLUG_CASE = "CASE s " + " ".join(
    f"WHEN '{slug}' THEN '{cat}'" for cat, slugs in TAXONOMY.items() for slug in slugs
) + " END"
_MINUTES_CASE = "CASE c " + " ".join(f"WHEN '{cat}' THEN {m}" for cat, m in VISIT_MINUTES.items()) \
    + " END"

_MAPPED = f"""
SELECT place_id, request_id, city, body,
       list_filter(list_transform(coalesce(from_json(json_extract(body, '$.categories'),
                                                     '["VARCHAR"]'), []),
                                  lambda s: {_SLUG_CASE}), lambda x: x IS NOT NULL) AS mapped
FROM ({CURRENT_DETAILS})
"""

_CATEGORIES = f"""
SELECT *, list_filter(mapped, lambda x, i: list_position(mapped, x) = i) AS categories
FROM ({_MAPPED})
"""

REMAP_CATEGORIES_SQL = f"SELECT place_id, categories FROM ({_CATEGORIES})"

VISIT_DURATION_SQL = f"""
SELECT place_id, CAST(list_max(list_transform(categories, lambda c: {_MINUTES_CASE})) AS INTEGER)
       AS duration
FROM ({_CATEGORIES})
"""

FIRST_IMAGE_SQL = f"""
SELECT place_id, json_extract_string(body, '$.images[0].image') AS image FROM ({CURRENT_DETAILS})
"""

CITY_GEOFENCE_SQL = f"""
SELECT id_KudaGo, city, distance_km,
       CASE WHEN distance_km < radius_km THEN 'within' ELSE 'out_of' END AS side
FROM (
  SELECT CAST(json_extract(d.body, '$.id') AS BIGINT) AS id_KudaGo, d.city, c.radius_km,
         {geodesic_sql("TRY_CAST(json_extract(d.body, '$.coords.lat') AS DOUBLE)",
                       "TRY_CAST(json_extract(d.body, '$.coords.lon') AS DOUBLE)",
                       'c.lat', 'c.lng', 'distance_km')}
  FROM ({CURRENT_DETAILS}) d LEFT JOIN city_centres c ON c.city = d.city)
"""

# The unified record without its hours map, plus the timetable text the map is
# parsed from: the other 27 fields in record order, then ``timetable``.
UNIFIED_FIELDS_SQL = f"""
SELECT m.categories,
       CAST(list_max(list_transform(m.categories, lambda c: {_MINUTES_CASE})) AS INTEGER)
         AS duration,
       json_extract_string(m.body, '$.images[0].image') AS image,
       CAST(json_extract(m.body, '$.id') AS BIGINT) AS id_KudaGo,
       json_extract_string(m.body, '$.title') AS title,
       TRY_CAST(json_extract(m.body, '$.favorites_count') AS BIGINT) AS favorites_count_KudaGo,
       TRY_CAST(json_extract(m.body, '$.comments_count') AS BIGINT) AS comments_count_KudaGo,
       json_extract_string(m.body, '$.address') AS address,
       TRY_CAST(json_extract(m.body, '$.events_count') AS BIGINT) AS events_count_KudaGo,
       from_json(json_extract(m.body, '$.categories'), '["VARCHAR"]') AS additional_categories,
       TRY_CAST(json_extract(m.body, '$.coords.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract(m.body, '$.coords.lon') AS DOUBLE) AS lng,
       {", ".join(f"NULL AS {name}" for name in (
           "city_brand", "facebook_checkins", "facebook_rating", "foursquare_checkinsCount",
           "foursquare_rating", "foursquare_ratingVotes", "foursquare_userCount",
           "instagram_title", "instagram_visitorsNumber", "tripAdvisor_rating",
           "tripAdvisor_reviewsNumber", "wikipedia_page", "wikipedia_title", "x", "y"))},
       json_extract_string(m.body, '$.timetable') AS timetable
FROM ({_CATEGORIES}) m
"""

# Distinct timetable texts of the current valid details with the number of
# places holding each and the smallest request id among them (the hours map
# is parsed from the text and not part of this SQL).
TIMETABLE_COUNTS_SQL = f"""
SELECT json_extract_string(body, '$.timetable') AS timetable, count(*) AS count,
       min(request_id) AS first_request_id
FROM ({CURRENT_DETAILS})
GROUP BY 1
"""
