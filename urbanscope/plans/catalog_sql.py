"""Reference SQL (DuckDB) for the catalogue jobs over saved list pages and
detail responses."""

from __future__ import annotations

# Bodies that are not valid JSON become null before any JSON function reads them.
_PAGES = "(SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM catalog_pages)"
_DETAILS = "(SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM place_details)"

_VALID_PAGE = """coalesce(status = 200 AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.results') = 'ARRAY', false)"""
_INTEGER_ID = """coalesce(json_type(body) = 'OBJECT'
          AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(body, '$.id') AS BIGINT) IS NOT NULL, false)"""

_PAGE_ENTRIES = """
SELECT request_id, city, page_no, fetched_at,
       unnest(json_extract(body, '$.results[*]')) AS e,
       unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
FROM ({pages})
"""

_ENTRY_FIELDS = """
CAST(pos AS INTEGER) AS pos,
CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
     THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
json_extract_string(e, '$.title') AS title
"""

_VALID_FETCHES = f"SELECT * FROM {_PAGES} WHERE {_VALID_PAGE}"
_COUNTED = f"""SELECT * FROM {_PAGES} WHERE {_VALID_PAGE}
QUALIFY row_number() OVER (PARTITION BY city, page_no
                           ORDER BY fetched_at DESC, request_id DESC) = 1"""

INGEST_CATALOG_PAGES_SQL = (
    "SELECT city, page_no, " + _ENTRY_FIELDS + " FROM ("
    + _PAGE_ENTRIES.format(pages=_COUNTED) + ")"
)

UNION_SOURCES_SQL = (
    "SELECT request_id, city, page_no, " + _ENTRY_FIELDS + " FROM ("
    + _PAGE_ENTRIES.format(pages=_VALID_FETCHES) + ")"
)

COLLECT_PLACE_IDS_SQL = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY id, page_no, pos) - 1 AS seq,
       id, title
FROM ({INGEST_CATALOG_PAGES_SQL}) WHERE id IS NOT NULL
"""

SINK_JSON_BY_KEY_SQL = f"SELECT city, id, title FROM ({COLLECT_PLACE_IDS_SQL})"

_DETAIL_FIELDS = """
json_extract_string(body, '$.title') AS title,
json_extract_string(body, '$.address') AS address,
json_extract_string(body, '$.timetable') AS timetable,
from_json(json_extract(body, '$.categories'), '["VARCHAR"]') AS categories,
TRY_CAST(json_extract(body, '$.coords.lat') AS DOUBLE) AS lat,
TRY_CAST(json_extract(body, '$.coords.lon') AS DOUBLE) AS lng,
TRY_CAST(json_extract(body, '$.favorites_count') AS BIGINT) AS favorites_count,
TRY_CAST(json_extract(body, '$.comments_count') AS BIGINT) AS comments_count,
TRY_CAST(json_extract(body, '$.events_count') AS BIGINT) AS events_count
"""

SCAN_DETAIL_JSON_SQL = f"""
SELECT request_id, CAST(json_extract(body, '$.id') AS BIGINT) AS id, {_DETAIL_FIELDS}
FROM {_DETAILS} WHERE {_INTEGER_ID}
"""

# The latest valid detail of each requested place.
CURRENT_DETAILS = f"""
SELECT * FROM {_DETAILS} WHERE coalesce(status = 200, false) AND {_INTEGER_ID}
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, request_id DESC) = 1
"""

_LISTED = f"""
SELECT city, id, arg_min(title, seq) AS title FROM ({COLLECT_PLACE_IDS_SQL}) GROUP BY city, id
"""

ATTACH_DETAILS_SQL = f"""
SELECT l.id, l.city, {_DETAIL_FIELDS.replace('body', 'd.body')}
FROM ({_LISTED}) l JOIN ({CURRENT_DETAILS}) d ON d.place_id = l.id
"""

MISSING_DETAILS_SQL = f"""
SELECT l.id, l.city, l.title,
       CASE WHEN l.id IN (SELECT place_id FROM place_details WHERE place_id IS NOT NULL)
            THEN 'invalid' ELSE 'absent' END AS reason
FROM ({_LISTED}) l WHERE l.id NOT IN (SELECT place_id FROM ({CURRENT_DETAILS}))
"""

EXPAND_PLACE_DETAILS_SQL = f"""
SELECT l.id, l.city, d.place_id IS NOT NULL AS detail_ok,
       CASE WHEN d.place_id IS NOT NULL THEN json_extract_string(d.body, '$.title')
            ELSE l.title END AS title
FROM ({_LISTED}) l LEFT JOIN ({CURRENT_DETAILS}) d ON d.place_id = l.id
"""

CURRENT_PLACE_DETAILS_SQL = f"""
SELECT a.place_id, c.request_id, c.fetched_at, a.n_fetches, a.n_valid
FROM (SELECT place_id, count(*) AS n_fetches,
             count(*) FILTER (WHERE coalesce(status = 200, false) AND {_INTEGER_ID}) AS n_valid
      FROM {_DETAILS} GROUP BY place_id) a
LEFT JOIN ({CURRENT_DETAILS}) c ON c.place_id IS NOT DISTINCT FROM a.place_id
"""

RECONCILE_COUNTS_SQL = f"""
WITH cities AS (SELECT city FROM catalog_pages UNION SELECT city FROM place_details),
pages AS (SELECT city, count(*) AS total FROM catalog_pages GROUP BY city),
valid AS (SELECT city, count(*) AS n FROM ({_COUNTED}) GROUP BY city),
listed AS (SELECT city, count(*) AS n FROM ({_LISTED}) GROUP BY city),
detailed AS (SELECT city, count(*) AS n FROM ({ATTACH_DETAILS_SQL}) GROUP BY city),
failed AS (SELECT city, count(*) AS n FROM ({MISSING_DETAILS_SQL}) GROUP BY city),
rejects AS (SELECT city, count(*) FILTER (
              WHERE NOT (coalesce(status = 200, false) AND {_INTEGER_ID})) AS n
            FROM {_DETAILS} GROUP BY city),
wide AS (
  SELECT c.city, coalesce(v.n, 0) AS pages_valid,
         coalesce(p.total, 0) - coalesce(v.n, 0) AS pages_skipped,
         coalesce(l.n, 0) AS listed_ids, coalesce(d.n, 0) AS detailed_ids,
         coalesce(f.n, 0) AS failed_ids, coalesce(r.n, 0) AS detail_rejects
  FROM cities c LEFT JOIN pages p USING (city) LEFT JOIN valid v USING (city)
  LEFT JOIN listed l USING (city) LEFT JOIN detailed d USING (city)
  LEFT JOIN failed f USING (city) LEFT JOIN rejects r USING (city)
  WHERE c.city IS NOT NULL)
SELECT city, stage, CAST(rows AS BIGINT) AS rows FROM wide
UNPIVOT (rows FOR stage IN (pages_valid, pages_skipped, listed_ids, detailed_ids, failed_ids,
                            detail_rejects))
"""
