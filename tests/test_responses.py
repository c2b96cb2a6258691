"""Saved responses count as valid only when they hold one JSON value and nothing else."""

from __future__ import annotations

from urbanscope.sources import responses as R


def test_text_after_the_json_value_is_rejected(spark):
    # made-up bodies, most of them damaged
    bodies = [('{"results": [{"id": 5}], "id": 5}', True), ('{"results": [], "id": 5} trailing', False),
              ('{"results": [], "id": 5} <html>', False), ('{"results": [], "id": 5}, {"id": 6}', False),
              ('{"results": [], "id": 5}]', False), ('{"results": [], "id": 5}], [x', False),
              ('{"results": [], "id": 5}, "end"], [1', False), ('[]', False), ("", False), (None, False)]
    df = spark.createDataFrame([(i, "spb", 1, "t", 200, b) for i, (b, _) in enumerate(bodies)],
                               "request_id int, city string, page_no int, fetched_at string, "
                               "status int, body string")
    for read in (R.catalog_page_fetches, R.detail_fetches):
        got = {r["request_id"]: r["valid"] for r in read(df).collect()}
        assert got == {i: ok for i, (_, ok) in enumerate(bodies)}
    pages = spark.createDataFrame([(0, "OK", "[1]"), (1, "OK", "[1] x"), (2, "OK", "[]")],
                                  "id int, status string, results string")
    got = {r["id"]: (r["readable"], r["rejected"]) for r in R.nearby_page_status(pages).collect()}
    assert got == {0: (True, False), 1: (False, True), 2: (True, False)}
