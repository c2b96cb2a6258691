"""Unified place records: 27 fields against DuckDB SQL over the same tables,
the hours map against the plain reading of the parsing rules."""

from __future__ import annotations

from compare import assert_same_rows
from test_hours_oracle import parse
from urbanscope.operators.unified import UNIFIED_COLUMNS
from urbanscope.plans import unified_jobs, unified_sql


def test_unify_places_matches_sql_and_rules(spark, duck, sf_dir):
    got = unified_jobs.unify_places(spark, sf_dir).collect()
    fields = [c for c in UNIFIED_COLUMNS if c != "open_hours"]
    expected = duck.execute(unified_sql.UNIFIED_FIELDS_SQL).fetchall()
    assert_same_rows([tuple(r[c] for c in fields) for r in got],
                     [row[:-1] for row in expected], fields)
    hours = {r["id_KudaGo"]: r["open_hours"] for r in got}
    for row in expected:
        h = hours[row[fields.index("id_KudaGo")]]
        got_h = None if h is None else {k: list(v) for k, v in h.items()}
        assert got_h == parse(row[-1]), row[-1]


def test_timetable_frequency_matches_sql_rules_and_order(spark, duck, sf_dir):
    got = unified_jobs.timetable_frequency(spark, sf_dir).collect()
    expected = duck.execute(unified_sql.TIMETABLE_COUNTS_SQL).fetchall()
    assert_same_rows([(r["timetable"], r["count"], r["first_request_id"]) for r in got],
                     expected)
    for r in got:
        h = None if r["open_hours"] is None else {k: list(v) for k, v in r["open_hours"].items()}
        assert h == parse(r["timetable"]), r["timetable"]
    keys = [(-r["count"], r["first_request_id"]) for r in got]
    assert keys == sorted(keys)
