"""Venue-table jobs against their reference SQL on the sf0.01 tables."""

import pytest

from compare import check_against_sql
from urbanscope.plans import stream_jobs, table_jobs as J
from urbanscope.plans import table_sql as S

CASES = {
    "venue_table": (J.venue_table, S.VENUE_TABLE_SQL),
    "latest_venue_version": (J.latest_venue_version, S.LATEST_VENUE_VERSION_SQL),
    "load_venue_table": (J.load_venue_table, S.LOAD_VENUE_TABLE_SQL),
    "avg_ratings_by_metro": (J.avg_ratings_by_metro, S.AVG_RATINGS_BY_METRO_SQL),
    "avg_state_by_metro": (J.avg_state_by_metro, S.AVG_STATE_BY_METRO_SQL),
    "stream_avg_by_metro": (stream_jobs.stream_avg_by_metro, S.STREAM_AVG_BY_METRO_SQL),
    "upsert_venue_table": (stream_jobs.upsert_venue_table, S.UPSERT_VENUE_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, sf_dir, name):
    job, sql = CASES[name]
    check_against_sql(spark, duck, job, sql, sf_dir)
