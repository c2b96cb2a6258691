"""Venue-crawl jobs against their reference SQL on the sf0.01 tables."""

import pytest

from compare import check_against_sql
from urbanscope.plans import venue_jobs as J
from urbanscope.plans import venue_sql as S

CASES = {
    "top_reviewed_stations": (J.top_reviewed_stations, S.TOP_REVIEWED_STATIONS_SQL),
    "prepare_food_venues": (J.prepare_food_venues, S.PREPARE_FOOD_VENUES_SQL),
    "drop_raw_columns": (J.drop_raw_columns, S.DROP_RAW_COLUMNS_SQL),
    "distance_to_center": (J.distance_to_center, S.DISTANCE_TO_CENTER_SQL),
    "within_center_radius": (J.within_center_radius, S.WITHIN_CENTER_RADIUS_SQL),
    "popularity_score": (J.popularity_score, S.POPULARITY_SCORE_SQL),
    "drop_score_outliers": (J.drop_score_outliers, S.DROP_SCORE_OUTLIERS_SQL),
    "keep_frequent_groups": (J.keep_frequent_groups, S.KEEP_FREQUENT_GROUPS_SQL),
    "merge_station_aliases": (J.merge_station_aliases, S.MERGE_STATION_ALIASES_SQL),
    "merge_type_aliases": (J.merge_type_aliases, S.MERGE_TYPE_ALIASES_SQL),
    "rename_feature_columns": (J.rename_feature_columns, S.RENAME_FEATURE_COLUMNS_SQL),
    "value_counts": (J.value_counts, S.VALUE_COUNTS_SQL),
    "column_profile": (J.column_profile, S.COLUMN_PROFILE_SQL),
    "drop_repeated_venue_rows": (J.drop_repeated_venue_rows, S.DROP_REPEATED_VENUE_ROWS_SQL),
    "scan_venue_csv": (J.scan_venue_csv, S.SCAN_VENUE_CSV_SQL),
    "sink_csv": (J.sink_csv, S.SINK_CSV_SQL),
    "sink_json": (J.sink_json, S.SINK_JSON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, sf_dir, name):
    job, sql = CASES[name]
    check_against_sql(spark, duck, job, sql, sf_dir)
