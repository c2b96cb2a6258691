"""Place-list and grid jobs against their reference SQL on the sf0.01 tables."""

import pytest

from compare import check_against_sql
from urbanscope.plans import grid_jobs, place_jobs as J
from urbanscope.plans import place_sql as S

CASES = {
    "drop_uncategorised": (J.drop_uncategorised, S.DROP_UNCATEGORISED_SQL),
    "places_without_station": (J.places_without_station, S.PLACES_WITHOUT_STATION_SQL),
    "normalise_names": (J.normalise_names, S.NORMALISE_NAMES_SQL),
    "category_key": (J.category_key, S.CATEGORY_KEY_SQL),
    "flatten_coords": (J.flatten_coords, S.FLATTEN_COORDS_SQL),
    "distance_to_station": (J.distance_to_station, S.DISTANCE_TO_STATION_SQL),
    "distance_to_landmark": (J.distance_to_landmark, S.DISTANCE_TO_LANDMARK_SQL),
    "similar_places_nearby": (J.similar_places_nearby, S.SIMILAR_PLACES_NEARBY_SQL),
    "category_count_nearby": (J.category_count_nearby, S.CATEGORY_COUNT_NEARBY_SQL),
    "places_per_station": (J.places_per_station, S.PLACES_PER_STATION_SQL),
    "radius_split": (J.radius_split, S.RADIUS_SPLIT_SQL),
    "enrich_place_list": (J.enrich_place_list, S.ENRICH_PLACE_LIST_SQL),
    "sort_places": (J.sort_places, S.SORT_PLACES_SQL),
    "save_place_list": (J.save_place_list, S.SAVE_PLACE_LIST_SQL),
    "sample_rows": (J.sample_rows, S.SAMPLE_ROWS_SQL),
    "geo_grid": (grid_jobs.geo_grid, S.GEO_GRID_SQL),
    "grid_summary": (grid_jobs.grid_summary, S.GRID_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, sf_dir, name):
    job, sql = CASES[name]
    check_against_sql(spark, duck, job, sql, sf_dir)
