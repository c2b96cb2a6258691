"""Cleaning of the raw nearby-search venue table into the prepared venue table.

The order of the steps matters and follows the cleaning job: drop the raw
response columns, measure the distance to the centre and keep the venues
within the radius, score popularity and drop outliers, keep common type lists
and then common stations, merge aliases, and finally rename the neighbour
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.functions.geo import box_filter, with_geodesic_km

# Raw response columns of the crawl that carry no feature.
RAW_RESPONSE_COLUMNS = [
    "plus_code", "business_status", "icon", "geometry", "opening_hours",
    "photos", "vicinity", "scope", "reference",
]

# Centre point (lat, lng) used by venue cleaning, and its radius in km.
CLEANING_CENTRE = (59.934199, 30.324456)
CLEANING_RADIUS_KM = 18.0
# Popularity scores at or above this value are outliers.
SCORE_CAP = 20000.0
# Minimum rows per type list, then per station among the survivors.
MIN_TYPE_ROWS = 50
MIN_STATION_ROWS = 20

# Interchange stations merged into one name (whole-value, printed lists).
STATION_ALIASES = {
    "['Спасская']": "['Садовая']",
    "['Сенная площадь']": "['Садовая']",
    "['Спортивная-2']": "['Спортивная-1']",
    "['Технологический институт-2']": "['Технологический институт-1']",
    "['Владимирская']": "['Достоевская']",
    "['Маяковская']": "['Площадь Восстания']",
    "['Невский проспект']": "['Гостиный Двор']",
    "['Звенигородская']": "['Пушкинская']",
    "['Площадь Александра Невского-2']": "['Площадь Александра Невского-1']",
}

# Equivalent type lists merged into one canonical list (whole-value, one pass).
TYPE_ALIASES = {
    "['cafe', 'bar', 'food', 'point_of_interest', 'establishment']":
        "['cafe', 'bar', 'restaurant', 'food', 'point_of_interest', 'establishment']",
    "['bar', 'restaurant', 'food', 'point_of_interest', 'establishment']":
        "['bar', 'restaurant', 'food', 'point_of_interest', 'establishment']",
    "['cafe', 'food', 'point_of_interest', 'store', 'establishment']":
        "['cafe', 'food', 'point_of_interest', 'establishment']",
    "['meal_delivery', 'restaurant', 'food', 'point_of_interest', 'establishment']":
        "['restaurant', 'meal_delivery', 'food', 'point_of_interest', 'establishment']",
    "['restaurant', 'meal_delivery', 'food', 'point_of_interest', 'establishment']":
        "['restaurant', 'food', 'point_of_interest', 'establishment']",
    "['restaurant', 'bar', 'food', 'point_of_interest', 'establishment']":
        "['bar', 'restaurant', 'food', 'point_of_interest', 'establishment']",
    "['bakery', 'cafe', 'food', 'point_of_interest', 'store', 'establishment']":
        "['cafe', 'bakery', 'food', 'point_of_interest', 'store', 'establishment']",
    "['meal_takeaway', 'restaurant', 'food', 'point_of_interest', 'establishment']":
        "['meal_delivery', 'meal_takeaway', 'restaurant', 'food', 'point_of_interest', 'establishment']",
}

# Long neighbour-count names of the crawl and their short, SQL-safe names.
FEATURE_RENAMES = {
    "quantity_of_nearest_museum": "n_nearest_museums",
    "quantity_of_nearest_art_gallery": "n_nearest_art_galleries",
    "quantity_of_nearest_shopping_mall": "n_nearest_shopping_malls",
    "quantity_of_nearest_places_tourist_attraction": "n_nearest_tourist_attractions",
    "quantity_of_same_establishment": "n_nearest_same_establishments",
    "distance_to_center, km": "distance_to_center_km",
}

# Column order of the prepared venue table.
PREPARED_COLUMNS = [
    "id", "name", "price_level", "rating", "types", "user_ratings_total", "lat", "lng",
    "closest_metro", "closest_metro_km", "n_nearest_museums", "n_nearest_art_galleries",
    "n_nearest_shopping_malls", "n_nearest_tourist_attractions",
    "n_nearest_same_establishments", "opportunity_take_away", "distance_to_center_km",
    "result",
]


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def drop_raw_columns(df: DataFrame, columns=RAW_RESPONSE_COLUMNS) -> DataFrame:
    """Remove the raw response columns; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def add_distance_to_center(df: DataFrame, centre=CLEANING_CENTRE,
                           out: str = "distance_to_center_km",
                           within: float | None = None) -> DataFrame:
    """Add the geodesic km from (lat, lng) to a fixed centre."""
    return with_geodesic_km(df, out, "lat", "lng", centre[0], centre[1], within)


def within_center_radius(df: DataFrame, centre=CLEANING_CENTRE,
                         radius_km: float = CLEANING_RADIUS_KM,
                         out: str = "distance_to_center_km") -> DataFrame:
    """Keep rows strictly closer than ``radius_km`` to ``centre``, with the distance.

    A bounding box goes first: it is pushed to the scan and skips the
    trigonometry for far rows. Null coordinates drop.
    """
    if radius_km <= 0:
        return add_distance_to_center(df.limit(0), centre, out)
    boxed = df.filter(box_filter(F.col("lat"), F.col("lng"), centre[0], centre[1], radius_km))
    return add_distance_to_center(boxed, centre, out, radius_km).filter(F.col(out) < radius_km)


def add_popularity_score(df: DataFrame) -> DataFrame:
    """``result = rating * user_ratings_total``; a NaN or null factor gives null."""
    return df.withColumn(
        "result", nan_to_null(F.col("rating")) * nan_to_null(F.col("user_ratings_total"))
    )


def drop_score_outliers(df: DataFrame, cap: float = SCORE_CAP) -> DataFrame:
    """Keep rows whose score is strictly below ``cap``; null scores drop."""
    return df.filter(F.col("result") < cap)


def keep_frequent(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep rows whose ``key`` value occurs in at least ``min_rows`` rows.

    The counts are a map-side combined aggregate, one row per distinct key;
    the semi join back is planned as a broadcast by adaptive execution once
    the aggregate's real size is known, and as a skew-aware shuffle join
    beyond that size. A null key is never kept.
    """
    frequent = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_rows)
        .select(key)
    )
    return df.join(frequent, on=key, how="left_semi")


def keep_frequent_groups(df: DataFrame, min_type_rows: int = MIN_TYPE_ROWS,
                         min_station_rows: int = MIN_STATION_ROWS) -> DataFrame:
    """Common type lists first, then common stations among the survivors."""
    return keep_frequent(keep_frequent(df, "types", min_type_rows), "closest_metro",
                         min_station_rows)


def replace_whole_values(c: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement in one pass: mapped values never chain."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def merge_station_aliases(df: DataFrame, mapping=STATION_ALIASES) -> DataFrame:
    return df.withColumn("closest_metro", replace_whole_values(F.col("closest_metro"), mapping))


def merge_type_aliases(df: DataFrame, mapping=TYPE_ALIASES) -> DataFrame:
    return df.withColumn("types", replace_whole_values(F.col("types"), mapping))


def rename_feature_columns(df: DataFrame, renames=FEATURE_RENAMES) -> DataFrame:
    present = {k: v for k, v in renames.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def prepare_food_venues(
    crawl: DataFrame,
    centre=CLEANING_CENTRE,
    radius_km: float = CLEANING_RADIUS_KM,
    cap: float = SCORE_CAP,
    min_type_rows: int = MIN_TYPE_ROWS,
    min_station_rows: int = MIN_STATION_ROWS,
) -> DataFrame:
    """Raw crawl rows to the prepared 18-column venue table, repeats counted."""
    df = drop_raw_columns(crawl)
    df = within_center_radius(df, centre, radius_km)
    df = drop_score_outliers(add_popularity_score(df), cap)
    df = keep_frequent_groups(df, min_type_rows, min_station_rows)
    df = merge_type_aliases(merge_station_aliases(df))
    return rename_feature_columns(df).select(*PREPARED_COLUMNS)


def station_ranking(prepared: DataFrame) -> DataFrame:
    """Venues and mean review count per station, ranked from the highest mean.

    The ranking window runs over the aggregate, one row per station.
    """
    per_station = prepared.groupBy("closest_metro").agg(
        F.count(F.lit(1)).alias("n_venues"),
        F.avg("user_ratings_total").alias("avg_ratings_count"),
    )
    order = Window.orderBy(F.col("avg_ratings_count").desc_nulls_last())
    return per_station.withColumn("rank", F.rank().over(order))
