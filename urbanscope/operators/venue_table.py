"""The stored venue table: schema enforcement, rejects, latest version per key,
and per-station review averages.

Rows arrive as an insert log with an increasing ``ingest_seq``. A venue is
keyed by ``(types, id)``; the row with the highest ``ingest_seq`` is its
current version, whatever its ``inserted_at`` says, so late rows still win by
arrival number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stored columns and types, in table order.
VENUE_SCHEMA = [
    ("id", "string"), ("name", "string"), ("price_level", "double"), ("rating", "double"),
    ("types", "string"), ("user_ratings_total", "double"), ("lat", "double"),
    ("lng", "double"), ("closest_metro", "string"), ("closest_metro_km", "double"),
    ("n_nearest_museums", "bigint"), ("n_nearest_art_galleries", "bigint"),
    ("n_nearest_shopping_malls", "bigint"), ("n_nearest_tourist_attractions", "bigint"),
    ("n_nearest_same_establishments", "bigint"), ("opportunity_take_away", "bigint"),
    ("distance_to_center_km", "double"), ("result", "double"),
]
NULLABLE = {"price_level", "rating", "user_ratings_total"}
REQUIRED = [name for name, _ in VENUE_SCHEMA if name not in NULLABLE]
KEY = ["types", "id"]


def enforce_schema(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast inserts to the stored types; split accepted rows from rejects.

    A reject carries ``ingest_seq`` and ``failed_column``, the first required
    column that is null.
    """
    cast = inserts.select(
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        *([F.col("inserted_at")] if "inserted_at" in inserts.columns else []),
        *[F.col(name).cast(t).alias(name) for name, t in VENUE_SCHEMA],
    )
    failed = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    tagged = cast.withColumn("failed_column", failed)
    accepted = tagged.filter(F.col("failed_column").isNull()).drop("failed_column")
    rejects = tagged.filter(F.col("failed_column").isNotNull())
    return accepted, rejects


def type_folder(types: str = "types") -> F.Column:
    """The partition value of a type list.

    A partition folder cannot tell the empty text from null, so tables are
    partitioned by this prefixed value and keep ``types`` inside their files.
    """
    return F.concat(F.lit("t="), F.col(types))


def latest_version(rows: DataFrame, key: list[str] = KEY, seq: str = "ingest_seq") -> DataFrame:
    """The row with the highest ``seq`` per key, via one ``max_by`` aggregation
    that combines a key's versions before the shuffle."""
    payload = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*payload), F.col(seq)).alias("_v"))
        .select(*key, "_v.*")
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def avg_ratings_by_metro(rows: DataFrame) -> DataFrame:
    """Mean non-null ``user_ratings_total`` per station, ascending, nulls last."""
    return (
        rows.groupBy("closest_metro")
        .agg(F.avg("user_ratings_total").alias("avg_ratings_count"))
        .orderBy(F.col("avg_ratings_count").asc_nulls_last())
    )


def avg_state_by_metro(rows: DataFrame, batch: str = "batch_day") -> DataFrame:
    """Mergeable average states ``(ratings_sum, ratings_count)`` per batch and station.

    Batches are the UTC date of ``inserted_at``. Merging sums both parts, so
    the merged average equals the average over all rows for any batching.
    """
    return (
        rows.withColumn(batch, utc_date(F.col("inserted_at")))
        .groupBy(batch, "closest_metro")
        .agg(
            F.coalesce(F.sum("user_ratings_total"), F.lit(0.0)).alias("ratings_sum"),
            F.count("user_ratings_total").alias("ratings_count"),
        )
    )


def merge_avg_states(states: DataFrame) -> DataFrame:
    """Combine average states into the average per station."""
    return states.groupBy("closest_metro").agg(
        F.try_divide(F.sum("ratings_sum"), F.sum("ratings_count")).alias("avg_ratings_count")
    )


def extend_avg_states(rows: DataFrame, path: str) -> DataFrame:
    """Add the inserts of ``rows`` not counted yet to the average states saved at ``path``.

    Every run appends its own states with the highest ``ingest_seq`` they count.
    The next run starts behind it, so an insert is never counted twice, however
    late its ``inserted_at`` is. Returns all saved states; several runs may have
    one for the same day and station.
    """
    spark = rows.sparkSession
    try:
        counted = spark.read.parquet(path).agg(F.max("last_seq")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        counted = None
    new = rows if counted is None else rows.where(F.col("ingest_seq") > counted)
    last = new.agg(F.max("ingest_seq")).first()[0]
    if last is not None or counted is None:
        avg_state_by_metro(new.where(F.col("ingest_seq") <= last) if last is not None else new).withColumn(
            "last_seq", F.lit(last).cast("long")
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def running_avg_by_metro(states: DataFrame) -> DataFrame:
    """Each station's average review count as it stood after every day with inserts.

    ``states`` may hold several states per day and station. Running totals are
    taken over days, one row each, so no station is long.
    """
    days = states.groupBy("batch_day", "closest_metro").agg(
        F.sum("ratings_sum").alias("ratings_sum"), F.sum("ratings_count").alias("ratings_count")
    )
    so_far = Window.partitionBy("closest_metro").orderBy("batch_day")
    count = F.sum("ratings_count").over(so_far)
    return days.select(
        "batch_day", "closest_metro", count.alias("ratings_count"),
        F.try_divide(F.sum("ratings_sum").over(so_far), count).alias("avg_ratings_count"),
    )
