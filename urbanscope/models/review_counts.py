"""Review counts to expect where there are none yet.

Both models work on ``ln(1 + reviews)``, since a few venues have thousands of
reviews and most have some dozens. One learns from what is around a venue, the
other from location alone, so that it also answers for places without a venue.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.models.features import split_column
from urbanscope.operators import venues as V
from urbanscope.operators.matching import latest_venues
from urbanscope.operators.spatial import cell_of, default_cell_deg, has_point

# What is known of a venue before anyone has rated it.
SURROUNDINGS = [
    "price_level", "lat", "lng", "closest_metro_km", "n_nearest_museums", "n_nearest_art_galleries",
    "n_nearest_shopping_malls", "n_nearest_tourist_attractions", "n_nearest_same_establishments",
    "opportunity_take_away", "distance_to_center_km",
]
# Kinds of venue that a type list may name, in any order and combination.
KINDS = ["bar", "bakery", "cafe", "meal_delivery", "meal_takeaway", "restaurant", "store"]
RIDGE = 0.001

# Location model: the finest cells are 1 km wide, and each wider one joins 2 x 2.
CELL_KM = 1.0
CELL_LEVELS = 5
# A cell with this many venues weighs its own mean as much as that of the wider cell.
CELL_PRIOR = 5.0


def _reviews(log_count: Column, highest: Column) -> Column:
    """A log count as a finite number of reviews, none below 0 or above all those learned from."""
    return F.expm1(F.greatest(F.lit(0.0), F.least(log_count, highest)))


def venues_with_roles(crawl: DataFrame, prepared: DataFrame) -> DataFrame:
    """Prepared venues as ``train`` or ``test`` and the crawl's unrated ones as ``new``.

    An unrated venue has no review count and lies within the cleaning radius.
    Adds ``role`` and ``y``, the review count, to the columns the model reads.
    """
    unrated = V.within_center_radius(V.drop_raw_columns(crawl).where(F.col("user_ratings_total").isNull()))
    unrated = V.rename_feature_columns(V.merge_type_aliases(unrated))

    def columns(df: DataFrame, role: Column) -> DataFrame:
        return df.select(
            "id", role.alias("role"), F.col("user_ratings_total").cast("double").alias("y"),
            *[V.nan_to_null(F.col(c).cast("double")).alias(c) for c in SURROUNDINGS],
            *[F.coalesce(F.contains("types", F.lit(f"'{k}'")), F.lit(False)).cast("double").alias(f"is_{k}")
              for k in KINDS],
        )

    return columns(prepared, split_column("id")).unionByName(columns(unrated, F.lit("new")))


def predict_from_surroundings(venues: DataFrame) -> DataFrame:
    """``id``, ``role``, ``y`` and the ``prediction`` of every test and new venue.

    ``venues`` is a stored table made by :func:`venues_with_roles`. A ridge
    regression is solved from sums over the train rows, so the driver sees one
    small matrix whatever their number. Missing features count as their mean
    over the train rows. Without train rows there are no predictions.
    """
    train = venues.where("role = 'train'").withColumn("log_count", F.log1p("y"))
    highest = train.agg(F.max("log_count")).first()[0]
    if highest is None:
        return venues.select("id", "role", "y", F.lit(None).cast("double").alias("prediction"))
    known = train.agg(*[F.count(c).alias(c) for c in SURROUNDINGS]).first()
    gaps = [c for c in SURROUNDINGS if known[c]]
    model = Pipeline(stages=[
        Imputer(inputCols=gaps, outputCols=[f"{c}_known" for c in gaps]),
        VectorAssembler(inputCols=[*(f"{c}_known" for c in gaps), *(f"is_{k}" for k in KINDS)], outputCol="features"),
        LinearRegression(labelCol="log_count", predictionCol="log_guess", solver="normal", regParam=RIDGE),
    ]).fit(train)
    guess = _reviews(F.col("log_guess"), F.lit(highest))
    return model.transform(venues).select(
        "id", "role", "y", F.when(F.col("role") != "train", guess).alias("prediction")
    )


def predict_from_location(places: DataFrame) -> DataFrame:
    """``places`` with a ``prediction`` for all rows but train venues.

    ``places`` is a stored table with ``lat``, ``lng``, ``split`` and ``y``, the
    review count; rows whose split is ``train`` are learned from. The guess at a
    place starts from the mean over all train venues and moves towards the mean
    in ever smaller cells around it, further the more venues a cell has. Rows
    are summed up per cell first, and the rest works on cells. Places without
    coordinates get the overall mean; without train venues there are no
    predictions.
    """
    log_count = F.when(F.col("split") == "train", F.log1p("y"))
    overall, highest = places.agg(F.avg(log_count), F.max(log_count)).first()
    if overall is None:
        return places.withColumn("prediction", F.lit(None).cast("double"))
    cy, cx = cell_of(F.col("lat"), F.col("lng"), default_cell_deg(CELL_KM))
    located = places.withColumn("cy", F.when(has_point("lat", "lng"), cy)).withColumn("cx", F.when(has_point("lat", "lng"), cx))
    cells = located.where("cy IS NOT NULL").groupBy("cy", "cx").agg(
        F.coalesce(F.sum(log_count), F.lit(0.0)).alias("total"), F.count(log_count).alias("n")
    )
    guess = F.lit(overall)
    for level in reversed(range(CELL_LEVELS)):
        around = Window.partitionBy(F.floor(F.col("cy") / 2**level), F.floor(F.col("cx") / 2**level))
        cells = cells.withColumn("guess", (F.sum("total").over(around) + CELL_PRIOR * guess)
                                 / (F.sum("n").over(around) + CELL_PRIOR))
        guess = F.col("guess")
    guess = _reviews(F.coalesce("guess", F.lit(overall)), F.lit(highest))
    known = located.join(cells.select("cy", "cx", "guess"), ["cy", "cx"], "left")
    return known.select(
        *places.columns, F.when(F.coalesce(F.col("split") != "train", F.lit(True)), guess).alias("prediction")
    )


def venues_and_sites(sightings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Crawled venues at their latest sighting and grid nodes as one table of places.

    Venues whose latest sighting has no review count are left out. ``kind`` tells
    ``venue`` from ``site``; a site's ``id`` is its grid and node number.
    """
    venues = latest_venues(sightings).withColumn("y", V.nan_to_null(F.col("user_ratings_total"))).where("y IS NOT NULL").select(
        F.lit("venue").alias("kind"), "id", "lat", "lng", "y", split_column("id").alias("split")
    )
    return venues.unionByName(nodes.select(
        F.lit("site").alias("kind"), F.concat_ws("/", "grid_id", "node_no").alias("id"), "lat", "lng",
        F.lit(None).cast("double").alias("y"), F.lit(None).cast("string").alias("split"),
    ))


def log_error_report(predictions: DataFrame, role: str) -> DataFrame:
    """One row: the mean squared log error over test rows, and that of guessing the train mean.

    ``role`` names the column that tells ``train`` from ``test``.
    """
    log_count = F.log1p("y")
    mean = predictions.where(F.col(role) == "train").agg(F.avg(log_count)).first()[0]
    return predictions.where(F.col(role) == "test").agg(
        F.count("*").alias("n_test"),
        F.avg(F.pow(F.log1p("prediction") - log_count, F.lit(2))).alias("model_error"),
        F.avg(F.pow(F.lit(mean).cast("double") - log_count, F.lit(2))).alias("constant_error"),
    )
