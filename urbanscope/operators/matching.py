"""The same place in two sources: catalogue places matched with crawled venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanscope.operators.spatial import pairs_within
from urbanscope.session import stored

# Two records of one place are closer than this, in km ...
MATCH_KM = 0.2
# ... and at most one in so many characters of their names differs.
MATCH_CHARS = 5


def name_key(name: str) -> Column:
    """A name in lower case with letters and numbers only."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def latest_venues(sightings: DataFrame) -> DataFrame:
    """Every crawled venue as it was last seen."""
    columns = [c for c in sightings.columns if c != "id"]
    return sightings.groupBy("id").agg(
        F.max_by(F.struct(*columns), F.struct("crawled_at", "crawl_seq")).alias("v")
    ).select("id", "v.*")


def _rare_pairs(keys: DataFrame, name: str) -> DataFrame:
    """The letter pairs of each name, numbered where they repeat."""
    letters = F.sequence(F.lit(1), F.length(name) - 1)
    found = keys.where(F.length(name) > 1).select(name, F.explode(F.transform(letters, lambda i: F.substring(name, i, F.lit(2)))).alias("pair"))
    return found.groupBy(name, "pair").agg(F.count("*").alias("times")).select(
        name, "pair", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("nth")
    )


def alike_names(places: DataFrame, venues: DataFrame) -> DataFrame:
    """``place_key``, ``venue_key`` and ``edits`` of distinct names that nearly agree.

    One edit changes at most two of a name's letter pairs, and a name of n
    letters can have n / 4 edits. So two such names share one of their rarest
    2 * (n / 4) + 1 pairs, and only names that do are compared.
    """
    sides = {"place_key": places.select("place_key").distinct(), "venue_key": venues.select("venue_key").distinct()}
    pairs = {name: stored(_rare_pairs(keys, name), "letter-pairs") for name, keys in sides.items()}
    common = pairs["place_key"].select("pair", "nth").union(pairs["venue_key"].select("pair", "nth")).groupBy("pair", "nth").agg(F.count("*").alias("n"))
    rare = {
        name: found.join(common, ["pair", "nth"])
        .withColumn("rank", F.row_number().over(Window.partitionBy(name).orderBy("n", "pair", "nth")))
        .where(F.col("rank") <= 2 * F.floor(F.length(name) / 4) + 1).select(name, "pair", "nth")
        for name, found in pairs.items()
    }
    longer = F.greatest(F.length("place_key"), F.length("venue_key"))
    shared = rare["place_key"].join(rare["venue_key"].hint("merge"), ["pair", "nth"]).where(
        F.abs(F.length("place_key") - F.length("venue_key")) * MATCH_CHARS <= longer
    ).select("place_key", "venue_key").where("place_key != venue_key").distinct()
    equal = sides["place_key"].join(sides["venue_key"], F.col("place_key") == F.col("venue_key")).select("*", F.lit(0).alias("edits"))
    return equal.union(
        shared.withColumn("edits", F.levenshtein("place_key", "venue_key")).where(F.col("edits") * MATCH_CHARS <= longer)
    )


def same_places(places: DataFrame, venues: DataFrame) -> DataFrame:
    """Pairs ``place_id``, ``venue_id`` of records that are each other's best match.

    ``places`` has ``place_id``, ``title``, ``lat`` and ``lng``; ``venues`` has ``id``,
    ``name``, ``lat`` and ``lng``. Records match when they are near and their
    names nearly agree. The best match has the fewest different characters,
    then the shortest distance, then the lowest id; no record is in two pairs.
    """
    # Of records with one name at one point only the lowest id can be a best match.
    left = places.groupBy(name_key("title").alias("place_key"), "lat", "lng").agg(F.min("place_id").alias("place_id"))
    right = venues.groupBy(name_key("name").alias("venue_key"), F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng")).agg(
        F.min("id").alias("venue_id")
    )
    left, right = left.where("place_key != ''"), right.where("venue_key != ''")
    names = stored(alike_names(left, right), "alike-names")
    alike = stored(pairs_within(left.join(names.hint("merge"), "place_key"), right, MATCH_KM, keys=["venue_key"]).select(
        "place_id", "venue_id", "edits", "dist_km"
    ), "alike-places")
    best_venue = alike.groupBy("place_id").agg(F.min(F.struct("edits", "dist_km", "venue_id")).alias("v"))
    best_place = alike.groupBy("venue_id").agg(F.min(F.struct("edits", "dist_km", "place_id")).alias("p"))
    return best_venue.select("place_id", "v.venue_id").join(best_place.select("p.place_id", "venue_id"), ["place_id", "venue_id"])


def merge_place_sources(unified: DataFrame, sightings: DataFrame) -> DataFrame:
    """Unified places with ``venue_id``, ``venue_rating`` and ``venue_ratings_total``.

    These come from the crawled venue that is the same place, at its latest
    sighting, and are null where there is none.
    """
    venues = latest_venues(sightings)
    pairs = same_places(unified.withColumnRenamed("id_KudaGo", "place_id"), venues)
    found = pairs.join(venues.select(
        F.col("id").alias("venue_id"), F.col("rating").alias("venue_rating"), F.col("user_ratings_total").alias("venue_ratings_total")
    ).hint("merge"), "venue_id")
    return unified.join(found.withColumnRenamed("place_id", "id_KudaGo").hint("merge"), "id_KudaGo", "left").select(
        *unified.columns, "venue_id", "venue_rating", "venue_ratings_total"
    )
