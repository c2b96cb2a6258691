"""Saved API responses: catalogue list pages, place details and nearby-search pages.

Responses are stored as JSON text, one response per row. Each is parsed
with an explicit schema by ``from_json``; a response that does not parse
yields nulls, which the operators turn into a rejects table with a reason
instead of failing the job. Only the fields the jobs read are declared, so
the parser skips the rest (long descriptions, photos) without building them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One element of a catalogue list page.
CATALOG_ENTRY_SCHEMA = "id bigint, title string"
# Catalogue list page: elements are kept as JSON text first so that a page
# whose results is an array is accepted whatever its elements hold.
CATALOG_PAGE_SCHEMA = "results array<string>"

# A place detail record, as far as the jobs read it.
DETAIL_SCHEMA = (
    "id bigint, title string, address string, timetable string, subway string, "
    "categories array<string>, images array<struct<image:string>>, "
    "coords struct<lat:double,lon:double>, favorites_count bigint, "
    "comments_count bigint, events_count bigint"
)

# One nearby-search result.
NEARBY_RESULT_SCHEMA = (
    "place_id string, name string, "
    "geometry struct<location:struct<lat:double,lng:double>>, "
    "rating double, user_ratings_total bigint, price_level bigint, "
    "types array<string>, vicinity string, business_status string"
)
NEARBY_RESULTS_SCHEMA = "array<string>"


def parse_json(text: Column, schema: str) -> Column:
    """``text`` read with ``schema``; null unless it holds exactly one JSON value.

    ``from_json`` alone stops after the first value and ignores what follows
    it. Put into an array before a last element, the text must be exactly the
    first one: a bracket too many would end the array before that. The last
    element is a hash of the text, which no text can hold.
    """
    mark = F.xxhash64(text).cast("string")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>")
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1)) == mark)
    return F.when(whole, F.from_json(text, schema))


def parse_catalog_page(body: Column) -> Column:
    """The page's ``results`` as an array of JSON texts; null unless the body
    is a JSON object whose ``results`` is an array."""
    return parse_json(body, CATALOG_PAGE_SCHEMA)["results"]


def catalog_page_fetches(pages: DataFrame) -> DataFrame:
    """Every catalogue fetch with ``valid`` and, for invalid ones, ``reason``.

    A fetch is valid when its status is 200 and its body is a JSON object
    whose ``results`` is an array.
    """
    results = parse_catalog_page(F.col("body"))
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(results.isNull(), F.lit("unparsable_body"))
    )
    return pages.select(
        "request_id", "city", "page_no", "fetched_at", "status",
        F.when(reason.isNull(), results).alias("results"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def latest_valid(fetches: DataFrame, keys: list[str]) -> DataFrame:
    """The latest valid fetch per key: highest ``fetched_at``, then ``request_id``.

    Uses ``max_by`` over a struct of the ordering columns, an aggregate that
    combines map-side: a key fetched a million times is reduced in each task
    before the shuffle, unlike a ranking window, which sorts every copy.
    """
    order = F.struct("fetched_at", "request_id")
    payload = [c for c in fetches.columns if c not in keys]
    best = (
        fetches.filter("valid")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), order).alias("_best"))
    )
    return best.select(*keys, "_best.*")


def flatten_catalog_entries(fetches: DataFrame) -> DataFrame:
    """One row per element of ``results``, with its 0-based ``pos``, id and title."""
    exploded = fetches.select(
        *[c for c in fetches.columns if c != "results"],
        F.posexplode("results").alias("pos", "_entry"),
    )
    entry = F.from_json("_entry", CATALOG_ENTRY_SCHEMA)
    return exploded.withColumn("id", entry["id"]).withColumn("title", entry["title"]).drop(
        "_entry"
    )


def detail_fetches(details: DataFrame) -> DataFrame:
    """Every detail fetch with its parsed record ``d``, ``valid`` and ``reason``.

    A detail is valid when its status is 200 and its body is a JSON object
    with a non-null integer ``id``.
    """
    parsed = parse_json(F.col("body"), DETAIL_SCHEMA)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(parsed["id"].isNull(), F.lit("unparsable_body"))
    )
    return (
        details.withColumn("d", parsed)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def detail_columns(d: str = "d") -> list[Column]:
    """The flat detail fields read by the catalogue jobs."""
    return [
        F.col(f"{d}.title").alias("title"),
        F.col(f"{d}.address").alias("address"),
        F.col(f"{d}.timetable").alias("timetable"),
        F.col(f"{d}.categories").alias("categories"),
        F.col(f"{d}.coords.lat").alias("lat"),
        F.col(f"{d}.coords.lon").alias("lng"),
        F.col(f"{d}.favorites_count").alias("favorites_count"),
        F.col(f"{d}.comments_count").alias("comments_count"),
        F.col(f"{d}.events_count").alias("events_count"),
    ]


def nearby_page_status(pages: DataFrame) -> DataFrame:
    """Nearby pages with ``results_list`` (JSON texts), ``readable`` and ``rejected``.

    A page is readable when its status is OK and ``results`` parses as a JSON
    array; an OK page whose results do not parse is rejected.
    """
    parsed = parse_json(F.col("results"), NEARBY_RESULTS_SCHEMA)
    ok = F.col("status") == "OK"
    return (
        pages.withColumn("results_list", F.when(ok, parsed))
        .withColumn("readable", F.coalesce(ok & parsed.isNotNull(), F.lit(False)))
        .withColumn("rejected", F.coalesce(ok & parsed.isNull(), F.lit(False)))
    )


def flatten_nearby_results(pages: DataFrame) -> DataFrame:
    """One row per result of a readable nearby page, repeats kept."""
    status = nearby_page_status(pages).filter("readable")
    exploded = status.select(
        "request_id", "search_type", "center_no", "page_no", "fetched_at",
        F.posexplode("results_list").alias("pos", "_r"),
    )
    r = F.from_json("_r", NEARBY_RESULT_SCHEMA)
    return exploded.select(
        "request_id", "search_type", "center_no", "page_no", "fetched_at", "pos",
        r["place_id"].alias("place_id"),
        r["name"].alias("name"),
        r["geometry"]["location"]["lat"].alias("lat"),
        r["geometry"]["location"]["lng"].alias("lng"),
        r["rating"].alias("rating"),
        r["user_ratings_total"].alias("user_ratings_total"),
        r["price_level"].alias("price_level"),
        r["types"].alias("types"),
        r["vicinity"].alias("vicinity"),
    )
