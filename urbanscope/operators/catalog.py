"""Catalogue jobs over saved responses: list pages to place ids, ids to details.

The catalogue is crawled in two passes: list pages give each city's place
ids and titles, then one detail request per id gives the full record. Both
passes are replayed here from the saved responses, with every failed or
superseded response accounted for instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.operators.ordering import number_rows
from urbanscope.sources import responses as R

# Stages reported by reconcile_counts, in pipeline order.
RECONCILE_STAGES = [
    "pages_valid", "pages_skipped", "listed_ids", "detailed_ids", "failed_ids",
    "detail_rejects",
]


def catalog_fetches(pages: DataFrame) -> DataFrame:
    """Every list-page fetch with ``valid``, ``reason`` and parsed ``results``."""
    return R.catalog_page_fetches(pages)


def counted_pages(pages: DataFrame) -> DataFrame:
    """The latest valid fetch of each (city, page_no)."""
    fetches = catalog_fetches(pages).select(
        "city", "page_no", "request_id", "fetched_at", "results", "valid"
    )
    return R.latest_valid(fetches, ["city", "page_no"])


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Fetches that do not count, with their reason: an invalid response, or
    ``superseded`` by a later valid fetch of the same page."""
    fetches = catalog_fetches(pages)
    kept = counted_pages(pages).select("request_id", F.lit(True).alias("_kept"))
    return (
        fetches.join(kept, "request_id", "left")
        .filter(F.col("_kept").isNull())
        .select("request_id", "city", "page_no",
                F.coalesce("reason", F.lit("superseded")).alias("reason"))
    )


def catalog_entries(pages: DataFrame) -> DataFrame:
    """One row per listed place of each counted page: city, page_no, pos, id, title."""
    entries = R.flatten_catalog_entries(counted_pages(pages))
    return entries.select(
        "city", "page_no", F.col("pos").cast("int").alias("pos"), "id", "title"
    )


def all_fetched_entries(pages: DataFrame) -> DataFrame:
    """Entries of every valid fetch, repeated fetches of a page included."""
    fetches = catalog_fetches(pages).filter("valid")
    entries = R.flatten_catalog_entries(fetches)
    return entries.select(
        "request_id", "city", "page_no", F.col("pos").cast("int").alias("pos"), "id", "title"
    )


def place_ids(pages: DataFrame) -> DataFrame:
    """Each city's listed places sorted by id, ties by (page_no, pos), numbered
    from 0 within the city. Entries without an id are dropped."""
    entries = catalog_entries(pages).filter(F.col("id").isNotNull())
    numbered = number_rows(entries, ["id", "page_no", "pos"], out="seq", group=["city"])
    return numbered.select("city", "seq", "id", "title")


def listed_ids(ids: DataFrame) -> DataFrame:
    """Distinct (city, id) pairs with the title first listed for them."""
    return ids.groupBy("city", "id").agg(F.min_by("title", "seq").alias("title"))


def detail_summary(details: DataFrame) -> DataFrame:
    """Per requested ``place_id``: all fetches, valid fetches and the latest valid one.

    One aggregation: the counts and the latest valid record (``max_by`` on
    ``(fetched_at, request_id)`` among valid rows) combine map-side.
    """
    fetches = R.detail_fetches(details)
    order = F.when(F.col("valid"), F.struct("fetched_at", "request_id"))
    best = F.struct("request_id", "fetched_at", "city", "d")
    return fetches.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if("valid").alias("n_valid"),
        F.max_by(F.when(F.col("valid"), best), order).alias("latest"),
    )


def current_place_details(details: DataFrame) -> DataFrame:
    """Per place_id: the latest valid fetch (null when none) and fetch counts."""
    s = detail_summary(details)
    return s.select(
        "place_id",
        F.col("latest.request_id").alias("request_id"),
        F.col("latest.fetched_at").alias("fetched_at"),
        "n_fetches", "n_valid",
    )


def listed_with_details(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Every listed (city, id) with its title, fetch count and latest valid
    detail (null when none): the one join the detail outputs derive from."""
    listed = listed_ids(place_ids(pages))
    summary = detail_summary(details).select(
        F.col("place_id").alias("id"), "n_fetches", "latest"
    )
    return listed.join(summary, "id", "left")


def detailed(joined: DataFrame) -> DataFrame:
    """From :func:`listed_with_details`: ids with their current detail record."""
    return joined.filter(F.col("latest").isNotNull()).select(
        "id", "city", *R.detail_columns("latest.d")
    )


def failed(joined: DataFrame) -> DataFrame:
    """From :func:`listed_with_details`: ids without a valid detail, with the
    reason: ``absent`` when no detail was fetched at all, ``invalid`` otherwise."""
    reason = F.when(F.col("n_fetches").isNull(), F.lit("absent")).otherwise(F.lit("invalid"))
    return joined.filter(F.col("latest").isNull()).select(
        "id", "city", "title", reason.alias("reason")
    )


def expanded(joined: DataFrame) -> DataFrame:
    """From :func:`listed_with_details`: every id with ``detail_ok`` and its
    title (from the detail when ok)."""
    ok = F.col("latest").isNotNull()
    return joined.select(
        "id", "city", ok.alias("detail_ok"),
        F.when(ok, F.col("latest.d.title")).otherwise(F.col("title")).alias("title"),
    )


def attach_details(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Each listed id with its current detail record; ids without one drop."""
    return detailed(listed_with_details(pages, details))


def missing_details(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Listed ids without a valid detail, with the reason."""
    return failed(listed_with_details(pages, details))


def expand_place_details(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Every listed id with ``detail_ok`` and its title (from the detail when ok)."""
    return expanded(listed_with_details(pages, details))


def reconcile_counts(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Row counts per (city, stage), with zero rows for stages that have none."""
    fetches = catalog_fetches(pages)
    valid_pages = counted_pages(pages).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    all_pages = fetches.groupBy("city").agg(F.count(F.lit(1)).alias("total"))
    pages_stage = all_pages.join(valid_pages, "city", "left").select(
        "city",
        F.coalesce("n", F.lit(0)).alias("pages_valid"),
        (F.col("total") - F.coalesce("n", F.lit(0))).alias("pages_skipped"),
    )
    listed = listed_with_details(pages, details)
    id_stage = listed.groupBy("city").agg(
        F.count(F.lit(1)).alias("listed_ids"),
        F.count_if(F.col("latest").isNotNull()).alias("detailed_ids"),
        F.count_if(F.col("latest").isNull()).alias("failed_ids"),
    )
    reject_stage = (
        R.detail_fetches(details)
        .groupBy("city")
        .agg(F.count_if(~F.col("valid")).alias("detail_rejects"))
    )
    cities = (
        pages.select("city").union(details.select("city")).filter(F.col("city").isNotNull())
        .distinct()
    )
    wide = (
        cities.join(pages_stage, "city", "left")
        .join(id_stage, "city", "left")
        .join(reject_stage, "city", "left")
    )
    stages = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
        for s in RECONCILE_STAGES
    ])
    return wide.select("city", F.explode(stages).alias("s")).select("city", "s.stage", "s.rows")


def scan_detail_json(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable detail bodies as flat rows, and the rejects with their raw body."""
    parsed = details.withColumn("d", R.parse_json(F.col("body"), R.DETAIL_SCHEMA))
    readable = parsed.filter(F.col("d.id").isNotNull()).select(
        "request_id", F.col("d.id").alias("id"), *R.detail_columns("d")
    )
    rejects = parsed.filter(F.col("d.id").isNull()).select("request_id", "body")
    return readable, rejects
