"""Catalogue category slugs to six target categories, and typical visit times.

Matching is exact (case and white space count); a slug outside the taxonomy
is dropped rather than sent to "Others". Both lookups are map literals used
inside higher-order array functions, so they run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target category -> catalogue slugs that belong to it.
TAXONOMY = {
    "Sights & Landmarks": [
        "bridge", "church", "fountain", "homesteads", "monastery", "palace",
        "photo-places", "recreation", "sights", "synagogue", "temple",
    ],
    "Museums & Libraries": ["library", "museums", "observatory"],
    "Others": [
        "airports", "amusement", "animal-shelters", "attractions", "business",
        "car-washes", "cats", "coworking", "culture", "dogs", "handmade", "hostels",
        "inn", "kids", "metro", "other", "rynok", "shops", "stable", "station", "suburb",
    ],
    "Nature & Parks": ["park", "prirodnyj-zapovednik"],
    "Restaurant": ["anticafe", "bar", "brewery", "clubs", "restaurants", "salons"],
    "Concerts & Shows": [
        "art-centers", "art-space", "cinema", "concert-hall", "dance-studio",
        "education-centers", "questroom", "strip-club", "theatre", "workshops",
    ],
}

# Typical visit time of a target category (minutes); categories not listed
# have none.
VISIT_MINUTES = {
    "Sights & Landmarks": 15,
    "Museums & Libraries": 180,
    "Nature & Parks": 60,
    "Restaurant": 180,
}


def _slug_map(taxonomy: dict[str, list[str]]) -> Column:
    pairs = [(slug, cat) for cat, slugs in taxonomy.items() for slug in slugs]
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def remap_categories(slugs, taxonomy: dict[str, list[str]] = TAXONOMY) -> Column:
    """Target categories of a slug array in first-seen order, without repeats.

    Unknown slugs are dropped; an empty or null list gives an empty array.
    """
    c = F.col(slugs) if isinstance(slugs, str) else slugs
    lookup = _slug_map(taxonomy)
    mapped = F.array_compact(F.transform(F.coalesce(c, F.array().cast("array<string>")),
                                         lambda s: F.try_element_at(lookup, s)))
    return F.array_distinct(mapped)


def visit_duration(categories, minutes: dict[str, int] = VISIT_MINUTES) -> Column:
    """Longest visit time among target categories; null if none has one."""
    c = F.col(categories) if isinstance(categories, str) else categories
    lookup = F.create_map(*[F.lit(x) for kv in minutes.items() for x in kv])
    return F.array_max(F.transform(c, lambda cat: F.try_element_at(lookup, cat))).cast("int")


def first_image(images) -> Column:
    """The ``image`` field of the first element of an image array, else null."""
    c = F.col(images) if isinstance(images, str) else images
    return F.get(c, 0)["image"]
