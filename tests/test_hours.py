"""Opening-hours parsing, category taxonomy and unified records on
hand-traced cases. Every dash is an en dash unless the case says otherwise."""

from __future__ import annotations

import pytest

from urbanscope.functions.categories import first_image, remap_categories, visit_duration

ALL = range(7)


def _days(days, hours):
    return {str(d): list(hours) for d in days}


CASES = [
    ("пн, сб 11:15–19:45, вс 12:00–17:30",
     {**_days([0, 5], [1115, 1945]), **_days([6], [1200, 1730])}),
    ("пн–пт 9:00–18:00", _days(range(5), [900, 1800])),
    ("пн-пт 9:00-18:00", _days([0, 4], [900, 1800])),
    ("пт–вт 12:00–2:00", _days([1, 4], [1200, 200])),
    ("ежедневно 10:00–22:00, сб 10:00–23:00", _days(ALL, [1000, 2200])),
    ("по будним дням 8:00–17:00", _days(range(5), [800, 1700])),
    ("по будням 8:00–17:00", {}),
    ("ежедневно весь день", _days(ALL, [0, 0])),
    ("пн 9:00–18:00, сб круглосуточно", _days(ALL, [0, 0])),
    ("ежедневно с 12:00 до последнего гостя", _days(ALL, [1200, 2100])),
    ("10:00–18:00", {}),
    ("пн 10:00 – 18:00", {}),
    ("пн–вт, чт–сб 10:00–18:00", _days(range(6), [1000, 1800])),
    ("", {}),
    ("пн выходной, вт–вс 11:00–19:00", _days(ALL, [1100, 1900])),
    ("пн–пт 9:00–18:00, вс весь день",
     {**_days(range(5), [900, 1800]), **_days([5, 6], [0, 0])}),
    ("Пн–Пт 9:00–18:00", _days([0], [900, 1800])),
    ("сб 10:00–0:10", _days([5], [1000, 10])),
    # keywords also match with a capital first letter
    ("Ежедневно 9:00–20:00", _days(ALL, [900, 2000])),
    ("Круглосуточно", _days(ALL, [0, 0])),
]


def test_taxonomy_cases(spark):
    df = spark.createDataFrame(
        [(1, ["park", "museums", "library"], [("a.jpg",), ("b.jpg",)]),
         (2, ["theatre", "kids"], []),
         (3, ["unknown"], None),
         (4, ["bar", "Bar", "bar", " clubs"], [("x",)])],
        "id int, categories array<string>, images array<struct<image:string>>",
    )
    out = {r["id"]: r for r in df.select(
        "id", remap_categories("categories").alias("c"),
        visit_duration(remap_categories("categories")).alias("d"),
        first_image("images").alias("i")).collect()}
    assert (out[1]["c"], out[1]["d"], out[1]["i"]) == (
        ["Nature & Parks", "Museums & Libraries"], 180, "a.jpg")
    assert (out[2]["c"], out[2]["d"], out[2]["i"]) == (["Concerts & Shows", "Others"], None, None)
    assert (out[3]["c"], out[3]["d"], out[3]["i"]) == ([], None, None)
    # matching is exact and case-sensitive: only the plain slug maps
    assert (out[4]["c"], out[4]["d"]) == (["Restaurant"], 180)
