"""Files that each hold one JSON array, read whole, with a report of unreadable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.sources.responses import parse_json


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as one row: its name ``file`` and its ``elements``.

    ``elements`` are the texts of the array's elements, null unless the whole
    file is one JSON array. Files are split over tasks but each is read as one
    text, so a file must fit into a task.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file"), parse_json(F.col("value"), "array<string>").alias("elements")
    )


def array_elements(files: DataFrame, schema: str) -> DataFrame:
    """``file``, ``pos`` (from 0) and the fields of ``schema`` for every array element.

    An element that is no object of this form has null fields.
    """
    rows = files.select("file", F.posexplode("elements").alias("pos", "element"))
    return rows.select("file", "pos", F.from_json("element", schema).alias("e")).select("file", "pos", "e.*")


def unreadable_files(files: DataFrame) -> DataFrame:
    """The names of files that are not wholly one JSON array."""
    return files.where(F.col("elements").isNull()).select("file")
