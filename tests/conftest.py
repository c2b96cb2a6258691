"""Shared fixtures: one local Spark session, the test-data folder and DuckDB
views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from urbanscope.session import apply_recommended_conf

TABLES = [
    "venue_crawl", "venue_inserts", "nearby_pages", "catalog_pages", "place_details",
    "place_list", "probe_points", "grid_specs", "city_centres",
]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="urbanscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("urbanscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()
