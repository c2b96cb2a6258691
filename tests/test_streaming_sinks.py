"""Streaming jobs after a restart equal their batch results; sinks round-trip."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from urbanscope.operators import venue_table as V
from urbanscope.sources.tables import read_table
from urbanscope.streaming import incremental


def _land(df, folder, part):
    """Write ``df`` as one new Parquet file directly inside ``folder``."""
    staging = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    shutil.copy(os.path.join(staging, name), os.path.join(folder, f"part-{part}.parquet"))


def test_stream_average_survives_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-avg-")
    source = os.path.join(work, "source")
    inserts = read_table(spark, sf_dir, "venue_inserts")
    _land(inserts.filter("ingest_seq % 3 = 0"), source, 0)
    _land(inserts.filter("ingest_seq % 3 = 1"), source, 1)
    out = os.path.join(work, "out")
    incremental.stream_avg_by_metro(spark, source, out)
    # more inserts land; the restarted query resumes from its checkpoint
    _land(inserts.filter("ingest_seq % 3 = 2"), source, 2)
    current = incremental.stream_avg_by_metro(spark, source, out)
    got = spark.read.parquet(current).collect()
    want = V.avg_ratings_by_metro(inserts).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_upsert_survives_restart_and_matches_batch(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-upsert-")
    source = os.path.join(work, "source")
    inserts = read_table(spark, sf_dir, "venue_inserts")
    half = inserts.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    _land(inserts.filter(F.col("ingest_seq") > half), source, 0)
    out = os.path.join(work, "out")
    incremental.upsert_venue_table(spark, source, out)
    # the older half arrives late: it must not replace newer versions
    _land(inserts.filter(F.col("ingest_seq") <= half), source, 1)
    table = incremental.upsert_venue_table(spark, source, out)
    got = spark.read.parquet(table).select("types", "id", "ingest_seq").collect()
    want = V.latest_version(inserts.filter("types is not null and id is not null")).select(
        "types", "id", "ingest_seq").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_empty_type_lists_are_stored_and_batches_replay(spark, sf_dir):
    rows = read_table(spark, sf_dir, "venue_inserts").limit(40).withColumn(
        "types", F.when(F.col("ingest_seq") % 3 == 0, "").otherwise(F.col("types")))
    rows = V.latest_version(V.enforce_schema(rows)[0]).persist()
    work = tempfile.mkdtemp(prefix="replay-")
    table = os.path.join(work, "table")
    want = sorted((r["types"], r["id"]) for r in rows.collect())
    assert want[0][0] == ""
    for stage in ("first", "first", "second"):  # a batch replayed, then its rows sent again
        incremental.merge_into_venue_table(spark, rows, table, os.path.join(work, stage))
        got = spark.read.parquet(table).select("types", "id").collect()
        assert sorted(map(tuple, got)) == want
