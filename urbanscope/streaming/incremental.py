"""Structured Streaming jobs with checkpointed progress.

Each job reads a folder of Parquet files as a stream, so files that land
later are picked up by the next trigger, and keeps its progress (and any
aggregation state) in a checkpoint folder. Outputs are written so that a
micro-batch replayed after a failure writes the same result again:

* running averages publish the complete aggregate, overwriting the
  published table;
* flattened results go to one folder per batch id, overwritten on replay;
* upserts keep the highest arrival number per key, which is idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.operators import nearby, venue_table as V


def _stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """A stream over a Parquet table: a folder of files, or a single file,
    which is watched through its folder with a file-name filter."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def stream_avg_by_metro(spark: SparkSession, source: str, out_dir: str,
                        max_files: int | None = None) -> str:
    """Keep ``avg_ratings_count`` per station current as insert files land.

    The stream's state is ``(sum, count)`` per station, one row each; after
    every micro-batch the complete average table is published to
    ``out_dir/current``. Every insert counts, including versions a later
    insert replaces. Returns the published table's path.
    """
    current = os.path.join(out_dir, "current")
    inserts = _stream(spark, source, max_files)
    state = inserts.groupBy("closest_metro").agg(
        F.sum("user_ratings_total").alias("s"), F.count("user_ratings_total").alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "closest_metro", F.try_divide(F.col("s"), F.col("n")).alias("avg_ratings_count")
        ).write.mode("overwrite").parquet(current)

    _run(
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(publish)
    )
    return current


def stream_nearby_results(spark: SparkSession, source: str, out_dir: str,
                          max_files: int | None = None) -> str:
    """Flatten nearby-search pages as they land; append results and rejects.

    Each micro-batch writes its results to ``results/batch=<id>`` and its
    unreadable pages to ``rejects/batch=<id>``, replacing what a failed
    attempt of the same batch left. Returns the results table's path.
    """
    results_root = os.path.join(out_dir, "results")
    rejects_root = os.path.join(out_dir, "rejects")
    pages = _stream(spark, source, max_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            nearby.nearby_results(batch).write.mode("overwrite").parquet(
                os.path.join(results_root, f"batch={batch_id}")
            )
            nearby.nearby_rejects(batch).write.mode("overwrite").parquet(
                os.path.join(rejects_root, f"batch={batch_id}")
            )
        finally:
            batch.unpersist()

    _run(
        pages.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(append)
    )
    return results_root


def merge_into_venue_table(spark: SparkSession, batch: DataFrame, table: str,
                           staging: str) -> None:
    """Merge a batch of inserts into the stored table keyed by (types, id).

    The merged content of the type partitions the batch touches is staged
    first; the table's partitions are then replaced from the stage with
    dynamic partition overwrite. A replayed batch reuses a complete stage, so
    a failure between the two steps cannot lose stored rows.
    """
    if not _exists(spark, os.path.join(staging, "_SUCCESS")):
        incoming = V.latest_version(batch)
        if _exists(spark, table):
            # the folder value lets the scan skip all other partitions
            touched = incoming.select(V.type_folder().alias("type_folder")).distinct()
            old = spark.read.parquet(table).join(touched, "type_folder", "left_semi").select(
                *incoming.columns
            )
            merged = V.latest_version(old.unionByName(incoming))
        else:
            merged = incoming
        merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        staged.withColumn("type_folder", V.type_folder())
        .repartitionByRange(n, "type_folder", "id")
        .sortWithinPartitions("type_folder", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("type_folder")
        .parquet(table)
    )


def upsert_venue_table(spark: SparkSession, source: str, out_dir: str,
                       max_files: int | None = None) -> str:
    """Merge insert files into the stored venue table as they land.

    The newest arrival (highest ``ingest_seq``) wins per (types, id); older
    or replayed rows leave the table unchanged. Returns the table's path.
    """
    table = os.path.join(out_dir, "table")
    inserts = _stream(spark, source, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("types").isNotNull() & F.col("id").isNotNull())
        merge_into_venue_table(spark, rows, table,
                               os.path.join(out_dir, "staging", f"batch={batch_id}"))

    _run(
        inserts.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(merge)
    )
    return table

