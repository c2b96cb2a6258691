"""The corpus pipeline on a stored table that Spark may split in many ways."""

from __future__ import annotations

import random

import corpus_pipeline
from urbanscope.llm.common import staged


def invented_documents(spark):
    """Random words made up for the test; every fourth text is a copy."""
    rng = random.Random(8)
    texts = [" ".join(f"{rng.getrandbits(30):x}" for _ in range(60)) for _ in range(300)]
    rows = [(i % 7, texts[i - 1] if i % 4 == 3 else t) for i, t in enumerate(texts)]
    return staged(spark.createDataFrame(rows, "doc_id long, text string").repartition(12), "test-documents")


def test_near_duplicates_stay_once_however_files_are_split(spark):
    docs = invented_documents(spark)
    distinct = {r["text"] for r in docs.collect()}
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        spark.conf.set(setting, "12")
        texts = [r["text"] for r in kept.collect()]
    finally:
        spark.conf.unset(setting)
    assert len(texts) == len(distinct) and set(texts) == distinct


def test_columns_with_the_names_of_helpers_survive(spark):
    docs = invented_documents(spark)
    for name in ("_row", "_toxic", "_scored", "_kept", "_KEPT_ID"):
        docs = docs.selectExpr("*", f"doc_id + 1 as {name}")
    docs = staged(docs, "test-documents")
    folder = docs.inputFiles()[0].rsplit("/", 2)[0] + "/pipeline-labels"
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(7)], "doc_id long, quality int, toxic int")
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    stages = (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates)
    for stage in stages:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r["_row"] == r["_kept"] == r["doc_id"] + 1 for r in rows)
