"""Raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame: the
documents that stay, with all their columns, or at the end the token pieces of
the packed sequences. ``run`` writes each result as Parquet in the shared work
folder and hands the written copy to the next stage. ``docs`` must be a stored
table: rows are told apart by their place in it, so missing and repeated ids
do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.llm.common import free_name, staged, use_small_batches
from urbanscope.llm.decontamination import without_leaks
from urbanscope.llm.line_dedup import without_repeated_lines
from urbanscope.llm.near_duplicates import near_duplicates
from urbanscope.llm.packing import pack_pieces, token_pieces
from urbanscope.llm.toxicity import fit_toxicity, toxicity_scores


def recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, matching the texts again."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a row number of its own name.

    Written out, so that a row has the same number whenever it is read, also
    by fewer or more executors than before.
    """
    row = free_name(docs, "_row")
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is not above one half (all, without labels)."""
    use_small_batches(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = free_name(docs, "_toxic")
    scored = toxicity_scores(docs, model, score=score, keep_text=True)
    return scored.where(F.col(score) <= 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that copy or nearly copy one stored before them."""
    use_small_batches(spark)
    rows, row = numbered(docs)
    return recount(without_repeated_lines(rows, row).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first stored document of every class of near duplicates."""
    use_small_batches(spark)
    rows, row = numbered(docs)
    kept = near_duplicates(rows, row).where("doc_id = class_id")
    return rows.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passages of benchmark items cut out of their texts."""
    use_small_batches(spark)
    return recount(without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids, each with its sequence and its offset there."""
    use_small_batches(spark)
    return pack_pieces(token_pieces(docs.select("doc_id", "text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
