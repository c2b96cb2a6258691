"""Corpus jobs: each takes ``(spark, data_dir)``, reads the ``documents`` table
(with ``labels`` or ``benchmark`` where it needs them) or the ``embeddings``
table, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.llm.common import id_fold, staged
from urbanscope.llm.compression_rules import compression_verdicts
from urbanscope.llm.decontamination import benchmark_leaks
from urbanscope.llm.hidden_markov import likelihoods
from urbanscope.llm.line_dedup import kept_lines
from urbanscope.llm.near_duplicates import near_duplicates
from urbanscope.llm.near_vectors import near_vectors
from urbanscope.llm.packing import pack_pieces, token_pieces
from urbanscope.llm.quality_model import fit_quality, quality_scores, text_statistics
from urbanscope.llm.repeated_passages import without_repeated_passages
from urbanscope.llm.sharding import balanced_shards
from urbanscope.llm.token_alignment import token_alignment
from urbanscope.llm.toxicity import fit_toxicity, toxicity_scores

N_SHARDS = 16


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four folds of five."""
    docs = read(spark, data_dir).select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(id_fold("doc_id", 5) != 0)
    return toxicity_scores(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut into 16 contiguous shards of near-equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return balanced_shards(docs, "size", N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the word rules and the compression bands, with all figures."""
    return compression_verdicts(read(spark, data_dir).select("doc_id", "text"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token pieces go in training sequences of 2,048 tokens."""
    pieces = token_pieces(read(spark, data_dir).select("doc_id", "text"))
    return pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    ))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to benchmark passages, and the items found."""
    found = benchmark_leaks(
        read(spark, data_dir).select("doc_id", "text"), read(spark, data_dir, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0)))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two folds of three."""
    rows = staged(text_statistics(read(spark, data_dir).select("doc_id", "text")), "statistics")
    labels = read(spark, data_dir, "labels").where(
        (id_fold("doc_id", 3) != 1) & F.col("quality").isNotNull()
    )
    known = rows.join(labels, "doc_id").select(
        "statistics", F.col("quality").cast("int").alias("label"),
        F.xxhash64("doc_id").alias("fold"),
    )
    return quality_scores(rows, fit_quality(known)).select(
        "doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles overlap by 0.8 or more."""
    return near_duplicates(read(spark, data_dir).select("doc_id", "text"))


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document stay when later copies and near copies go."""
    docs = read(spark, data_dir).select("doc_id", "text")
    kept = kept_lines(docs).withColumnRenamed("doc_id", "_id")
    count = F.coalesce("n_lines", F.lit(0))
    stay = F.coalesce("kept", F.array().cast("array<int>"))
    return docs.select("doc_id").join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", count.alias("n_lines"), (count - F.size(stay)).alias("n_removed"),
        stay.alias("kept_lines"),
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each whole text, learned from four folds of five."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return likelihoods(docs, docs.where(id_fold("doc_id", 5) != 1)).select(
        "doc_id", (id_fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score",
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when 50-byte passages of earlier documents go."""
    return without_repeated_passages(read(spark, data_dir).select("doc_id", "text"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies overlap in each document."""
    return token_alignment(read(spark, data_dir).select("doc_id", "text"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and which of each component stays."""
    return near_vectors(read(spark, data_dir, "embeddings"))
