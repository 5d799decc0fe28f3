"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; run() writes what a
stage returns and gives the table read back to the next one. All stages but the last
keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalage.llm import byte_bpe, decontamination, jobs, line_dedup, near_duplicates, quality
from etalage.llm.packaging import share_package
from etalage.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    share_package(spark)
    model = jobs.quality_model(spark, sf_dir)
    return docs.where(quality.quality_score(model, F.col("text"), F.col("n_chars")) >= jobs.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came earlier; n_chars follows the text."""
    share_package(spark)
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id."""
    share_package(spark)
    others = near_duplicates.join_similar(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    share_package(spark)
    marked = decontamination.mark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("passages.hits") == 0).drop("passages")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids (packed unsigned 32-bit integers), with its source and language."""
    share_package(spark)
    vocabulary = byte_bpe.read_vocabulary(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return (docs.select("doc_id", "lang", "source", byte_bpe.encode(vocabulary, F.col("text")).alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint")))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
