"""Corpus jobs over a folder of tables, each taking (spark, tables_dir).

They apply the operators with production settings to every document and report
one row per document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from etalage.llm import (byte_bpe, decontamination, fingerprints, importance, language_id, language_model, line_dedup,
                         near_duplicates, periodic_runs, quality, repeated_passages, sharding, token_files)
from etalage.llm.packaging import share_package
from etalage.session import new_output_path

SHARDS = [f"shard-{i:03d}" for i in range(64)]
KEEP_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by doc_id."""
    return sharding.place(_table(spark, tables_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited form, with their likeness."""
    return fingerprints.compare_edited(_table(spark, tables_dir, "documents"))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """Quality model from the labels outside the held-out fold."""
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.train(labels, _table(spark, tables_dir, "documents"), ["n_chars"])


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    score = quality.quality_score(quality_model(spark, tables_dir), F.col("text"), F.col("n_chars"))
    return (documents.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as digests."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_and_decode(vocabulary, F.col("text")).alias("b"))
    return both.select("doc_id", (F.octet_length("b.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("b.ids", 256).alias("ids_sha256"), F.sha2("b.decoded", 256).alias("decoded_sha256"))


@F.pandas_udf(LongType())
def _ids_crc32(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in batches:
        yield pd.Series([zlib.crc32(np.asarray(ids, "<u4").tobytes()) for ids in part], dtype="int64")


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the whole corpus, read back: each document's place, length and checksum."""
    path = new_output_path(spark, "token_files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_tokens(_table(spark, tables_dir, "documents"), file.read(), 2, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                                       _ids_crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    samples = language_id.language_samples(documents.where(_fold(4) != 2))
    return (documents.select("doc_id", (_fold(4) == 2).alias("held_out"),
                             language_id.predict_language(samples, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of 50 words from earlier documents are removed."""
    return (repeated_passages.remove_repeated(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items they come from."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_passages(documents, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "passages.n_words", F.size("passages.hits").cast("bigint").alias("n_hit"),
                        F.size("passages.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
                        (F.size("passages.hits") > 0).alias("contaminated"))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its links to other texts."""
    documents = _table(spark, tables_dir, "documents")
    return (documents.select("doc_id").join(near_duplicates.join_similar(documents), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def join_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many repeat an earlier line, and their links to other lines."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = line_dedup.find_repeated_lines(documents).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("repeated").alias("n_repeated"), F.sum("n_links").alias("n_links"))
    return documents.select("doc_id").join(counts, "doc_id", "left").fillna(0, ["n_lines", "n_repeated", "n_links"])


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread as in the benchmark texts; ranks of those drawn."""
    return importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out from learning."""
    held_out = _fold(10) == 0
    documents = _table(spark, tables_dir, "documents")
    scores = language_model.score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one that repeats most often, and digests of all runs and the text left."""
    run = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs.collapse_runs(documents).withColumn("best", run)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.before")).alias("start"),
                    F.col("best.length").alias("length"), (-F.col("best.shorter")).alias("period"),
                    F.expr("1000 * best.length DIV -best.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256")))
