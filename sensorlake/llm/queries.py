"""The text operators applied to the tables in a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import language, quality, toxicity
from sensorlake.llm.decontamination import benchmark_overlaps
from sensorlake.llm.divergence import source_divergence
from sensorlake.llm.packing import pack
from sensorlake.llm.perplexity import score_texts
from sensorlake.llm.repeats import distinct_texts, text_key, without_repeats
from sensorlake.llm.samples import in_fold
from sensorlake.llm.simhash import simhash_duplicates
from sensorlake.llm.similarity import near_duplicates
from sensorlake.llm.token_files import read_token_files, write_token_files
from sensorlake.settings import new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined into components by texts that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=90)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur more than once."""
    rows = documents(spark, tables_dir)
    kept = without_repeats(distinct_texts(rows), length=200).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return rows.select("doc_id", text_key().alias("key")).join(kept, "key").drop("key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into byte-level training sequences of 8,192 bytes, copies and sources apart."""
    return packed(documents(spark, tables_dir), capacity=8192)


def packed(rows: DataFrame, capacity: int) -> DataFrame:
    """Pack documents by their UTF-8 length; texts equal but for case and white space are copies."""
    same = F.xxhash64(F.lower(F.translate("text", " \t\n\r", "")))
    return pack(rows.select("doc_id", F.octet_length("text").alias("length"), "source", F.when(F.col("text").isNotNull(), same).alias("cluster")), capacity)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, size and checksum in token files written and read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word for word or with some words replaced."""
    return benchmark_overlaps(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents."""
    held_out = in_fold("doc_id", folds=3, fold=1)
    rows = documents(spark, tables_dir)
    model = language.train(rows.where(~held_out))
    return language.identify_language(rows.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every text under a model of six sevenths of the documents."""
    held_out = in_fold("doc_id", folds=7, fold=2)
    scores = score_texts(documents(spark, tables_dir), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out third."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold("doc_id", folds=3, fold=1))
    return toxicity.train(documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each text is toxic."""
    scores = toxicity.score_toxicity(documents(spark, tables_dir).select("doc_id", "text"), toxicity_model(spark, tables_dir))
    return scores.select("doc_id", in_fold("doc_id", folds=3, fold=1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each text is of good quality, learned from three quarters of the labels."""
    held_out = in_fold("doc_id", folds=4, fold=2)
    measured = quality.with_statistics(documents(spark, tables_dir)).checkpoint()
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", "quality")
    model = quality.train(measured.join(labels, "doc_id"))
    return quality.score_quality(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined into components by 64-bit fingerprints that differ in four bits or fewer."""
    return simhash_duplicates(documents(spark, tables_dir), words=4, radius=4)


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of each source is from other sources and from its whole language."""
    return source_divergence(documents(spark, tables_dir), least_documents=3, top=200)
