"""Preparation of training text, from raw documents to packed sequences.

Each stage takes (spark, documents, tables folder) and returns a DataFrame, which is
written and read again before the next. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import queries, toxicity
from sensorlake.llm.decontamination import benchmark_overlaps
from sensorlake.llm.repeats import distinct_texts, text_key, without_repeats
from sensorlake.llm.similarity import near_duplicates
from sensorlake.settings import new_run_dir

#: A document goes if it is at least this likely to be toxic.
TOXIC = 0.7
#: Length of the repeated strings that are cut, in bytes.
REPEAT_BYTES = 200
#: Length of a packed sequence, in bytes of text.
SEQUENCE_BYTES = 8192


def _named_apart(docs: DataFrame) -> DataFrame:
    """The documents with only `doc_id` and `text` under their own names, so that no helper column clashes."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)])


def _named_as(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, in order and under their names, from rows that were `_named_apart`."""
    return rows.select([f"`{c}`" for c in _named_apart(docs).columns]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, trained on the labels, finds unlikely to be toxic."""
    scored = toxicity.score_toxicity(_named_apart(docs), queries.toxicity_model(spark, tables_dir))
    return _named_as(scored.where(F.col("toxicity") < TOXIC), docs)


def _one_row_of_each_text(docs: DataFrame) -> DataFrame:
    """Add `key` and keep one row of each: that with the smallest id, if any has one.

    Rows are chosen by key and id alone; texts are only compared where a row repeats both."""
    keyed = docs.withColumn("key", text_key())
    rows = keyed.groupBy("key", "doc_id").agg(F.count("*").alias("copies"))
    chosen = rows.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copies")).alias("row")).select(
        F.col("key").alias("chosen"), F.col("row.doc_id").alias("id"), "row.copies")
    found = keyed.join(chosen, (keyed.key == chosen.chosen) & keyed.doc_id.eqNullSafe(chosen.id)).drop("chosen", "id")
    repeated = found.where("copies > 1").groupBy("key").agg(F.first(F.struct(*[f"`{c}`" for c in keyed.columns])).alias("row")).select("row.*")
    return found.where("copies = 1").drop("copies").union(repeated)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all
    documents of null or empty text. Equal texts keep exactly one row, also if rows repeat
    an id or have none: a second copy would make the removal of repeated strings cut both."""
    rows, size = _named_apart(docs), F.coalesce(F.octet_length("text"), F.lit(0))
    path = new_run_dir(spark, "distinct-texts")
    _one_row_of_each_text(rows.where(size > 0)).write.parquet(path)
    texts = spark.read.parquet(path)
    groups = near_duplicates(texts.select(F.col("key").alias("doc_id"), "text"), words=5, percent=80)
    kept = texts.select("key", "doc_id").join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key").groupBy(
        "component_id").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key"))
    return _named_as(texts.join(kept, "key", "left_semi").select(rows.columns).union(rows.where(size == 0)), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of REPEAT_BYTES that occur more than once, and drop documents of which nothing stays.
    A column `n_chars` follows the text."""
    kept = without_repeats(distinct_texts(docs), REPEAT_BYTES).where("n_removed > 0")
    kept = kept.select("key", F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"))
    rows = _named_apart(docs).withColumn("key", text_key()).join(kept, "key", "left").where("kept is null or kept <> ''")
    changed = {"text": F.coalesce("kept", "text")}
    if "n_chars" in docs.columns:
        place = f"column {docs.columns.index('n_chars')}"
        changed[place] = F.when(F.col("kept").isNull(), F.col(place)).otherwise(F.char_length("kept")).cast(dict(docs.dtypes)["n_chars"])
    return _named_as(rows.withColumns(changed), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _named_apart(docs).withColumn("key", text_key())
    leaks = benchmark_overlaps(keyed.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _named_as(keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return queries.packed(docs, SEQUENCE_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is kept in a new shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = queries.documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
