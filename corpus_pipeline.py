"""From raw documents to a binary training file, in five stages.

``run`` applies ``STAGES`` to the table ``documents`` of a folder. A stage takes the
documents that its predecessor kept and returns documents with the same columns; the
last one returns the index of the token file. Between stages the documents are
written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, language_id, mixture, near_duplicates, piece_counts, queries, token_file
from fleetlens.llm.components import stored
from fleetlens.session import scratch_path


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand documents to Python in batches of a few megabytes; its default of 10,000 rows takes much memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in missing language labels."""
    small_batches(spark)
    net = language_id.train(language_id.labelled_windows(docs))
    found = language_id.predict_language(docs, net).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which differs from row to row: ``doc_id`` if that does, so that no text has to be copied."""
    loose = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if loose.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    # New numbers are written once, as they could differ in a second run.
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: the one with the least ``doc_id``, or any if none has one."""
    small_batches(spark)
    rows = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    classes = stored(classes.join(rows.select("_row", "doc_id"), "_row"), "document-classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    several = classes.groupBy("class_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    # Few rows are dropped, so the texts of the others needn't be shuffled to find them.
    dropped = stored(classes.join(several, "class_id").where("_row != first").select("_row"), "dropped-documents")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    small_batches(spark)
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.contamination(docs, benchmark).where("not contaminated").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Choose and repeat documents to the target weights of length, language and source."""
    small_batches(spark)
    counted = piece_counts.count_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    chosen = mixture.mix(queries.with_length_band(counted), queries.MIX_LEVELS, queries.TARGET_WEIGHTS, tokens="n_pieces")
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token file and return where each document lies in it."""
    small_batches(spark)
    path = scratch_path(spark, "token-file")
    token_file.write_token_file(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_file.read_token_file(spark, path)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", first_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("token file", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
