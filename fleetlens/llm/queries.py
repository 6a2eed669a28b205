"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (decontamination, fill_in_middle, importance_resampling, language_id, license_scan, line_dedup, mixture, near_duplicates,
                           piece_counts, simhash, token_file)
from fleetlens.llm.components import stored
from fleetlens.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents to a token file, and read its documents back."""
    path = scratch_path(spark, "token-file")
    token_file.write_token_file(_table(spark, tables, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_file.read_token_file(spark, path)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document with a network trained on three quarters of them.

    The quarter with ``crc32(doc_id) mod 4 = 2`` is held out, so that its labels
    measure the network.
    """
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    net = language_id.train(language_id.labelled_windows(docs.where(~held_out)))
    found = language_id.predict_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, _table(spark, tables, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def piece_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return piece_counts.count_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken")).drop("text")


def line_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of the documents with the place where it, or a line one edit away, was first seen."""
    return line_dedup.repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notice that each document carries, if any."""
    return license_scan.scan_licenses(_table(spark, tables, "documents").select("doc_id", "text")).drop("text")


#: Long documents get half of the tokens, English half of each length band, and all sources count alike.
TARGET_WEIGHTS = {"length_band": {"short": 1.0, "medium": 2.0, "long": 3.0}, "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}}
MIX_LEVELS = ["length_band", "lang", "source"]


def with_length_band(docs: DataFrame, pieces: str = "n_pieces") -> DataFrame:
    """Add the top level of the mixture: short notes, articles and long texts."""
    return docs.withColumn("length_band", F.when(F.col(pieces) < 500, "short").when(F.col(pieces) < 5000, "medium").otherwise("long"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a mixture with target weights by length, language and source, and how often each is used."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    counted = stored(piece_counts.count_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken")).drop("text"), "piece-counts")
    return mixture.mix(with_length_band(counted), MIX_LEVELS, TARGET_WEIGHTS, tokens="n_pieces")


def importance_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document resembles the benchmark, and the twentieth that is drawn by it."""
    scored = importance_resampling.score_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return importance_resampling.ranked(scored).select("doc_id", "n_features", "weight", "score", "rank")


def middles(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut and rearranged for filling in its middle, and restored, as digests."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    return fill_in_middle.restore(made).select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                                               F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def fingerprint_components(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash of every document and the group it belongs to."""
    return simhash.simhash_components(_table(spark, tables, "documents"))
