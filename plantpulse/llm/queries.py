"""Jobs over the corpus tables: each applies one operator, with production parameters, to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.decontamination import benchmark_matches
from plantpulse.llm.fingerprints import fingerprint_groups
from plantpulse.llm.labelled import held_out
from plantpulse.llm.line_quality import quality_scores
from plantpulse.llm.line_rules import retention
from plantpulse.llm.near_duplicates import near_duplicate_groups
from plantpulse.llm.packing import pack_documents
from plantpulse.llm.ranked_search import ranked_search
from plantpulse.llm.repeated_passages import without_repeats
from plantpulse.llm.token_counts import token_counts
from plantpulse.llm.toxicity import toxicity_scores

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_file() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    packed = pack_documents(table(spark, root, "documents"), vocabulary_file())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    counts = token_counts(table(spark, root, "documents"), vocabulary_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at three words a shingle and a similarity of 0.85."""
    return near_duplicate_groups(table(spark, root, "documents"), words=3, percent=85)


def line_label_retention(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by counts over the text and by the share of lines labelled content."""
    return retention(table(spark, root, "documents"), table(spark, root, "labels"))


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the fold that the model has not seen marked."""
    scores = quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxic_span_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, with the fold that the model has not seen marked."""
    scores = toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def earlier_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that stand in an earlier one, as counts and a checksum."""
    left = without_repeats(table(spark, root, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def fingerprint_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and its group of documents with nearly the same one, at three words a window."""
    groups = fingerprint_groups(table(spark, root, "documents"), words=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"), top=20)
