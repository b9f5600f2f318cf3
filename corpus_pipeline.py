"""Cleans a corpus and packs it for training: five stages, each a written table.

Toxic documents go, passages that repeat across documents stay once, one
document of each group of near duplicates stays, documents that hold benchmark
items go, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.shared import written
from tallyspark.llm import queries
from tallyspark.llm.decontamination import drop_contaminated
from tallyspark.llm.line_dedup import drop_repeated_passages
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.simhash_dedup import keep_one_per_group
from tallyspark.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    scored = score_toxicity(docs, "doc_id", "text", queries.learned_labels(spark, sf_dir), "toxic")
    return scored.filter(F.col("score") < queries.TOXIC_FROM).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage in one of them only; ``n_chars`` follows the text."""
    return drop_repeated_passages(docs, "doc_id", "text").withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs, "doc_id", "text", queries.SIMHASH_WORDS, queries.SIMHASH_DISTANCE)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, "text", benchmark, "item_id", "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in the training sequences."""
    tokenizer = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    return pack_documents(docs, "doc_id", "text", tokenizer, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeats),
    ("simhash_dedup", keep_distinct),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
