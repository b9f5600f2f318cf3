"""Corpus jobs: functions of (spark, data_dir) over a folder of Parquet tables."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import find_benchmark_items
from .fingerprints import compare_in_order
from .line_dedup import drop_repeated_passages
from .packing import pack_documents
from .quality import score_quality
from .secret_scan import scan_secrets
from .sharding import shard_rows
from .simhash_dedup import simhash_groups
from .source_audit import audit_sources
from .toxicity import score_toxicity
from .url_filter import judge_urls

SHARDS = 8
TOXIC_FROM = 0.3
GOOD_FROM = 0.7
SEQUENCE_TOKENS = 2048
SIMHASH_WORDS, SIMHASH_DISTANCE = 4, 4
PACKING_TOKENIZER = "word_bpe_49k.json"

# Hosts and path beginnings with a verdict of their own; the longest that fits counts.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard among nine."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the credential-like spans of every document."""

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), "text")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    documents = _table(spark, data_dir, "documents")
    return pack_documents(documents, "doc_id", "text", tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document beside that of a copy whose end was replaced."""
    return compare_in_order(_table(spark, data_dir, "documents"), "doc_id", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, data_dir, "documents"), "doc_id", "text", SIMHASH_WORDS, SIMHASH_DISTANCE)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with passages that repeat across them kept once."""
    return drop_repeated_passages(_table(spark, data_dir, "documents"), "doc_id", "text")


def held_out(key: str) -> Column:
    """Whether a document is kept from learning, to measure on."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def learned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that may be learned from."""
    return _table(spark, data_dir, "labels").filter(~held_out("doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, "doc_id", "text", learned_labels(spark, data_dir), "toxic")
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with place and similarity."""
    benchmark = _table(spark, data_dir, "benchmark")
    return find_benchmark_items(_table(spark, data_dir, "documents"), "doc_id", "text", benchmark, "item_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, "doc_id", "text", learned_labels(spark, data_dir), "quality")
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and by which words."""
    return audit_sources(_table(spark, data_dir, "documents"), "text", "lang", "source")


def source_differences_sql() -> str:
    """DuckDB SQL that states what ``source_differences`` returns."""
    return resources.files(__package__).joinpath("sql", "source_differences.sql").read_text()
