"""Queries that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.llm.decontamination import find_contamination
from groveworks.llm.jaccard_join import cluster_near_duplicates
from groveworks.llm.line_dedup import drop_repeated_lines
from groveworks.llm.lm_scoring import is_holdout_id, score_documents
from groveworks.llm.packing import pack_documents
from groveworks.llm.quality_rules import (
    BASE_POLICY,
    DEFAULT_BLOCK_LIST,
    apply_policy,
    learn_block_list,
    compute_quality_metrics,
)
from groveworks.llm.suffix_dedup import deduplicate_substrings
from groveworks.llm.tables import read_corpus_table
from groveworks.llm.token_counts import count_tokens
from groveworks.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from groveworks.session import repartition_if_small
from groveworks.sources import files
from groveworks.sources.tables import table_location

TOKEN_LIMIT = 512

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to host reputation.

    A page whose file name is the id of a labelled document inherits that document's label: it is
    bad if the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path(), r"/([0-9]+)(\.html|/)?$", 1).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    urls = pages.select("url").distinct().withColumn("doc_id", doc_id)
    url_labels = urls.join(labels_by_doc.agg(F.bool_or(is_bad).alias("bad")), "doc_id")
    return classify_urls(pages, url_labels, URL_RULES).select(
        *("page_id", "host", "path", "rule", "verdict"),
        *("domain", "n_labelled", "n_bad", "bad_rate", "bad_rate_low"),
    )


def repeated_substring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate substrings (200+ bytes) and a hash of the kept bytes."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over `TOKEN_LIMIT`."""
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(_read_texts(spark, data_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with at most 20% of its words edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 0.8 Jaccard threshold on word 5-grams."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and latest policies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = compute_quality_metrics(
        _read_texts(spark, data_dir), blocked=build_block_list(docs, data_dir)
    )
    results = apply_policy(metrics.withColumn("base_failed", ~BASE_POLICY.keeps()))
    leading_cols = [*metrics.columns[:6], "base_failed", "kept"]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or 50 words from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models trained on a 90% split."""
    return score_documents(_read_texts(spark, data_dir), is_holdout_id())


def build_block_list(docs: DataFrame, data_dir: str) -> frozenset[str]:
    """Return the default block list, plus toxic terms learned from the labels table if it exists."""
    spark = docs.sparkSession
    if not files.exists(spark, table_location(data_dir, "labels")):
        return DEFAULT_BLOCK_LIST
    return DEFAULT_BLOCK_LIST | learn_block_list(
        docs, read_corpus_table(spark, data_dir, "labels")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
