"""Jobs of the text operators over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    centroids,
    decontamination,
    exact_dedup,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    url_filter,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many stand in passages of earlier documents, and a digest of the rest."""
    kept = substring_dedup.drop_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words that stand in benchmark passages, the items they come from, and the verdict."""
    found = decontamination.contamination(decontamination.find_passages(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), keep=["doc_id"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the group of documents that share four fifths of its four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), shingle_words=4)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables, "documents"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the statistics that quality rules test, and whether the rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def boilerplate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its text without lines that over a tenth of its source's documents hold."""
    return line_dedup.drop_boilerplate(read_table(spark, tables, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: host, path and whether to use it, by path rules and else by a list of unwanted hosts."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_named(pages, UNWANTED_HOST_WORDS))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: probability of good quality, learned from good and unlabelled documents."""
    return quality_classifier.score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Per piece of a document: the training sequence of 2,048 tokens that it goes to, and where."""
    return packing.pack(packing_input(read_table(spark, tables, "documents")))


def packing_input(docs: DataFrame) -> DataFrame:
    """Token counts, with copies of a text (but for case and white space) as one cluster."""
    same = F.xxhash64(F.lower(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " ")))
    return token_counts.count_tokens(docs.withColumn("cluster", same), keep=["doc_id", "source", "cluster"])


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: the main text of its html."""
    return html_text.extract_text(read_table(spark, tables, "pages"), keep=["page_id", "url"])


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Per embedding: the nearest of 40 centroids after five rounds, its squared distance, and the clusters' inertia."""
    return centroids.cluster_vectors(read_table(spark, tables, "embeddings"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))
