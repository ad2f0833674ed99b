"""From raw documents to training sequences: each stage's result is written and read by the next."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from flowlens.llm.queries import packing_input
from flowlens.llm.shared import small_side
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality_rules.judge(docs, read_table(spark, tables, "labels"))
    return docs.join(small_side(verdicts.where("not kept").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without their sources' boilerplate lines."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(small_side(groups.where("not kept").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def benchmark_free(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    found = decontamination.find_passages(docs, read_table(spark, tables, "benchmark"))
    return decontamination.contamination(found).where("not contaminated").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack(packing_input(docs))


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("near_dedup", near_duplicates),
    ("decontamination", benchmark_free),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under the shared checkpoint folder."""
    docs = read_table(spark, tables, "documents")
    root = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = os.path.join(root, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
