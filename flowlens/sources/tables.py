"""Named Parquet tables under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def flow_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_messages")


def flow_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_samples")


def forensic_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forensic_requests")


def store_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_points")


def device_inventory(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_inventory")
