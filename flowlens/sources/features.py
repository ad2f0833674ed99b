"""Prepared features on disk: one folder per split, and the feature names in column order beside them."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.recipes import Prepared, is_benign


def write_feature_splits(prepared: Prepared, path: str) -> None:
    """Store what a detector is trained and judged on: benign rows of ``train`` and all rows of the other splits."""
    rows = prepared.vectors.where((F.col("split") != "train") | is_benign())
    rows.write.partitionBy("split").parquet(os.path.join(path, "rows"))
    names = rows.sparkSession.createDataFrame([(json.dumps(prepared.features),)], "value string")
    names.coalesce(1).write.text(os.path.join(path, "names"))


def stored_names(spark: SparkSession, path: str) -> list[str]:
    return json.loads(spark.read.text(os.path.join(path, "names")).first()["value"])


def read_feature_splits(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """flow_id, split, label and features, the values of ``names`` in that order (default: all as stored).

    An unknown name is an error, and so is a row whose width isn't that of the stored names.
    """
    stored = stored_names(spark, path)
    if unknown := sorted(set(names or []) - set(stored)):
        raise ValueError(f"features not stored: {unknown}")
    rows = spark.read.schema("flow_id long, label string, features array<double>, split string").parquet(os.path.join(path, "rows"))
    values = F.col("features")
    if names is not None:
        values = F.array(*[F.col("features")[stored.index(c)] for c in names])
    fits = F.size("features") == len(stored)
    return rows.select("flow_id", "split", "label", F.when(fits, values).otherwise(
        F.raise_error(F.lit(f"a row's width isn't {len(stored)}"))).alias("features"))
