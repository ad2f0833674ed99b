"""Embedding vectors as integers, so that products and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 26       # greater components count as this, so that sums of products of 1,024 of them fit 64 bits


def is_whole(vector: Column) -> Column:
    """True for a vector whose components are all present and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def integer_vectors(vectors: DataFrame, scale: int, largest: int = LARGEST) -> DataFrame:
    """Rows with whole vectors; ``vector`` holds floor(scale * component) of ``embedding``."""
    floored = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(largest)), F.lit(-largest)))
    return vectors.where(is_whole(F.col("embedding"))).withColumn("vector", floored)
