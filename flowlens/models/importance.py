"""Random-forest feature importance for attack against benign traffic (MLlib)."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numeric import contains_benign, finite_or_zero


def feature_importance(df: DataFrame, cols: list[str], trees: int = 100, seed: int = 42, k: int = 20,
                       max_depth: int = 10) -> DataFrame:
    """Top-k features by impurity decrease (normalised to sum 1), ties by name."""
    data = df.select(*[finite_or_zero(c).alias(c) for c in cols],
                     F.when(contains_benign("label"), 0.0).otherwise(1.0).alias("attack"))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    model = RandomForestClassifier(labelCol="attack", featuresCol="features", numTrees=trees, seed=seed,
                                   maxDepth=max_depth).fit(vec)
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(cols, imp), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return df.sparkSession.createDataFrame(rows, "rank int, feature string, importance double")
