"""Labelled flows written as CSV come back as they were; broken inputs fail."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlens.sources.labelled import read_labelled_flows

FLOWS = "flow_id long, split string, rate double, Label string"


def test_round_trip(spark, tmp_path):
    inf = float("inf")
    rows = [(1, "train", 0.1, "BENIGN"), (2, "train", inf, " benign "), (3, "train", -inf, 'DDoS, "x"\nTCP é'), (4, "train", None, None),
            (5, "train", 1e-300, "BENIGN "), (5, "train", 1.7976931348623157e308, ""), (6, "test", 123456789.12345679, "\\n,")]
    parts = []
    for split in ("train", "test"):
        parts.append(str(tmp_path / split))
        df = spark.createDataFrame([r for r in rows if r[1] == split], FLOWS)
        text = F.when(F.abs("rate") == inf, F.when(F.col("rate") > 0, "inf").otherwise("-inf")).otherwise(F.col("rate").cast("string"))
        df.withColumn("rate", text).write.options(header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(parts[-1])
    got = read_labelled_flows(spark, parts)
    assert got.columns == ["flow_id", "split", "rate", "label"]
    want = [(i, s, r, {"BENIGN": "BenignTraffic", "": None}.get(label, label)) for i, s, r, label in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_missing_file_and_label_fail(spark, tmp_path):
    with pytest.raises(PySparkException):
        read_labelled_flows(spark, [str(tmp_path / "none")])
    path = os.path.join(tmp_path, "bare")
    spark.createDataFrame([(1, 0.5)], "flow_id long, rate double").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="Label"):
        read_labelled_flows(spark, [path])
