"""Empty stores, odd JSON, features without values and the small estimates, on rows made up here."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import monitoring, profile
from flowlens.sources.messages import MESSAGE_SCHEMA_DDL, parse_flows
from flowlens.sources.store import STORE_SCHEMA_DDL


def points(spark, rows):
    """Made-up store rows from (time, measurement, field, value, device type)."""
    full = [(t, m, f, v, None, None, None, None, d, None) for t, m, f, v, d in rows]
    ddl = STORE_SCHEMA_DDL.replace("point_time timestamp", "point_time string")
    return spark.createDataFrame(full, ddl).withColumn("point_time", F.to_timestamp("point_time"))


@pytest.mark.parametrize("panel", ["anomaly_heatmap", "traffic_volume", "attack_frequency", "anomaly_timeline",
                                   "anomaly_rate_series", "system_health", "failing_devices"])
def test_panels_of_an_empty_store_are_empty(spark, panel):
    assert getattr(monitoring, panel)(points(spark, [])).collect() == []


def test_silent_scorer_has_no_health(spark):
    score = ("2026-05-05 10:00:00", "flow_scores", "anomaly", 1.0, None)
    other = lambda t: (t, "flow_traffic", "rate", 5.0, None)
    alive = monitoring.system_health(points(spark, [score, other("2026-05-05 10:01:30")])).collect()
    assert [r.status for r in alive] == ["Anomaly Detected"]
    assert monitoring.system_health(points(spark, [score, other("2026-05-05 10:03:00")])).collect() == []


def test_failing_devices(spark):
    flags = [(f"2026-05-05 10:00:0{k}", "flow_traffic", "is_anomaly", 1.0, "Pump" if k < 5 else "Monitor") for k in range(8)]
    quiet = ("2026-05-05 10:00:09", "flow_traffic", "is_anomaly", 0.0, "Pump")
    out = monitoring.failing_devices(points(spark, [*flags, flags[0], quiet])).collect()
    assert [tuple(r) for r in out] == [("Pump", 5), ("Monitor", 3)]


PARSED = {      # made-up message: (parse_ok, rate, label)
    '{"Rate": 1, "Label": "A"}': (True, 1.0, "A"),
    '{"Rate": 1, "Label": "A"}  ': (True, 1.0, "A"),
    "{}": (True, None, None),
    "": (False, None, None),
    '{"Rate": 1} x': (False, None, None),
    '{"Rate": 1} {"Rate": 2}': (False, None, None),
    '{"Rate": 1}, {"Rate": 2}': (False, None, None),
    '{"Rate": 1, "Lab': (False, None, None),
    "[1]": (False, None, None),
    "null": (False, None, None),
    '{"Rate": "2", "Label": "B"}': (True, None, "B"),
    '{"Rate": 3, "Label": 7}': (True, 3.0, None),
    '{"Rate": 3, "Label": "7"}': (True, 3.0, "7"),
    '{"Rate": 3, "Label": true}': (True, 3.0, None),
    '{"Rate": 3, "Label": "true } story"}': (True, 3.0, "true } story"),
    '{"Rate": 3, "More": {"a": 1}, "Label": "C"}': (True, 3.0, "C"),
}


def test_odd_messages(spark):
    rows = [(0, k, None, None, text) for k, text in enumerate(PARSED)]
    out = parse_flows(spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL)).orderBy("kafka_offset").collect()
    assert {text: (r.parse_ok, r.rate, r.label) for text, r in zip(PARSED, out, strict=True)} == PARSED


def test_outliers_of_a_feature_without_values(spark):
    df = spark.createDataFrame([(float(k), None) for k in [1, 2, 3, 4, 100]], "a double, b double")
    out = {r.feature: (r.q1, r.outliers, r.share) for r in profile.iqr_outlier_counts(df, ["a", "b"]).collect()}
    assert out == {"a": (2.0, 1, 0.2), "b": (None, 0, None)}


def test_box_statistics(spark):
    values = {"benign": [1.0, 2.0, 2.5, 3.0, 4.0, 50.0, -40.0], "flood": [7.0, 7.0, 7.0, 9.0]}
    df = spark.createDataFrame([(label, v) for label, vs in values.items() for v in vs], "label string, x double")
    out = {r.class_value: r for r in profile.box_stats(df, ["x"], by=F.col("label")).collect()}
    for label, vs in values.items():
        q1, median, q3 = np.quantile(vs, [0.25, 0.5, 0.75])
        inside = [v for v in vs if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        r = out[label]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, median, q3))
        assert (r.whisker_lo, r.whisker_hi, r.outliers) == (min(inside), max(inside), len(vs) - len(inside))


def test_second_moment_estimate(spark):
    same = spark.createDataFrame([(None, 6.0)] * 30, "header_length double, protocol_type double")
    assert profile.estimate_f2(same).first().estimate == 900
    assert profile.estimate_f2(same.limit(0)).first().estimate == 0
    many = spark.range(3000).select((F.col("id") % 50).cast("double").alias("header_length"), (F.col("id") % 3).cast("double").alias("protocol_type"))
    exact = float(profile.exact_f2(many).first().f2)
    assert profile.estimate_f2(many, k=200).first().estimate == pytest.approx(exact, rel=0.4)
    assert profile.estimate_f2(many).first() == profile.estimate_f2(many.repartition(7)).first()
