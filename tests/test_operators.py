import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators.drift import AdaptiveWindow, detect_drift
from flowlens.operators.evaluate import average_precision, roc_auc, classification_report, detection_rates
from flowlens.operators.features import one_class_split, stratified_split
from flowlens.operators.histogram import equal_width_histogram
from flowlens.operators.quantiles import exact_quantiles
from flowlens.plans import research
from flowlens.schemas import STREAM_NUMERIC_FIELDS, snake
from flowlens.sources.messages import parse_flows
from flowlens.sources.tables import flow_messages, flow_samples


def test_drift_planted_shift():
    det = AdaptiveWindow(delta=0.01)
    hits = [i for i, v in enumerate([0.0] * 100 + [1.0] * 100) if det.update(v) is not None]
    assert hits[0] == 109
    det = AdaptiveWindow(delta=0.002)
    hits = [i for i, v in enumerate([0.0] * 100 + [1.0] * 100) if det.update(v) is not None]
    assert hits[0] == 110
    det = AdaptiveWindow(delta=0.01)
    assert all(det.update(0.5) is None for _ in range(200))


def test_drift_job_per_key(spark):
    rows = [("a", i, 0.0 if i < 100 else 1.0) for i in range(200)] + [("b", i, 0.3) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, i long, v double") \
        .withColumn("point_time", F.timestamp_seconds(F.col("i")))
    out = detect_drift(df, "k", "v", ["point_time", "v"]).collect()
    assert [(r.key, r.position) for r in out][:1] == [("a", 109)]
    assert all(r.key == "a" for r in out)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.repeat(2.5, 400), [np.nan] * 10])
    grp = np.where(np.arange(vals.size) % 3 == 0, "x", "y")
    pdf = pd.DataFrame({"g": grp, "v": vals})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: [r[f"q{j}"] for j in range(len(probs))]
           for r in exact_quantiles(df, ["v"], probs, by=["g"], accuracy=100, name_col=None).collect()}
    for g in ("x", "y"):
        v = pdf.loc[(pdf.g == g) & pdf.v.notna(), "v"].to_numpy()
        assert np.allclose(got[g], np.quantile(v, probs), rtol=0, atol=1e-12)


def test_threshold_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "e double")
    r = exact_quantiles(df, ["e"], [0.95], name_col=None).first()
    assert math.isclose(r["q0"], 9.1)


def test_histogram_laws(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]] + [(float("inf"),), (None,)],
                               "x double")
    h = equal_width_histogram(df, [], "x", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 2, 2, 2]
    assert h[-1]["bin_hi"] == 10.0
    const = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), [], "x", 5).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["count"]) for r in const] == [(0, 3.0, 3.0, 2)]


def test_roc_and_average_precision_small_case(spark):
    df = spark.createDataFrame([("BenignTraffic", 0.1), ("BenignTraffic", 0.4), ("DDoS", 0.35), ("DDoS", 0.8)],
                               "label string, error double")
    assert math.isclose(roc_auc(df).first()["auc"], 0.75)
    assert math.isclose(average_precision(df).first()["ap"], 0.8333333333333334)


def test_detection_rates_published_matrix(spark):
    cells = spark.createDataFrame([(1187, 125, 43, 8645)], "tn long, fp long, fn long, tp long")
    r = detection_rates(cells).first()
    assert round(r["accuracy"], 2) == 98.32 and round(r["sensitivity"], 2) == 99.51
    assert round(r["specificity"], 2) == 90.47 and round(r["false_positive_rate"], 2) == 9.53
    rep = {x.row_name: x for x in classification_report(cells).collect()}
    assert rep["accuracy"].support == 10000


def test_splits_are_disjoint_and_complete(spark, odd):
    df = flow_samples(spark, odd).select("flow_id", "label")
    s = stratified_split(df)
    assert s.count() == df.count() == s.select("flow_id").distinct().count()
    again = stratified_split(df.repartition(7))
    assert s.select("flow_id", "new_split").exceptAll(again.select("flow_id", "new_split")).count() == 0
    o = one_class_split(df)
    assert o.filter("split = 'train'").join(o.filter("split = 'test'"), "flow_id").count() == 0


def test_parse_matches_python_json(spark, odd):
    raw = flow_messages(spark, odd).dropDuplicates(["kafka_partition", "kafka_offset"])
    got = {(r.kafka_partition, r.kafka_offset): r for r in parse_flows(raw).collect()}
    for r in raw.collect():
        g = got[(r.kafka_partition, r.kafka_offset)]
        try:
            obj = json.loads(r.value)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert g.parse_ok is False and g.rate is None
            continue
        assert g.parse_ok is True
        for k in STREAM_NUMERIC_FIELDS:
            v = obj.get(k)
            want = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            have = g[snake(k)]
            if want is None:
                assert have is None, (k, v, have)
            elif math.isnan(want):
                assert have is not None and math.isnan(have)
            else:
                assert have == want, (k, v, have)
        lab = obj.get("Label")
        assert g.label == (lab if isinstance(lab, str) else g.label)


def test_correlation_matches_pandas(spark, odd):
    cm = research.correlation_matrix(spark, odd).collect()
    pdf = flow_samples(spark, odd).toPandas()
    cols = sorted({r.feature_a for r in cm})
    ref = pdf[cols].astype("float64").replace([np.inf, -np.inf], np.nan).corr()
    for r in cm:
        e = ref.loc[r.feature_a, r.feature_b]
        if r.r is None:
            assert np.isnan(e) or r.feature_a == r.feature_b
        else:
            assert abs(r.r - e) < 1e-9


@pytest.mark.parametrize("q", ["describe_features", "iqr_outlier_counts", "box_stats"])
def test_profiles_run_on_odd_rows(spark, odd, q):
    assert getattr(research, q)(spark, odd).count() > 0
