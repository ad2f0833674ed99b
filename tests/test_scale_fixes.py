"""Repeated values, exact class shares and usable default detectors."""

from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import stratified_split
from flowlens.operators.quantiles import exact_quantiles
from flowlens.plans import scoring
from flowlens.sources.tables import flow_samples


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.0] * 5000 + [float(k) for k in range(1, 60)] + [-1.5, 7.0, 7.0]
    probs = [0.0, 0.25, 0.5, 0.985, 0.99, 0.999, 1.0]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], probs).first()
    assert [got[f"q{k}"] for k in range(len(probs))] == pytest.approx(np.quantile(values, probs).tolist())


def test_split_shares_are_exact(spark):
    rows = spark.range(90).select(F.col("id").alias("flow_id"), F.lit("a").alias("label"))
    assert stratified_split(rows).where("new_split = 'train'").count() == 63


def parts_by_rank(rows, shares):
    """(flow id, part) pairs from sorting each class; a flow without an id takes a first rank and gets no part."""
    out = []
    for label in {label for _, label in rows}:
        ids = [k for k, of in rows if of == label]
        known = sorted((k for k in ids if k is not None), key=lambda k: (md5(f"42:{k}".encode()).hexdigest()[:8], k))
        ends = [int(len(ids) * shares[0]), int(len(ids) * shares[0]) + int(len(ids) * shares[1])]
        for rank, k in enumerate(known, len(ids) - len(known)):
            out.append((k, "train" if rank < ends[0] else "validation" if rank < ends[1] else "test"))
    return sorted(out)


@pytest.mark.parametrize("rows", [
    [(k, "a" if k % 3 else None) for k in range(400)] + [(400, "single")],
    [(k if k % 4 else None, "ab"[k % 2]) for k in range(400)] + [(None, "none")] + [(None if k < 15 else k, "few") for k in range(20)],
    [(k // 2, "a") for k in range(202)],
    [],
], ids=["unique", "without an id", "repeated", "empty"])
def test_split_follows_the_ranks(spark, rows):
    got = stratified_split(spark.createDataFrame(rows, "flow_id long, label string"), (0.5, 0.25, 0.25))
    assert sorted((r.flow_id, r.new_split) for r in got.collect()) == parts_by_rank(rows, (0.5, 0.25))


def test_split_leaves_the_table_where_it_is(spark, sf001):
    split = stratified_split(flow_samples(spark, sf001))
    split.collect()
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Window" not in plan


def test_default_detector_passes_most_benign_traffic(spark, sf001):
    scored = scoring.live_flow_scoring(spark, sf001)
    row = scored.where("upper(trim(label)) = 'BENIGN'").agg(F.avg(F.col("predicted_anomaly").cast("string").eqNullSafe("true").cast("int"))).first()
    assert row[0] < 0.5
