"""Thresholds and detection quality from stored scores and predictions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import contains_benign, null_if_nan
from flowlens.operators.histogram import equal_width_histogram
from flowlens.operators.quantiles import exact_quantiles
from flowlens.sources.store import traffic_points

POINT_KEY = ["point_time", "label", "protocol", "predicted_anomaly"]


def scored_errors(store: DataFrame) -> DataFrame:
    """One reconstruction error per traffic point (identical rows once; the greater of two values)."""
    errs = traffic_points(store).filter(F.col("field") == "reconstruction_error")
    return errs.groupBy(*POINT_KEY).agg(F.max(null_if_nan("value")).alias("error")) \
        .filter(F.col("error").isNotNull())


def threshold(errors: DataFrame, q: float = 0.95, benign_only: bool = True) -> DataFrame:
    """The q-quantile (linear interpolation) of (benign) errors, with their count."""
    rows = errors.filter(contains_benign("label")) if benign_only else errors
    res = exact_quantiles(rows.select(F.col("error").alias("e")), ["e"], [q], name_col=None)
    return res.select(F.lit(float(q)).alias("q"), F.col("n").cast("bigint").alias("n"), F.col("q0").alias("threshold"))


def approx_threshold(errors: DataFrame, q: float = 0.95, eps: float = 0.001) -> DataFrame:
    """The q-quantile within eps x n ranks, in one pass (``percentile_approx`` with accuracy 1 / eps)."""
    rows = errors.filter(contains_benign("label"))
    acc = int(math.ceil(1.0 / eps))
    return rows.agg(F.lit(float(q)).alias("q"), F.count("error").alias("n"),
                    F.percentile_approx("error", float(q), acc).alias("threshold"))


def confusion_cells(store: DataFrame) -> DataFrame:
    """TN, FP, FN, TP over scored traffic points (one per point time and tag set), attack positive."""
    pts = traffic_points(store).filter(F.col("predicted_anomaly").isin("true", "false")) \
        .select(*POINT_KEY).distinct()
    actual_attack = ~contains_benign("label")
    pred_attack = F.col("predicted_anomaly") == "true"
    return pts.agg(F.count_if(~actual_attack & ~pred_attack).alias("tn"),
                   F.count_if(~actual_attack & pred_attack).alias("fp"),
                   F.count_if(actual_attack & ~pred_attack).alias("fn"),
                   F.count_if(actual_attack & pred_attack).alias("tp"))


def confusion_matrix(cells: DataFrame) -> DataFrame:
    return cells.select(F.explode(F.array(
        F.struct(F.lit("normal").alias("actual"), F.lit("normal").alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit("normal").alias("actual"), F.lit("attack").alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit("attack").alias("actual"), F.lit("normal").alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit("attack").alias("actual"), F.lit("attack").alias("predicted"), F.col("tp").alias("count")),
    )).alias("c")).select("c.*")


def _div0(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(cells: DataFrame, positive: str = "attack", negative: str = "normal") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means (0/0 is 0)."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p_pos, r_pos = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p_neg, r_neg = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f_pos, f_neg = _div0(2 * p_pos * r_pos, p_pos + r_pos), _div0(2 * p_neg * r_neg, p_neg + r_neg)
    s_pos, s_neg = tp + fn, tn + fp
    total = s_pos + s_neg
    acc = _div0(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))
    return cells.select(F.explode(F.array(
        row(negative, p_neg, r_neg, f_neg, s_neg),
        row(positive, p_pos, r_pos, f_pos, s_pos),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p_pos + p_neg) / 2, (r_pos + r_neg) / 2, (f_pos + f_neg) / 2, total),
        row("weighted avg", _div0(p_pos * s_pos + p_neg * s_neg, total), _div0(r_pos * s_pos + r_neg * s_neg, total),
            _div0(f_pos * s_pos + f_neg * s_neg, total), total),
    )).alias("r")).select("r.*")


def detection_rates(cells: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    def pct(a, b):
        return F.try_divide(a * 100.0, b)

    return cells.select(pct(tp + tn, tp + tn + fp + fn).alias("accuracy"), pct(tp, tp + fn).alias("sensitivity"),
                        pct(tn, tn + fp).alias("specificity"), pct(fp, fp + tn).alias("false_positive_rate"),
                        pct(fn, fn + tp).alias("false_negative_rate"))


def _score_counts(errors: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score value (a partial aggregate)."""
    pos = ~contains_benign("label")
    return errors.groupBy(F.col("error").alias("s")).agg(F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))


def _prefix(counts: DataFrame, descending: bool, buckets: int = 1024) -> DataFrame:
    """Cumulative pos / neg over distinct scores strictly before each score in the given order.

    Scores are cut into ranges at approximate quantiles (a bounded list on the driver);
    range offsets come from a small running sum and each range is scanned on its own,
    so no single task orders every distinct score.
    """
    cuts = counts.agg(F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0] or []
    cuts = sorted(set(float(c) for c in cuts))
    arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    rng = F.size(F.filter(arr, lambda c: c < F.col("s")))
    if descending:
        rng = F.lit(len(cuts)) - rng
    c = counts.withColumn("_r", rng)
    per = c.groupBy("_r").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_r", F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_op"),
                     F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on"))
    order = F.desc("s") if descending else F.asc("s")
    inner = Window.partitionBy("_r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    c = c.join(per, "_r").withColumn("pos_before", F.col("_op") + F.coalesce(F.sum("pos").over(inner), F.lit(0))) \
        .withColumn("neg_before", F.col("_on") + F.coalesce(F.sum("neg").over(inner), F.lit(0)))
    return c.drop("_r", "_op", "_on")


def roc_auc(errors: DataFrame) -> DataFrame:
    """P(score of a random positive > score of a random negative), ties counting one half."""
    counts = _score_counts(errors)
    pre = _prefix(counts, descending=False)
    totals = counts.agg(F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"))
    part = pre.agg(F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_u"))
    t = totals.first()
    u = part.first()["_u"]
    p, n = t["positives"] or 0, t["negatives"] or 0
    auc = (u / (p * n)) if p and n else None
    return errors.sparkSession.createDataFrame([(p, n, auc)], "positives bigint, negatives bigint, auc double")


def average_precision(errors: DataFrame) -> DataFrame:
    """Sum over distinct scores t (high to low) of (R(t) - R(prev)) x P(t), flagging scores >= t."""
    counts = _score_counts(errors)
    pre = _prefix(counts, descending=True)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    part = pre.agg(F.sum(F.col("pos") * tp / (tp + fp)).alias("_s"), F.sum("pos").cast("bigint").alias("positives"))
    r = part.first()
    p = r["positives"] or 0
    ap = (r["_s"] / p) if p else None
    return errors.sparkSession.createDataFrame([(p, ap)], "positives bigint, ap double")


def log_error_histogram(errors: DataFrame, bins: int = 100) -> DataFrame:
    cls = F.when(contains_benign("label"), "benign").otherwise("attack")
    long = errors.select(cls.alias("class_name"), F.log10(F.col("error") + F.lit(1e-8)).alias("x"))
    return equal_width_histogram(long, ["class_name"], "x", bins)
