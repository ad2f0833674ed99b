"""Threshold and detection-quality jobs over stored scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import evaluate as ev
from flowlens.sources.tables import store_points


def calibrate_threshold(spark: SparkSession, tables: str, q: float = 0.95) -> DataFrame:
    return ev.threshold(ev.scored_errors(store_points(spark, tables)), q)


def approx_error_threshold(spark: SparkSession, tables: str, q: float = 0.95, eps: float = 0.001) -> DataFrame:
    return ev.approx_threshold(ev.scored_errors(store_points(spark, tables)), q, eps)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return ev.confusion_matrix(ev.confusion_cells(store_points(spark, tables)))


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    return ev.classification_report(ev.confusion_cells(store_points(spark, tables)))


def detection_rates(spark: SparkSession, tables: str) -> DataFrame:
    return ev.detection_rates(ev.confusion_cells(store_points(spark, tables)))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return ev.roc_auc(ev.scored_errors(store_points(spark, tables)))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    return ev.average_precision(ev.scored_errors(store_points(spark, tables)))


def log_error_histogram(spark: SparkSession, tables: str, bins: int = 100) -> DataFrame:
    return ev.log_error_histogram(ev.scored_errors(store_points(spark, tables)), bins)


_ERRORS = """WITH errors AS (SELECT point_time, label, protocol, predicted_anomaly, max(value) AS error
  FROM store_points WHERE measurement = 'flow_traffic' AND device_ip IS NULL AND field = 'reconstruction_error'
  GROUP BY ALL)"""

CALIBRATE_THRESHOLD_SQL = _ERRORS + """
SELECT 0.95 AS q, count(*)::BIGINT AS n, quantile_cont(error, 0.95) AS threshold
FROM errors WHERE coalesce(lower(label) LIKE '%benign%', false)"""

_CELLS = """WITH pts AS (SELECT DISTINCT point_time, label, protocol, predicted_anomaly FROM store_points
  WHERE measurement = 'flow_traffic' AND device_ip IS NULL AND predicted_anomaly IN ('true', 'false')),
cells AS (SELECT CASE WHEN coalesce(lower(label) LIKE '%benign%', false) THEN 'normal' ELSE 'attack' END AS actual,
                 CASE WHEN predicted_anomaly = 'true' THEN 'attack' ELSE 'normal' END AS predicted FROM pts)"""

CONFUSION_MATRIX_SQL = _CELLS + """
SELECT a.actual, p.predicted, (SELECT count(*) FROM cells c WHERE c.actual = a.actual AND c.predicted = p.predicted)::BIGINT AS count
FROM (VALUES ('normal'), ('attack')) a(actual), (VALUES ('normal'), ('attack')) p(predicted)"""

DETECTION_RATES_SQL = _CELLS + """,
m AS (SELECT count(*) FILTER (WHERE actual = 'normal' AND predicted = 'normal')::DOUBLE AS tn,
             count(*) FILTER (WHERE actual = 'normal' AND predicted = 'attack')::DOUBLE AS fp,
             count(*) FILTER (WHERE actual = 'attack' AND predicted = 'normal')::DOUBLE AS fn,
             count(*) FILTER (WHERE actual = 'attack' AND predicted = 'attack')::DOUBLE AS tp FROM cells)
SELECT 100 * (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy, 100 * tp / nullif(tp + fn, 0) AS sensitivity,
       100 * tn / nullif(tn + fp, 0) AS specificity, 100 * fp / nullif(fp + tn, 0) AS false_positive_rate,
       100 * fn / nullif(fn + tp, 0) AS false_negative_rate FROM m"""

ROC_AUC_SQL = _ERRORS + """,
lab AS (SELECT error, NOT coalesce(lower(label) LIKE '%benign%', false) AS pos FROM errors)
SELECT count(*) FILTER (WHERE pos)::BIGINT AS positives, count(*) FILTER (WHERE NOT pos)::BIGINT AS negatives,
       (SELECT sum(CASE WHEN p.error > n.error THEN 1.0 WHEN p.error = n.error THEN 0.5 ELSE 0 END)
        FROM lab p, lab n WHERE p.pos AND NOT n.pos)
       / nullif(count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos), 0) AS auc
FROM lab"""
