"""Profiling and preparation jobs over the labelled research flows (flow_samples)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.numeric import contains_benign, finite_or_null
from flowlens.operators import correlation as corr
from flowlens.operators import features as feat
from flowlens.operators import profile as prof
from flowlens.sources.sinks import to_json_messages
from flowlens.sources.tables import flow_samples


def _flows(spark, tables):
    return flow_samples(spark, tables)


def profile_columns(spark: SparkSession, tables: str) -> DataFrame:
    return prof.profile_columns(_flows(spark, tables))


def describe_features(spark: SparkSession, tables: str) -> DataFrame:
    return prof.describe_features(_flows(spark, tables))


def missing_counts(spark: SparkSession, tables: str, only_missing: bool = True, k: int | None = None) -> DataFrame:
    return prof.missing_counts(_flows(spark, tables), only_missing, k)


def column_extrema(spark: SparkSession, tables: str) -> DataFrame:
    return prof.column_extrema(_flows(spark, tables))


def column_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return prof.column_quality_report(_flows(spark, tables))


def label_counts(spark: SparkSession, tables: str) -> DataFrame:
    return prof.label_counts(_flows(spark, tables))


def distinct_labels(spark: SparkSession, tables: str) -> DataFrame:
    return prof.distinct_labels(_flows(spark, tables))


def protocol_summary(spark: SparkSession, tables: str) -> DataFrame:
    return prof.protocol_summary(_flows(spark, tables))


def feature_histograms(spark: SparkSession, tables: str, bins: int = 30) -> DataFrame:
    return prof.feature_histograms(_flows(spark, tables), bins=bins)


def histogram_by_class(spark: SparkSession, tables: str, feature: str = "rate", bins: int = 50) -> DataFrame:
    return prof.histogram_by_class(_flows(spark, tables), feature, bins=bins)


def box_stats(spark: SparkSession, tables: str) -> DataFrame:
    return prof.box_stats(_flows(spark, tables))


def iqr_outlier_counts(spark: SparkSession, tables: str) -> DataFrame:
    return prof.iqr_outlier_counts(_flows(spark, tables))


def approx_feature_quartiles(spark: SparkSession, tables: str, eps: float = 0.001) -> DataFrame:
    """Quartiles within eps x n ranks, one pass (``percentile_approx`` grouped by feature)."""
    df = _flows(spark, tables)
    cols = prof.numeric_features(df)
    long = df.select(*[finite_or_null(c).alias(c) for c in cols]).unpivot([], cols, "feature", "x")
    acc = int(round(1.0 / eps))
    out = long.groupBy("feature").agg(F.count("x").alias("count"),
                                      F.percentile_approx("x", [0.25, 0.5, 0.75], acc).alias("_q"))
    return out.select("feature", "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def correlation_matrix(spark: SparkSession, tables: str, split: str | None = None) -> DataFrame:
    df = _flows(spark, tables)
    return corr.correlation_matrix(df, prof.numeric_features(df), split)


def strong_correlations(spark: SparkSession, tables: str, lo: float = 0.85, k: int = 10) -> DataFrame:
    return corr.strong_correlations(correlation_matrix(spark, tables), lo, k)


def top_correlated_with(spark: SparkSession, tables: str, target: str = "rate", split: str = "train",
                        k: int = 10) -> DataFrame:
    return corr.top_correlated_with(correlation_matrix(spark, tables, split), target, k)


def constant_features(spark: SparkSession, tables: str, split: str | None = "train") -> DataFrame:
    return prof.constant_features(_flows(spark, tables), split=split)


def prune_correlated(spark: SparkSession, tables: str, threshold: float = 0.97, split: str | None = "train") -> DataFrame:
    df = _flows(spark, tables)
    cols = prof.numeric_features(df)
    return corr.prune_correlated(corr.correlation_matrix(df, cols, split), cols, threshold)


def exact_f2(spark: SparkSession, tables: str) -> DataFrame:
    return prof.exact_f2(_flows(spark, tables))


def estimate_f2(spark: SparkSession, tables: str, k: int = 20, seed: int = 42) -> DataFrame:
    return prof.estimate_f2(_flows(spark, tables), k=k, seed=seed)


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    return prof.split_summary(_flows(spark, tables))


def mark_attacks(spark: SparkSession, tables: str) -> DataFrame:
    return feat.mark_attacks(_flows(spark, tables))


def name_protocols(spark: SparkSession, tables: str) -> DataFrame:
    return feat.name_protocols(_flows(spark, tables))


def sample_flows(spark: SparkSession, tables: str, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    return feat.sample_rows(_flows(spark, tables).select("flow_id", "label"), fraction, seed) \
        .select("flow_id", "label", "h")


def stratified_split(spark: SparkSession, tables: str, weights=(0.70, 0.15, 0.15), seed: int = 42) -> DataFrame:
    df = _flows(spark, tables).select("flow_id", "label")
    return feat.stratified_split(df, weights, "label", seed).select("flow_id", "label", "new_split")


def one_class_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    df = _flows(spark, tables).select("flow_id", "label")
    return feat.one_class_split(df, seed).select("flow_id", "split", "benign")


def encode_labels(spark: SparkSession, tables: str) -> DataFrame:
    return feat.encode_labels(_flows(spark, tables))


def impute_median(spark: SparkSession, tables: str, by: list[str] | None = None) -> DataFrame:
    df = _flows(spark, tables)
    return feat.impute_median(df, prof.numeric_features(df), by)


def standard_scale_fit(spark: SparkSession, tables: str) -> DataFrame:
    df = _flows(spark, tables)
    fitted = df.filter((F.col("split") == "train") & (F.col("label") == "BenignTraffic"))
    return feat.standard_scale_stats(fitted, prof.numeric_features(df)).select("feature", "n", "mean", "deviation", "scale")


def minmax_scale_fit(spark: SparkSession, tables: str) -> DataFrame:
    df = _flows(spark, tables)
    fitted = df.filter(F.col("split") == "train")
    return feat.minmax_stats(fitted, prof.numeric_features(df)).select("feature", "min", "max", "range")


def publish_flow_json(spark: SparkSession, tables: str) -> DataFrame:
    return to_json_messages(_flows(spark, tables), "flow_id")


# -- SQL statements of the same results, used by the tests ----------------------------------

EXACT_F2_SQL = """
SELECT sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys, sum(c::HUGEINT * c)::DECIMAL(38,0) AS f2
FROM (SELECT count(*) AS c FROM flow_samples GROUP BY header_length, protocol_type)"""

SPLIT_SUMMARY_SQL = """
SELECT split, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE coalesce(lower(label) LIKE '%benign%', false))::BIGINT AS benign,
       count(*) FILTER (WHERE coalesce(lower(label) LIKE '%benign%', false)) / count(*) AS benign_share
FROM flow_samples GROUP BY split"""

MARK_ATTACKS_SQL = """
SELECT flow_id,
       CASE WHEN label = 'BenignTraffic' THEN 0 ELSE 1 END AS attack_exact,
       CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END AS attack_stream,
       CASE WHEN coalesce(lower(label) LIKE '%benign%', false) THEN 0 ELSE 1 END AS attack_contains,
       CASE WHEN coalesce(lower(label) LIKE '%benign%', false) THEN 'normal' ELSE 'anomaly' END AS class_name
FROM flow_samples"""

NAME_PROTOCOLS_SQL = """
SELECT flow_id, CASE WHEN isfinite(protocol_type) THEN round_even(protocol_type, 0)::BIGINT END AS protocol_number,
       coalesce(CASE CASE WHEN isfinite(protocol_type) THEN round_even(protocol_type, 0)::BIGINT END
         WHEN 1 THEN 'ICMP' WHEN 2 THEN 'IGMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' WHEN 47 THEN 'GRE'
         WHEN 50 THEN 'ESP' WHEN 51 THEN 'AH' WHEN 58 THEN 'ICMPv6' WHEN 89 THEN 'OSPF' ELSE 'Other' END, 'Other')
         AS protocol_name
FROM flow_samples"""

SAMPLE_FLOWS_SQL = """
SELECT flow_id, label, h FROM (
  SELECT flow_id, label, ('0x' || substr(md5('42:' || flow_id::VARCHAR), 1, 8))::BIGINT AS h FROM flow_samples)
WHERE h < 0.4 * 4294967296"""

STRATIFIED_SPLIT_SQL = """
SELECT flow_id, label, CASE WHEN r < floor(0.70 * m) THEN 'train'
                            WHEN r < floor(0.70 * m) + floor(0.15 * m) THEN 'validation' ELSE 'test' END AS new_split
FROM (SELECT flow_id, label,
             row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || flow_id::VARCHAR), 1, 8))::BIGINT, flow_id) - 1 AS r,
             count(*) OVER (PARTITION BY label) AS m
      FROM flow_samples)"""

ENCODE_LABELS_SQL = """
SELECT f.flow_id, f.label, c.code FROM flow_samples f LEFT JOIN
  (SELECT label, (row_number() OVER (ORDER BY label COLLATE "binary") - 1)::INTEGER AS code
   FROM (SELECT DISTINCT label FROM flow_samples WHERE label IS NOT NULL)) c USING (label)"""

DISTINCT_LABELS_SQL = """
SELECT label, rows, count(*) OVER ()::BIGINT AS n_labels,
       first(label) OVER (ORDER BY rows DESC, label ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS most_frequent
FROM (SELECT label, count(*)::BIGINT AS rows FROM flow_samples WHERE label IS NOT NULL GROUP BY label)"""

PROTOCOL_SUMMARY_SQL = """
SELECT protocol_name, count(*)::BIGINT AS rows,
       avg(CASE WHEN isfinite(flow_duration) THEN flow_duration END) AS mean_flow_duration,
       avg(CASE WHEN isfinite(rate) THEN rate END) AS mean_rate,
       avg(CASE WHEN isfinite(tot_size) THEN tot_size END) AS mean_tot_size
FROM (SELECT *, coalesce(CASE CASE WHEN isfinite(protocol_type) THEN round_even(protocol_type, 0)::BIGINT END
         WHEN 1 THEN 'ICMP' WHEN 2 THEN 'IGMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' WHEN 47 THEN 'GRE'
         WHEN 50 THEN 'ESP' WHEN 51 THEN 'AH' WHEN 58 THEN 'ICMPv6' WHEN 89 THEN 'OSPF' ELSE 'Other' END, 'Other')
         AS protocol_name FROM flow_samples)
GROUP BY protocol_name"""
