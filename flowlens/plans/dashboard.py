"""Monitoring dashboard jobs over the point store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import monitoring as m
from flowlens.sources.tables import store_points


def true_positive_rate(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.true_positive_rate(store_points(spark, tables), now)


def total_anomalies(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.total_anomalies(store_points(spark, tables), now)


def false_alarm_share(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.false_alarm_share(store_points(spark, tables), now)


def anomaly_rate(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.anomaly_rate(store_points(spark, tables), now)


def normal_count(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.normal_count(store_points(spark, tables), now)


def max_error(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.max_error(store_points(spark, tables), now)


def dashboard_kpis(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.dashboard_kpis(store_points(spark, tables), now)


def anomalies_by_protocol(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.anomalies_by_protocol(store_points(spark, tables), now)


def top_attack_types(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.top_attack_types(store_points(spark, tables), now)


def predictions_over_time(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.predictions_over_time(store_points(spark, tables), now)


def anomaly_heatmap(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.anomaly_heatmap(store_points(spark, tables), now)


def top_errors(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.top_errors(store_points(spark, tables), now)


def system_health(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.system_health(store_points(spark, tables), now)


def score_trend(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.score_trend(store_points(spark, tables), now)


def anomaly_timeline(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.anomaly_timeline(store_points(spark, tables), now)


def anomaly_rate_series(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.anomaly_rate_series(store_points(spark, tables), now)


def traffic_volume(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.traffic_volume(store_points(spark, tables), now)


def score_distribution(spark: SparkSession, tables: str, now=None, bins: int = 20) -> DataFrame:
    return m.score_distribution(store_points(spark, tables), now, bins=bins)


def recent_anomalies(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.recent_anomalies(store_points(spark, tables), now)


def attack_frequency(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return m.attack_frequency(store_points(spark, tables), now)


def failing_devices(spark: SparkSession, tables: str, start=None, stop=None) -> DataFrame:
    return m.failing_devices(store_points(spark, tables), start, stop)


# -- the same results in SQL (views named after the tables), used by the tests ---------------

_TRAFFIC = """traffic AS (SELECT DISTINCT point_time, field, value, label, protocol, predicted_anomaly
  FROM store_points WHERE measurement = 'flow_traffic' AND device_ip IS NULL),
bounds AS (SELECT max(point_time) + INTERVAL 1 MICROSECOND AS now FROM traffic),
r AS (SELECT t.* FROM traffic t, bounds b WHERE t.point_time >= b.now - INTERVAL {lookback} AND t.point_time < b.now)"""


def _traffic(lookback="24 HOUR"):
    return "WITH " + _TRAFFIC.format(lookback=lookback)


def _scores(field=None, lookback="1 HOUR"):
    cond = f"AND field = '{field}'" if field else ""
    return f"""WITH scores AS (SELECT DISTINCT point_time, field, value FROM store_points
  WHERE measurement = 'flow_scores' {cond}),
bounds AS (SELECT max(point_time) + INTERVAL 1 MICROSECOND AS now FROM scores),
r AS (SELECT s.* FROM scores s, bounds b WHERE s.point_time >= b.now - INTERVAL {lookback} AND s.point_time < b.now)"""


def _filled(every_us: int, value_sql: str, lookback: str, src: str, empty: str = "0") -> str:
    return f"""{src},
ws AS (SELECT range AS s FROM bounds b, range(
    (epoch_us(b.now - INTERVAL {lookback}) - ((epoch_us(b.now - INTERVAL {lookback}) % {every_us}) + {every_us}) % {every_us}),
    epoch_us(b.now), {every_us})),
agg AS (SELECT epoch_us(point_time) - ((epoch_us(point_time) % {every_us}) + {every_us}) % {every_us} AS s, {value_sql} AS v
  FROM r GROUP BY 1)
SELECT make_timestamp(greatest(ws.s, epoch_us(b.now - INTERVAL {lookback}))) AS window_start,
       make_timestamp(least(ws.s + {every_us}, epoch_us(b.now))) AS window_end,
       coalesce(agg.v, {empty}) AS v
FROM ws CROSS JOIN bounds b LEFT JOIN agg ON agg.s = ws.s"""


TRUE_POSITIVE_RATE_SQL = _traffic() + """
SELECT count(*) FILTER (WHERE coalesce(label <> 'BENIGN', true) AND predicted_anomaly = 'true')::BIGINT AS flagged_attacks,
       count(*) FILTER (WHERE coalesce(label <> 'BENIGN', true))::BIGINT AS attacks,
       100.0 * flagged_attacks / nullif(attacks, 0) AS value
FROM r WHERE field = 'rate'"""

TOTAL_ANOMALIES_SQL = _traffic() + """
SELECT count(*) FILTER (WHERE predicted_anomaly = 'true')::BIGINT AS value FROM r WHERE field = 'rate'"""

FALSE_ALARM_SHARE_SQL = _traffic() + """
SELECT count(*) FILTER (WHERE predicted_anomaly = 'true' AND label = 'BENIGN')::BIGINT AS flagged_benign,
       count(*) FILTER (WHERE predicted_anomaly = 'true')::BIGINT AS flagged,
       100.0 * flagged_benign / nullif(flagged, 0) AS value
FROM r WHERE field = 'rate'"""

ANOMALY_RATE_SQL = _traffic() + """
SELECT count(*) FILTER (WHERE predicted_anomaly = 'true')::BIGINT AS flagged, count(*)::BIGINT AS flows,
       100.0 * flagged / nullif(flows, 0) AS value
FROM r WHERE field = 'rate'"""

NORMAL_COUNT_SQL = _traffic() + """
SELECT count(*) FILTER (WHERE predicted_anomaly = 'false')::BIGINT AS value FROM r WHERE field = 'rate'"""

MAX_ERROR_SQL = _traffic() + """
SELECT value, point_time, label FROM r WHERE field = 'reconstruction_error'
ORDER BY value DESC, point_time ASC, label ASC NULLS FIRST LIMIT 1"""

DASHBOARD_KPIS_SQL = _traffic() + """
SELECT 100.0 * count(*) FILTER (WHERE field = 'rate' AND coalesce(label <> 'BENIGN', true) AND predicted_anomaly = 'true')
         / nullif(count(*) FILTER (WHERE field = 'rate' AND coalesce(label <> 'BENIGN', true)), 0) AS true_positive_rate,
       count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'true')::BIGINT AS total_anomalies,
       100.0 * count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'true' AND label = 'BENIGN')
         / nullif(count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'true'), 0) AS false_alarm_share,
       100.0 * count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'true')
         / nullif(count(*) FILTER (WHERE field = 'rate'), 0) AS anomaly_rate,
       count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'false')::BIGINT AS normal_count,
       max(value) FILTER (WHERE field = 'reconstruction_error') AS max_error
FROM r"""

ANOMALIES_BY_PROTOCOL_SQL = _traffic() + """
SELECT protocol, CASE protocol WHEN '1' THEN 'ICMP' WHEN '6' THEN 'TCP' WHEN '17' THEN 'UDP' WHEN '47' THEN 'GRE'
         ELSE protocol END AS protocol_name, count(*)::BIGINT AS count
FROM r WHERE field = 'rate' AND predicted_anomaly = 'true' GROUP BY protocol
ORDER BY count DESC, protocol ASC NULLS FIRST"""

TOP_ATTACK_TYPES_SQL = _traffic() + """
SELECT row_number() OVER (ORDER BY count(*) DESC, label ASC NULLS FIRST)::INTEGER AS rank, label, count(*)::BIGINT AS count
FROM r WHERE field = 'rate' AND predicted_anomaly = 'true' GROUP BY label
ORDER BY rank LIMIT 5"""

PREDICTIONS_OVER_TIME_SQL = _traffic() + """
SELECT make_timestamp(greatest(s, epoch_us(b.now - INTERVAL 24 HOUR))) AS window_start,
       make_timestamp(least(s + 300000000, epoch_us(b.now))) AS window_end, predicted_anomaly, count::BIGINT AS count
FROM (SELECT epoch_us(point_time) - epoch_us(point_time) % 300000000 AS s, predicted_anomaly, count(*) AS count
      FROM r WHERE field = 'rate' GROUP BY 1, 2) x, bounds b"""

ANOMALY_HEATMAP_SQL = "SELECT window_start, window_end, v::BIGINT AS count FROM (" + _filled(
    7_200_000_000, "count(*) FILTER (WHERE field = 'rate' AND predicted_anomaly = 'true')", "7 DAY",
    _traffic("7 DAY")) + ")"

TOP_ERRORS_SQL = _traffic() + """
SELECT row_number() OVER (ORDER BY value DESC, point_time, label NULLS FIRST, protocol NULLS FIRST)::INTEGER AS rank,
       point_time, value, label, protocol, predicted_anomaly
FROM r WHERE field = 'reconstruction_error' ORDER BY rank LIMIT 10"""

SYSTEM_HEALTH_SQL = """
SELECT point_time, value AS anomaly, CASE WHEN value = 1 THEN 'Anomaly Detected' ELSE 'Healthy' END AS status
FROM store_points
WHERE measurement = 'flow_scores' AND field = 'anomaly'
  AND point_time >= (SELECT max(point_time) FROM store_points) + INTERVAL 1 MICROSECOND - INTERVAL 2 MINUTE
ORDER BY point_time DESC, value DESC LIMIT 1"""

FAILING_DEVICES_SQL = """
SELECT device_type AS device, count(*)::BIGINT AS total_anomalies
FROM (SELECT DISTINCT * FROM store_points WHERE measurement = 'flow_traffic' AND field = 'is_anomaly' AND value = 1)
GROUP BY device_type"""

SCORE_TREND_SQL = _scores("mae", "1 HOUR") + """
SELECT point_time, value AS mae FROM r"""

ANOMALY_TIMELINE_SQL = _scores("anomaly", "1 HOUR") + """
SELECT make_timestamp(greatest(s, epoch_us(b.now - INTERVAL 1 HOUR))) AS window_start,
       make_timestamp(least(s + 1000000, epoch_us(b.now))) AS window_end, anomaly
FROM (SELECT epoch_us(point_time) - epoch_us(point_time) % 1000000 AS s, arg_max(value, (point_time, value)) AS anomaly
      FROM r GROUP BY 1) x, bounds b"""

ANOMALY_RATE_SERIES_SQL = "SELECT window_start, window_end, 100.0 * v AS rate FROM (" + _filled(
    60_000_000, "avg(value)", "6 HOUR", _scores("anomaly", "6 HOUR"), empty="NULL") + ")"

TRAFFIC_VOLUME_SQL = "SELECT window_start, window_end, v::BIGINT AS count FROM (" + _filled(
    10_000_000, "count(*)", "6 HOUR", _scores("mae", "6 HOUR")) + ")"

RECENT_ANOMALIES_SQL = _scores(None, "6 HOUR") + """
SELECT point_time, max(value) FILTER (WHERE field = 'mae') AS mae FROM r GROUP BY point_time
HAVING max(CASE WHEN field = 'anomaly' AND value = 1 THEN 1 END) = 1
ORDER BY point_time DESC, mae DESC NULLS LAST LIMIT 50"""

ATTACK_FREQUENCY_SQL = "SELECT window_start, window_end, v::BIGINT AS count FROM (" + _filled(
    300_000_000, "count(*) FILTER (WHERE value = 1)", "24 HOUR", _scores("anomaly", "24 HOUR")) + ")"
