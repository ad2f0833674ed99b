"""Dashboard queries over stored points.

Traffic queries read the live scorer's layout; a flow is one ``rate`` field row and
``predicted_anomaly`` is the tag text 'true' / 'false' (absent on unscored flows).
Score queries read the absolute-error scorer's ``flow_scores`` points.  Every query
takes ``now`` (default: latest point of the rows it reads plus 1 microsecond), filters
the time range first so it reaches the scan, and removes identical rows before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.protocols import dashboard_protocol_name
from flowlens.operators.histogram import equal_width_histogram
from flowlens.operators.timeseries import aggregate_window, clip_window, window_start_micros
from flowlens.schemas import STREAM_BENIGN, TRAFFIC_MEASUREMENT
from flowlens.sources.store import (
    STORE_COLUMNS, duration_micros, recent, resolve_now, score_points, to_micros, traffic_points,
)

TRAFFIC_KEY_COLUMNS = ["point_time", "field", "value", "label", "protocol", "predicted_anomaly"]
SCORE_KEY_COLUMNS = ["point_time", "field", "value"]


def _flagged():
    return F.col("predicted_anomaly") == "true"


def _is_flow():
    return F.col("field") == "rate"


def _is_error():
    return F.col("field") == "reconstruction_error"


def traffic_range(store: DataFrame, now=None, lookback="24h"):
    """Distinct traffic points of [now - lookback, now) and the bounds.

    Within the layout, measurement and the forensic tags are constant, so the
    remaining columns identify a row.
    """
    rows, start, stop = recent(traffic_points(store), now, lookback)
    return rows.select(*TRAFFIC_KEY_COLUMNS).dropDuplicates(), start, stop


def score_range(store: DataFrame, now=None, lookback="1h", field: str | None = None):
    """Distinct score points (optionally one field) of [now - lookback, now) and the bounds."""
    pts = score_points(store)
    if field is not None:
        pts = pts.filter(F.col("field") == field)
    rows, start, stop = recent(pts, now, lookback)
    return rows.select(*SCORE_KEY_COLUMNS).dropDuplicates(), start, stop


def _rank(df: DataFrame, order: list) -> DataFrame:
    """1-based rank over an already small (limited) result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def true_positive_rate(store: DataFrame, now=None) -> DataFrame:
    """100 x flagged attacks / all attacks (unscored attacks in the denominator)."""
    flows = traffic_range(store, now)[0].filter(_is_flow())
    attack = F.coalesce(F.col("label") != STREAM_BENIGN, F.lit(True))
    out = flows.agg(F.count_if(attack & _flagged()).alias("flagged_attacks"), F.count_if(attack).alias("attacks"))
    return out.select("flagged_attacks", "attacks",
                      F.try_divide(F.col("flagged_attacks") * 100.0, F.col("attacks")).alias("value"))


def total_anomalies(store: DataFrame, now=None) -> DataFrame:
    flows = traffic_range(store, now)[0].filter(_is_flow())
    return flows.agg(F.count_if(_flagged()).alias("value"))


def false_alarm_share(store: DataFrame, now=None) -> DataFrame:
    """100 x flagged benign / all flagged: the panel's 'false positive rate', a false discovery rate."""
    flows = traffic_range(store, now)[0].filter(_is_flow())
    benign = F.coalesce(F.col("label") == STREAM_BENIGN, F.lit(False))
    out = flows.agg(F.count_if(_flagged() & benign).alias("flagged_benign"), F.count_if(_flagged()).alias("flagged"))
    return out.select("flagged_benign", "flagged",
                      F.try_divide(F.col("flagged_benign") * 100.0, F.col("flagged")).alias("value"))


def anomaly_rate(store: DataFrame, now=None) -> DataFrame:
    flows = traffic_range(store, now)[0].filter(_is_flow())
    out = flows.agg(F.count_if(_flagged()).alias("flagged"), F.count(F.lit(1)).alias("flows"))
    return out.select("flagged", "flows", F.try_divide(F.col("flagged") * 100.0, F.col("flows")).alias("value"))


def normal_count(store: DataFrame, now=None) -> DataFrame:
    flows = traffic_range(store, now)[0].filter(_is_flow())
    return flows.agg(F.count_if(F.col("predicted_anomaly") == "false").alias("value"))


def max_error(store: DataFrame, now=None) -> DataFrame:
    """The highest reconstruction error with its time and label (ties: earliest, then smaller label)."""
    errs = traffic_range(store, now)[0].filter(_is_error())
    return errs.orderBy(F.desc("value"), F.asc("point_time"), F.asc_nulls_first("label")).limit(1) \
        .select("value", "point_time", "label")


def dashboard_kpis(store: DataFrame, now=None) -> DataFrame:
    """The six headline numbers in one scan and one aggregate."""
    rows = traffic_range(store, now)[0]
    attack = F.coalesce(F.col("label") != STREAM_BENIGN, F.lit(True))
    benign = F.coalesce(F.col("label") == STREAM_BENIGN, F.lit(False))
    out = rows.agg(
        F.count_if(_is_flow() & attack & _flagged()).alias("fa"),
        F.count_if(_is_flow() & attack).alias("a"),
        F.count_if(_is_flow() & _flagged()).alias("f"),
        F.count_if(_is_flow() & _flagged() & benign).alias("fb"),
        F.count_if(_is_flow()).alias("n"),
        F.count_if(_is_flow() & (F.col("predicted_anomaly") == "false")).alias("normal"),
        F.max(F.when(_is_error(), F.col("value"))).alias("max_error"),
    )
    return out.select(
        F.try_divide(F.col("fa") * 100.0, F.col("a")).alias("true_positive_rate"),
        F.col("f").alias("total_anomalies"),
        F.try_divide(F.col("fb") * 100.0, F.col("f")).alias("false_alarm_share"),
        F.try_divide(F.col("f") * 100.0, F.col("n")).alias("anomaly_rate"),
        F.col("normal").alias("normal_count"),
        "max_error",
    )


def anomalies_by_protocol(store: DataFrame, now=None) -> DataFrame:
    flows = traffic_range(store, now)[0].filter(_is_flow() & _flagged())
    out = flows.groupBy("protocol").agg(F.count(F.lit(1)).alias("count"))
    return out.select("protocol", dashboard_protocol_name("protocol").alias("protocol_name"), "count") \
        .orderBy(F.desc("count"), F.asc_nulls_first("protocol"))


def top_attack_types(store: DataFrame, now=None, k: int = 5) -> DataFrame:
    """The k labels with most flagged flows; benign is not excluded."""
    flows = traffic_range(store, now)[0].filter(_is_flow() & _flagged())
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc_nulls_first("label")]
    top = counts.orderBy(*order).limit(k)
    return _rank(top, order).select("rank", "label", "count")


def predictions_over_time(store: DataFrame, now=None, every="5m") -> DataFrame:
    """Flows per window and prediction; empty windows omitted."""
    flows, start, stop = traffic_range(store, now)
    flows = flows.filter(_is_flow())
    every_us = duration_micros(every)
    out = flows.groupBy(window_start_micros("point_time", every_us).alias("_ws"), "predicted_anomaly") \
        .agg(F.count(F.lit(1)).alias("count"))
    if start is None:
        return out.select(F.lit(None).cast("timestamp").alias("window_start"),
                          F.lit(None).cast("timestamp").alias("window_end"), "predicted_anomaly", "count")
    return out.select(*clip_window(F.col("_ws"), every_us, start, stop), "predicted_anomaly", "count")


def _filled_counts(rows: DataFrame, every: str, start, stop) -> DataFrame:
    out = aggregate_window(rows, every, "count", start, stop, create_empty=True)
    return out.select("window_start", "window_end", F.col("value").cast("bigint").alias("count"))


def anomaly_heatmap(store: DataFrame, now=None, every="2h", lookback="7d") -> DataFrame:
    """Flagged flows per window over the range, empty windows as 0."""
    flows, start, stop = traffic_range(store, now, lookback)
    return _filled_counts(flows.filter(_is_flow() & _flagged()), every, start, stop)


def top_errors(store: DataFrame, now=None, k: int = 10) -> DataFrame:
    errs = traffic_range(store, now)[0].filter(_is_error())
    order = [F.desc("value"), F.asc("point_time"), F.asc_nulls_first("label"), F.asc_nulls_first("protocol")]
    top = errs.orderBy(*order).limit(k)
    return _rank(top, order).select("rank", "point_time", "value", "label", "protocol", "predicted_anomaly")


# -- score points ---------------------------------------------------------------------------

def system_health(store: DataFrame, now=None, lookback="2m") -> DataFrame:
    """The latest score of the last minutes; no row if the scorer has been silent.

    ``now`` defaults to the latest point of the whole store, so that other sources' points show the silence.
    """
    now = resolve_now(store, now)
    rows = score_range(store, now, lookback, field="anomaly")[0]
    latest = rows.orderBy(F.desc("point_time"), F.desc("value")).limit(1)
    return latest.select("point_time", F.col("value").alias("anomaly"),
                         F.when(F.col("value") == 1, "Anomaly Detected").otherwise("Healthy").alias("status"))


def score_trend(store: DataFrame, now=None, lookback="1h") -> DataFrame:
    rows = score_range(store, now, lookback, field="mae")[0]
    return rows.select("point_time", F.col("value").alias("mae"))


def anomaly_timeline(store: DataFrame, now=None, lookback="1h", every="1s") -> DataFrame:
    rows, start, stop = score_range(store, now, lookback, field="anomaly")
    out = aggregate_window(rows, every, "last", start, stop, create_empty=False)
    return out.select("window_start", "window_end", F.col("value").alias("anomaly"))


def anomaly_rate_series(store: DataFrame, now=None, lookback="6h", every="1m") -> DataFrame:
    rows, start, stop = score_range(store, now, lookback, field="anomaly")
    out = aggregate_window(rows, every, "mean", start, stop, create_empty=True)
    return out.select("window_start", "window_end", (F.col("value") * 100.0).alias("rate"))


def traffic_volume(store: DataFrame, now=None, lookback="6h", every="10s") -> DataFrame:
    rows, start, stop = score_range(store, now, lookback, field="mae")
    return _filled_counts(rows, every, start, stop)


def score_distribution(store: DataFrame, now=None, lookback="1h", bins: int = 20) -> DataFrame:
    rows = score_range(store, now, lookback, field="mae")[0]
    hist = equal_width_histogram(rows.select(F.col("value").alias("x")), [], "x", bins)
    return hist.select("bin", "bin_lo", "bin_hi", "count")


def recent_anomalies(store: DataFrame, now=None, lookback="6h", k: int = 50) -> DataFrame:
    """The k newest flagged score points with the (largest) mae at the same time.

    One aggregate by point_time pairs the two fields; no join.
    """
    rows = score_range(store, now, lookback)[0]
    per_time = rows.groupBy("point_time").agg(
        F.max(F.when((F.col("field") == "anomaly") & (F.col("value") == 1), F.lit(1))).alias("_flag"),
        F.max(F.when(F.col("field") == "mae", F.col("value"))).alias("mae"))
    return per_time.filter(F.col("_flag") == 1).orderBy(F.desc("point_time"), F.desc_nulls_last("mae")) \
        .limit(k).select("point_time", "mae")


def attack_frequency(store: DataFrame, now=None, lookback="24h", every="5m") -> DataFrame:
    rows, start, stop = score_range(store, now, lookback, field="anomaly")
    return _filled_counts(rows.filter(F.col("value") == 1), every, start, stop)


# -- forensic points ------------------------------------------------------------------------

def failing_devices(store: DataFrame, start=None, stop=None) -> DataFrame:
    """Flagged forensic events per device type, most first; ``start`` and ``stop`` bound the time range."""
    rows = store.filter((F.col("measurement") == TRAFFIC_MEASUREMENT) & (F.col("field") == "is_anomaly") & (F.col("value") == 1))
    if start is not None:
        rows = rows.filter(F.unix_micros("point_time") >= to_micros(start))
    if stop is not None:
        rows = rows.filter(F.unix_micros("point_time") < to_micros(stop))
    return (rows.select(*STORE_COLUMNS).distinct().groupBy(F.col("device_type").alias("device"))
            .agg(F.count("*").alias("total_anomalies")).orderBy(F.desc("total_anomalies"), "device"))
