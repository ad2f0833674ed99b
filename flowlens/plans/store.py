"""Jobs over the point store: pivots, series views, downsampling and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.timeseries import (
    aggregate_window, first_per_series, pivot_fields, series_counts as _series_counts,
)
from flowlens.schemas import ALL_TAGS, TRAFFIC_FIELDS, TRAFFIC_MEASUREMENT
from flowlens.sources.sinks import line_protocol
from flowlens.sources.store import duration_micros, in_range, resolve_now, traffic_points
from flowlens.sources.tables import store_points

TRAFFIC_POINT = ["point_time", "label", "protocol", "predicted_anomaly"]


def pivot_points(spark: SparkSession, tables: str, fields=None) -> DataFrame:
    """One row per traffic point with one column per field."""
    pts = traffic_points(store_points(spark, tables))
    return pivot_fields(pts, TRAFFIC_POINT, list(fields or TRAFFIC_FIELDS))


def series_counts(spark: SparkSession, tables: str, lookback="24h", now=None) -> DataFrame:
    return _series_counts(store_points(spark, tables), now, lookback)


def first_points_per_series(spark: SparkSession, tables: str, n: int = 10, now=None) -> DataFrame:
    return first_per_series(store_points(spark, tables), now, "1h", n)


def training_export(store: DataFrame, now=None, lookback="30d") -> DataFrame:
    """The last 30 days of flow_traffic (both layouts) pivoted wide by point time and all six tags."""
    traffic = store.filter(F.col("measurement") == TRAFFIC_MEASUREMENT)
    stop = resolve_now(traffic, now)
    start = None if stop is None else stop - duration_micros(lookback)
    rows = in_range(traffic, start, stop)
    fields = sorted(r["field"] for r in rows.select("field").distinct().collect())
    wide = pivot_fields(rows, ["point_time", *ALL_TAGS], fields) if fields else \
        rows.select("point_time", *ALL_TAGS).limit(0)
    return wide.withColumnRenamed("point_time", "timestamp")


def export_training_csv(spark: SparkSession, tables: str, now=None) -> DataFrame:
    return training_export(store_points(spark, tables), now)


def write_training_csv(df: DataFrame, path: str) -> None:
    """A headed CSV folder for retraining."""
    df.write.mode("overwrite").option("header", True).csv(path)


def downsample_points(spark: SparkSession, tables: str, measurement: str = "flow_traffic", field: str = "rate",
                      every="1h", fn: str = "count", start=None, stop=None, by=None,
                      create_empty: bool = True) -> DataFrame:
    """One field of one measurement in fixed windows of [start, stop).

    Defaults: traffic rate rows counted per hour over the last 24 hours of that field.
    """
    from flowlens.sources.store import to_micros
    rows = store_points(spark, tables).filter((F.col("measurement") == measurement) & (F.col("field") == field))
    stop_us = to_micros(stop) if stop is not None else resolve_now(rows)
    start_us = to_micros(start) if start is not None else (None if stop_us is None else stop_us - duration_micros("24h"))
    distinct = rows.dropDuplicates()
    out = aggregate_window(distinct, every, fn, start_us, stop_us, by=list(by or []), create_empty=create_empty)
    return out


def export_line_protocol(spark: SparkSession, tables: str) -> DataFrame:
    return line_protocol(store_points(spark, tables))


