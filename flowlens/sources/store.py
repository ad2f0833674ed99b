"""The point store: long-form rows (point_time, measurement, field, value, six tags).

Two layouts share the measurement ``flow_traffic``: the live scorer's traffic points
(tags label, protocol, predicted_anomaly) and the forensic endpoint's points (tags
device_ip, device_type, protocol, attack_label).  ``flow_scores`` holds the absolute
error scorer's points, which carry no tags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import SCORE_MEASUREMENT, TRAFFIC_MEASUREMENT

STORE_COLUMNS = [
    "point_time", "measurement", "field", "value",
    "label", "protocol", "predicted_anomaly", "device_ip", "device_type", "attack_label",
]
STORE_SCHEMA_DDL = (
    "point_time timestamp, measurement string, field string, value double, label string, "
    "protocol string, predicted_anomaly string, device_ip string, device_type string, attack_label string"
)

SCORED_FIELDS = ["header_length", "time_to_live", "rate", "tot_sum", "avg", "std", "variance", "iat", "reconstruction_error"]

MICROS = {"us": 1, "ms": 1000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def duration_micros(text) -> int:
    """'10s', '5m', '2h', '7d', '500ms' or an int of microseconds, as microseconds."""
    if isinstance(text, (int, float)):
        return int(text)
    if isinstance(text, dt.timedelta):
        return int(text / dt.timedelta(microseconds=1))
    t = str(text).strip().lower().replace(" ", "")
    words = {"seconds": "s", "second": "s", "minutes": "m", "minute": "m", "hours": "h",
             "hour": "h", "days": "d", "day": "d", "min": "m", "sec": "s"}
    for w, u in words.items():
        if t.endswith(w):
            t = t[: -len(w)] + u
            break
    for unit in ("ms", "us", "s", "m", "h", "d"):
        if t.endswith(unit):
            return int(float(t[: -len(unit)]) * MICROS[unit])
    return int(t)


def to_micros(when) -> int:
    """A point in time (aware or naive-UTC datetime, ISO text, or epoch microseconds) in microseconds."""
    if isinstance(when, int):
        return when
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when.replace("Z", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    delta = when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return delta // dt.timedelta(microseconds=1)


def ts_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(int(micros)))


def traffic_points(store: DataFrame) -> DataFrame:
    """Rows of the live scorer's traffic layout (measurement flow_traffic, no device)."""
    return store.filter((F.col("measurement") == TRAFFIC_MEASUREMENT) & F.col("device_ip").isNull())


def forensic_points(store: DataFrame) -> DataFrame:
    """Rows of the forensic layout (measurement flow_traffic with a device address)."""
    return store.filter((F.col("measurement") == TRAFFIC_MEASUREMENT) & F.col("device_ip").isNotNull())


def score_points(store: DataFrame) -> DataFrame:
    """Rows of the absolute-error scorer (measurement flow_scores)."""
    return store.filter(F.col("measurement") == SCORE_MEASUREMENT)


def resolve_now(points: DataFrame, now=None) -> int:
    """``now`` in microseconds; by default the latest point_time of ``points`` plus 1 microsecond.

    The default needs one scalar aggregate (a max over the pruned time column).
    Returns None when ``points`` is empty.
    """
    if now is not None:
        return to_micros(now)
    latest = points.agg(F.max(F.unix_micros("point_time")).alias("m")).first()["m"]
    return None if latest is None else int(latest) + 1


def in_range(points: DataFrame, start_us: int | None, stop_us: int | None) -> DataFrame:
    """Rows with start <= point_time < stop; the bounds are literals, so the filter reaches the scan."""
    if start_us is None or stop_us is None:
        return points.limit(0)
    return points.filter((F.col("point_time") >= ts_literal(start_us)) & (F.col("point_time") < ts_literal(stop_us)))


def recent(points: DataFrame, now=None, lookback="24h") -> tuple[DataFrame, int | None, int | None]:
    """Rows of ``[now - lookback, now)`` with the resolved bounds."""
    stop = resolve_now(points, now)
    start = None if stop is None else stop - duration_micros(lookback)
    return in_range(points, start, stop), start, stop


# What a stored row came from: a topic record or a forensic request.
ORIGIN = {"kafka_partition": "int", "kafka_offset": "bigint", "request_id": "bigint"}


def _stored(points: DataFrame, measurement: str, fields: list[str]) -> DataFrame:
    """One row per point and field; origins and tags that ``points`` lacks are null."""
    tags = {c: "string" for c in STORE_COLUMNS if c not in ("point_time", "measurement", "field", "value")}
    have = points.withColumns({c: F.col(c).cast(t) if c in points.columns else F.lit(None).cast(t) for c, t in {**ORIGIN, **tags}.items()}
                              | {"measurement": F.lit(measurement)})
    long = have.select([*ORIGIN, "point_time", "measurement", *tags, *[F.col(c).cast("double").alias(c) for c in fields]]).unpivot(
        [*ORIGIN, "point_time", "measurement", *tags], fields, "field", "value")
    return long.filter(F.col("value").isNotNull()).select(*ORIGIN, *STORE_COLUMNS)


def traffic_rows(scored: DataFrame) -> DataFrame:
    """Scored flows (one row each) as rows of the store's traffic layout, with their origin."""
    return _stored(scored, TRAFFIC_MEASUREMENT, SCORED_FIELDS)


def score_rows(scored: DataFrame) -> DataFrame:
    """Absolute-error scores (mae, anomaly and inputs in one row each) as rows of the store's score layout."""
    return _stored(scored, SCORE_MEASUREMENT, [c for c in scored.columns if c not in (*ORIGIN, "point_time")])


def forensic_rows(events: DataFrame) -> DataFrame:
    """Forensic points (one row each) as rows of the store's forensic layout."""
    return _stored(events, TRAFFIC_MEASUREMENT, [c for c in events.columns if c not in (*ORIGIN, *STORE_COLUMNS)])

