"""Keyed state of the streaming jobs: which records a topic has shown, and each device's drift detector."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import flowlens.operators.drift as drift
from flowlens.session import ship_by_value

BLOCK = 1 << 16                     # offsets whose marks share one state of 8 kB
FORGET_MS = 7 * 24 * 3_600_000      # a block untouched for this long is forgotten; topics replay what they retain


def drop_replays(records: DataFrame, forget: bool = False) -> DataFrame:
    """The first arrival of every (kafka_partition, kafka_offset) of a stream; later copies are dropped.

    One bit per offset is kept, apart from any watermark, so late records aren't lost.  With ``forget``, blocks that
    have been quiet for a week are dropped; a query that is to end by itself can't do so, as Spark runs it on until every
    timeout has passed.  Numbers cross to Python as text, which tells NaN from null.
    """
    numbers = [f.name for f in records.schema if f.dataType.typeName() == "double"]
    packed = records.withColumns({c: F.col(c).cast("string") for c in numbers}).withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
    schema = packed.drop("block").schema

    def run(_key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        bits = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
        seen = np.unpackbits(bits)
        for part in parts:
            at = part["kafka_offset"].to_numpy() % BLOCK
            new = (seen[at] == 0) & ~part["kafka_offset"].duplicated().to_numpy()
            seen[at] = 1
            yield part.loc[new, schema.names]
        state.update((np.packbits(seen).tobytes(),))
        if forget:
            state.setTimeoutDuration(FORGET_MS)

    ship_by_value(sys.modules[__name__])
    kept = packed.groupBy("kafka_partition", "block").applyInPandasWithState(
        run, schema, "seen binary", "append", GroupStateTimeout.ProcessingTimeTimeout if forget else GroupStateTimeout.NoTimeout)
    return kept.withColumns({c: F.col(c).cast("double") for c in numbers})


def watch_drift(errors: DataFrame, delta: float = 0.01) -> DataFrame:
    """Drift reports of a stream of errors (device_ip, point_time, value): device_ip, position, point_time and both means.

    Each device's detector outlives restarts.  Within a micro-batch a device's errors are taken by time and value, and
    micro-batches in the order they come.  Copies of a row count once while their time is the latest seen.
    """
    rows = errors.select(F.col("device_ip").alias("key"), "point_time", F.unix_micros("point_time").alias("at"),
                         F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias("clipped"), "value", F.xxhash64(*errors.columns).alias("row"))

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        values, position, latest, seen = state.get if state.exists else ([], 0, None, [])
        detector, seen = drift.AdaptiveWindow(delta, values), set(seen)
        out = []
        for r in pd.concat(parts).sort_values(["at", "value"], kind="stable").itertuples():
            if latest is None or r.at > latest:
                latest, seen = r.at, set()
            if r.row in seen:
                continue
            if r.at == latest:
                seen.add(r.row)
            if found := detector.update(r.clipped):
                out.append((key[0], position, r.point_time, *found))
            position += 1
        state.update((detector.values, position, latest, list(seen)))
        yield pd.DataFrame(out, columns=["device_ip", "position", "point_time", "mean_before", "mean_after"])

    ship_by_value(sys.modules[__name__], drift)
    return rows.groupBy("key").applyInPandasWithState(
        run, "device_ip string, position long, point_time timestamp, mean_before double, mean_after double",
        "values array<double>, position long, latest long, seen array<long>", "append", GroupStateTimeout.NoTimeout)
