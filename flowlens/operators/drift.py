"""Per-series mean-shift detection with an adaptive window (one detector per key).

For each appended value the window W is split into an older part of n0 values and a
newer part of n1; with L = ln(4 |W| / delta) a drift is reported at the first n0
(smallest first) where |mean0 - mean1| > sqrt(L / 2 n0) + sqrt(L / 2 n1), and W keeps
the newer part.  Values are clipped to [0, 1].  Prefix sums make each check one
vectorised pass over W.

Rows are hash-partitioned by key and sorted within partitions; each task then streams
its Arrow batches through the detectors of its keys, so no key's series is ever held
whole in memory beyond its current window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIFT_SCHEMA = "key string, position bigint, point_time timestamp, mean_before double, mean_after double"


class AdaptiveWindow:
    """The detector state of one series."""

    def __init__(self, delta: float = 0.01, values: Iterable[float] = ()):
        """``values``: the window that an earlier detector has kept."""
        self.delta = delta
        self.values = list(values)
        self.prefix = [0.0, *np.cumsum(self.values).tolist()]

    def update(self, value: float):
        """Append a value; return (mean_before, mean_after) when a drift is detected, else None."""
        self.values.append(value)
        self.prefix.append(self.prefix[-1] + value)
        w = len(self.values)
        if w < 2:
            return None
        p = np.asarray(self.prefix)
        n0 = np.arange(1, w, dtype="float64")
        n1 = w - n0
        m0 = p[1:w] / n0
        m1 = (p[w] - p[1:w]) / n1
        big_l = math.log(4.0 * w / self.delta)
        bound = np.sqrt(big_l / (2.0 * n0)) + np.sqrt(big_l / (2.0 * n1))
        hit = np.nonzero(np.abs(m0 - m1) > bound)[0]
        if hit.size == 0:
            return None
        k = int(hit[0])
        before, after = float(m0[k]), float(m1[k])
        self.values = self.values[k + 1:]
        self.prefix = [0.0, *np.cumsum(self.values).tolist()]
        return before, after


def detect_drift(df: DataFrame, key: str, value: str, order: list[str], time_col: str = "point_time",
                 delta: float = 0.01) -> DataFrame:
    """Drift reports per key: (key, position, time, mean_before, mean_after).

    ``order`` sorts each key's series; positions are 0-based within the series.
    """
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(time_col).alias("point_time"),
                     F.least(F.greatest(F.col(value), F.lit(0.0)), F.lit(1.0)).alias("v"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    ordered = rows.repartition("key").sortWithinPartitions("key", *[f"_o{i}" for i in range(len(order))])

    def run(batches):
        current, det, pos = None, None, 0
        for pdf in batches:
            out = []
            for k, t, v in zip(pdf["key"].tolist(), pdf["point_time"].tolist(), pdf["v"].tolist()):
                if k != current:
                    current, det, pos = k, AdaptiveWindow(delta), 0
                hit = det.update(float(v))
                if hit is not None:
                    out.append((k, pos, t, hit[0], hit[1]))
                pos += 1
            if out:
                yield pd.DataFrame(out, columns=["key", "position", "point_time", "mean_before", "mean_after"])

    import sys

    from flowlens.session import ship_by_value
    ship_by_value(sys.modules[__name__])
    return ordered.select("key", "point_time", "v").mapInPandas(run, DRIFT_SCHEMA)
