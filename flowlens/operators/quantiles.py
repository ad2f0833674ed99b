"""Exact quantiles (linear interpolation) without gathering a column into one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not survive a table of billions of rows.  Here:

1. one aggregate finds, per group and column, the count and approximate bracketing
   values A <= true quantile <= B (``percentile_approx`` ranks are within n / accuracy);
2. a second aggregate counts values below A and collects only the values in [A, B]
   (about 6 n / accuracy of them), sorted;
3. the order statistics are read from that band by rank.

Both passes are partial aggregates, so no shuffle carries the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def _bracket_probs(p: float, accuracy: int) -> tuple[float, float]:
    d = 3.0 / accuracy
    return max(0.0, p - d), min(1.0, p + d)


def feature_quantiles(df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None,
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of many columns: the columns are unpivoted and grouped by name,
    which keeps the aggregate small (a few expressions) whatever the column count."""
    by = list(by or [])
    long = df.select(*by, *cols).unpivot(by, cols, "feature", "_x") if by else \
        df.select(*cols).unpivot([], cols, "feature", "_x")
    out = exact_quantiles(long.filter(F.col("_x").isNotNull()), ["_x"], probs, by=[*by, "feature"], accuracy=accuracy,
                          name_col=None)
    return out


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY, name_col: str | None = "feature") -> DataFrame:
    """Long result: one row per group and column with ``n`` and ``q0, q1, ...`` (one per prob).

    Null values are ignored (callers pass finite-or-null columns).  Quantiles are null
    for groups without values.  Matches numpy's default (linear) interpolation.
    """
    by = list(by or [])
    probs = [float(p) for p in probs]
    brackets = []
    for p in probs:
        brackets.extend(_bracket_probs(p, accuracy))
    first = []
    for i, c in enumerate(cols):
        first.append(F.count(F.col(c)).alias(f"n{i}"))
        first.append(F.percentile_approx(F.col(c), brackets, accuracy).alias(f"b{i}"))
    bounds = df.groupBy(*by).agg(*first)
    if by:
        bounds = bounds.select(*[F.col(c).alias(f"_k{k}") for k, c in enumerate(by)],
                               *[c for c in bounds.columns if c not in by])

    if not by:
        # one row of bounds (2 values per column and prob) comes to the driver as literals
        b = bounds.first()

        def bound(i, k):
            v = b[f"b{i}"]
            return F.lit(None).cast("double") if v is None else F.lit(float(v[k]))

        def count_of(i):
            return F.lit(int(b[f"n{i}"]))
    else:
        def bound(i, k):
            return F.col(f"b{i}")[k]

        def count_of(i):
            return F.first(F.col(f"n{i}"))

    second = []
    for i, c in enumerate(cols):
        x = F.col(c)
        for j, _ in enumerate(probs):
            lo, hi = bound(i, 2 * j), bound(i, 2 * j + 1)
            second.append(F.count_if(x < lo).alias(f"below{i}_{j}"))
            # only values strictly inside the band are gathered; a value that repeats often is one of its edges
            second.append(F.sort_array(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"band{i}_{j}"))
            second.append(F.count_if(x == lo).alias(f"at_lo{i}_{j}"))
            second.append(F.count_if((x == hi) & (hi > lo)).alias(f"at_hi{i}_{j}"))
            second.append(F.first(lo).alias(f"lo{i}_{j}"))
            second.append(F.first(hi).alias(f"hi{i}_{j}"))
            # the neighbours outside the band absorb the bracket's rounding of ranks
            second.append(F.max(F.when(x < lo, x)).alias(f"pred{i}_{j}"))
            second.append(F.min(F.when(x > hi, x)).alias(f"succ{i}_{j}"))
        second.append(count_of(i).alias(f"n{i}"))
    if by:
        joined = df.select(*by, *cols).join(
            F.broadcast(bounds), [F.col(c).eqNullSafe(F.col(f"_k{k}")) for k, c in enumerate(by)], "inner") \
            .select(*by, *cols, *[f"b{i}" for i in range(len(cols))], *[f"n{i}" for i in range(len(cols))])
        banded = joined.groupBy(*by).agg(*second)
    else:
        banded = df.select(*cols).agg(*second)

    rows = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        qs = []
        for j, p in enumerate(probs):
            pos = (n - 1).cast("double") * F.lit(p)
            r_lo = F.floor(pos).cast("bigint")
            r_hi = F.ceil(pos).cast("bigint")
            frac = pos - r_lo.cast("double")
            pred, succ = F.col(f"pred{i}_{j}"), F.col(f"succ{i}_{j}")
            below, band = F.col(f"below{i}_{j}"), F.col(f"band{i}_{j}")
            inner = below + F.col(f"at_lo{i}_{j}")
            upper = inner + F.size(band)

            def at(rank):
                return (F.when(rank < below, pred).when(rank < inner, F.col(f"lo{i}_{j}"))
                        .when(rank < upper, F.get(band, (rank - inner).cast("int")))
                        .when(rank < upper + F.col(f"at_hi{i}_{j}"), F.col(f"hi{i}_{j}")).otherwise(succ))

            v_lo, v_hi = at(r_lo), at(r_hi)
            q = F.when(n > 0, v_lo + (v_hi - v_lo) * frac)
            qs.append(q.alias(f"q{j}"))
        named = [F.lit(c).alias(name_col)] if name_col else []
        rows.append(F.struct(*named, n.alias("n"), *qs))
    return banded.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")
