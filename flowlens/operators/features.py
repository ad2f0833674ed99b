"""Feature preparation: labels, hashing splits, imputation, scaling and selection.

Estimators compute their statistics with aggregates (only statistics reach the
driver) and apply them as column expressions, so fitted preparation runs unchanged on
tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import HASH_SPACE, row_hash
from flowlens.functions.numeric import contains_benign, finite_or_null, finite_or_zero, is_finite
from flowlens.functions.protocols import protocol_name, protocol_number
from flowlens.operators.quantiles import exact_quantiles
from flowlens.schemas import RESEARCH_BENIGN, STREAM_BENIGN

# Rows per hash bucket is about m / 4096: the exact rank inside a class is assembled from
# bucket offsets, so no task sorts a whole class.
HASH_BUCKET_BITS = 20


def mark_attacks(df: DataFrame, label: str = "label") -> DataFrame:
    """Ground truth under the three benign rules; a null label is an attack under all three."""
    lab = F.col(label)
    exact = F.when(F.coalesce(lab == RESEARCH_BENIGN, F.lit(False)), 0).otherwise(1)
    stream = F.when(F.coalesce(lab == STREAM_BENIGN, F.lit(False)), 0).otherwise(1)
    contains = F.when(contains_benign(lab), 0).otherwise(1)
    return df.select("flow_id", exact.alias("attack_exact"), stream.alias("attack_stream"),
                     contains.alias("attack_contains"),
                     F.when(contains_benign(lab), "normal").otherwise("anomaly").alias("class_name"))


def name_protocols(df: DataFrame) -> DataFrame:
    return df.select("flow_id", protocol_number("protocol_type").alias("protocol_number"),
                     protocol_name("protocol_type").alias("protocol_name"))


def sample_rows(df: DataFrame, fraction: float = 0.4, seed: int = 42, key: str = "flow_id") -> DataFrame:
    """Keep rows whose seeded hash is below fraction x 16^8: the same rows on any partitioning."""
    h = row_hash(key, seed)
    return df.withColumn("h", h).filter(F.col("h") < F.lit(fraction * HASH_SPACE))


def hash_rank(df: DataFrame, cls: str, seed: int = 42, key: str = "flow_id",
              near: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """0-based rank of each row within its class by (hash, key), with the class size ``_m``.

    Two levels: rows are counted per (class, hash bucket), bucket offsets come from a
    running sum over that small table, and only a bucket's rows are sorted together.
    ``near`` gives ranks for a class size: then only the rows of the buckets that hold these
    ranks are returned, and no other row is shuffled.
    """
    h = row_hash(key, seed)
    rows = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BUCKET_BITS))
    buckets = rows.groupBy(cls, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(cls).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(cls)
    buckets = buckets.select(F.col(cls).alias("_cls"), "_bucket",
                             F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                             F.sum("_bn").over(whole).alias("_m"), "_bn")
    if near:
        held = [(F.col("_off") <= rank) & (rank < F.col("_off") + F.col("_bn")) for rank in near(F.col("_m"))]
        buckets = F.broadcast(buckets.where(reduce(or_, held)))         # one per class and rank
    joined = rows.join(buckets, rows[cls].eqNullSafe(buckets["_cls"]) & (rows["_bucket"] == buckets["_bucket"])) \
        .drop(buckets["_bucket"]).drop("_cls", "_bn")
    inner = Window.partitionBy(cls, "_bucket").orderBy("_h", key)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1).drop("_off", "_bucket")


def stratified_split(df: DataFrame, weights=(0.70, 0.15, 0.15), by: F.Column | str | None = "label",
                     seed: int = 42) -> DataFrame:
    """Per class (null its own class), rows ordered by (hash, flow_id): the first floor(w0 m) train,
    the next floor(w1 m) validation, the rest test (two weights: train and test).

    The last flow of each part is looked up first, one row per class; every row is then compared with these
    where it lies, so the table itself isn't shuffled, however often the split is read.
    """
    cls = F.col(by) if isinstance(by, str) else (F.lit("all") if by is None else by)
    parts = ["train", "test"] if len(weights) == 2 else ["train", "validation", "test"]

    def sizes(m: Column) -> list[Column]:
        """Rows of a class up to the end of each part but the last."""
        shares = [F.floor(m * F.lit(Decimal(str(w)))) for w in weights[:len(parts) - 1]]
        return list(accumulate(shares))

    rows = df.withColumn("_class", cls)
    ids = hash_rank(rows.select("_class", "flow_id"), "_class", seed, near=lambda m: [n - 1 for n in sizes(m)])
    place, rank = F.struct("_h", "flow_id"), F.col("_rank")
    ends, shared = [], []
    for k, n in enumerate(sizes(F.col("_m"))):
        end = F.max(F.when(rank < n, place))
        ends.append(end.alias(f"_end{k}"))
        shared.append(F.coalesce(end == F.min(F.when(rank >= n, place)), F.lit(False)))
    found = ids.groupBy(F.col("_class").alias("_cls")).agg(*ends, reduce(or_, shared).alias("_shared")).toArrow()

    if any(found["_shared"].to_pylist()):           # rows with one flow_id lie in two parts: only ranks tell them apart
        placed = hash_rank(rows, "_class", seed)
        later = [rank >= n for n in sizes(F.col("_m"))]
    else:
        known = df.sparkSession.createDataFrame(found)
        placed = rows.where(F.col("flow_id").isNotNull()).withColumn("_h", row_hash("flow_id", seed)) \
            .join(known, F.col("_class").eqNullSafe(F.col("_cls")), "left")
        later = [F.coalesce(place > F.col(f"_end{k}"), F.lit(True)) for k in range(len(ends))]
    split = F.lit(parts[0])
    for part, reached in zip(parts[1:], later):
        split = F.when(reached, part).otherwise(split)
    return placed.withColumn("new_split", split).select(*df.columns, "new_split")


def one_class_split(df: DataFrame, seed: int = 42) -> DataFrame:
    """80% of benign rows train, the rest validation (also emitted as test), plus 20% of attacks as test."""
    ranked = hash_rank(df.withColumn("benign", contains_benign("label")), "benign", seed)
    r, m = F.col("_rank"), F.col("_m")
    cut_benign = F.floor(m * F.lit(Decimal("0.8")))
    cut_attack = F.floor(m * F.lit(Decimal("0.2")))
    splits = F.when(F.col("benign") & (r < cut_benign), F.array(F.lit("train"))) \
        .when(F.col("benign"), F.array(F.lit("validation"), F.lit("test"))) \
        .when(r < cut_attack, F.array(F.lit("test"))) \
        .otherwise(F.array().cast("array<string>"))
    out = ranked.withColumn("split", F.explode(splits))
    return out.drop("_h", "_rank", "_m")


def encode_labels(df: DataFrame) -> DataFrame:
    """Distinct non-null labels sorted by code point get codes 0, 1, ...; null stays null."""
    labels = df.select("label").filter(F.col("label").isNotNull()).distinct()
    codes = labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("code"))
    return df.select("flow_id", "label").join(codes, "label", "left").select("flow_id", "label", "code")


def medians(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Exact median of the finite values per (by..., feature)."""
    by = list(by or [])
    long = df.select(*by, *[finite_or_null(c).alias(c) for c in cols]).unpivot(by, cols, "feature", "x") \
        .filter(F.col("x").isNotNull())
    q = exact_quantiles(long, ["x"], [0.5], by=[*by, "feature"], name_col=None)
    return q.select(*by, "feature", F.col("q0").alias("median"))


def impute_median(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Long (flow_id, feature, value, imputed): finite values kept, the rest replaced by the median."""
    by = list(by or [])
    med = medians(df, cols, by)
    long = df.select("flow_id", *by, *cols).unpivot(["flow_id", *by], cols, "feature", "x")
    j = long.join(med, [*by, "feature"] if not by else
                  [long[c].eqNullSafe(med[c]) for c in by] + [long["feature"] == med["feature"]], "left")
    x = long["x"]
    return j.select(long["flow_id"], long["feature"], F.coalesce(finite_or_null(x), med["median"]).alias("value"),
                    (~F.coalesce(is_finite(x), F.lit(False))).alias("imputed"))


def standard_scale_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: finite count, mean, population deviation and scale (deviation, or 1 if 0 or undefined)."""
    long = df.select(*[finite_or_null(c).alias(c) for c in cols]).unpivot([], cols, "feature", "x")
    out = long.groupBy("feature").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                      F.stddev_pop("x").alias("deviation"))
    scale = F.when(F.col("deviation").isNull() | (F.col("deviation") == 0), F.lit(1.0)).otherwise(F.col("deviation"))
    return out.withColumn("scale", scale)


def minmax_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature after non-finite -> 0: min, max and range (max - min, or 1 if 0)."""
    long = df.select(*[finite_or_zero(c).alias(c) for c in cols]).unpivot([], cols, "feature", "x")
    out = long.groupBy("feature").agg(F.min("x").alias("min"), F.max("x").alias("max"))
    rng = F.col("max") - F.col("min")
    return out.withColumn("range", F.when(rng == 0, F.lit(1.0)).otherwise(rng))


def stats_dict(stats: DataFrame, *names: str) -> dict:
    """Fitted per-feature statistics on the driver: one small row per feature."""
    return {r["feature"]: tuple(r[n] for n in names) for r in stats.collect()}
