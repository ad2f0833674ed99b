"""Profiling of research flow tables: one aggregate for many columns wherever possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.numeric import contains_benign, finite_or_null, null_if_nan
from flowlens.functions.protocols import protocol_name
from flowlens.operators.histogram import equal_width_histogram
from flowlens.operators.quantiles import exact_quantiles, feature_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_features(df: DataFrame, exclude=("flow_id",)) -> list[str]:
    """Numeric columns in table order, key columns excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def _is_float(dt) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _missing(c: str, dt) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c)) if _is_float(dt) else F.col(c).isNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, present count (neither null nor NaN), numeric flag, table rows."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~_missing(f.name, f.dataType)).alias(f"p{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("type"), F.col(f"p{i}").alias("present"),
                     F.lit(isinstance(f.dataType, _NUMERIC)).alias("numeric"))
            for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*rows)).alias("_c"), "_rows") \
        .select(F.col("_c.position").cast("int").alias("position"), "_c.column_name", "_c.type", "_c.present",
                "_c.numeric", F.col("_rows").alias("rows"))


def _long_finite(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """(by..., feature, x) with x the finite value or null: one narrow aggregate serves all features."""
    by = list(by or [])
    return df.select(*by, *[finite_or_null(c).alias(c) for c in cols]).unpivot(by, cols, "feature", "x")


def describe_features(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max over finite values."""
    cols = cols or numeric_features(df)
    long = _long_finite(df, cols)
    mom = long.groupBy("feature").agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                                      F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
                                      F.max("x").alias("max"))
    qs = exact_quantiles(long.filter(F.col("x").isNotNull()), ["x"], [0.25, 0.5, 0.75], by=["feature"],
                         accuracy=accuracy, name_col=None)
    out = mom.join(qs.select("feature", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")),
                   "feature", "left")
    return out.select("feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def missing_counts(df: DataFrame, only_missing: bool = True, k: int | None = None) -> DataFrame:
    """Null-or-NaN count and share per column, largest first."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)]
    long = agg.select(F.explode(F.array(*rows)).alias("_c"), "_rows") \
        .select("_c.column_name", "_c.missing", F.try_divide(F.col("_c.missing"), F.col("_rows")).alias("share"))
    if only_missing:
        long = long.filter(F.col("missing") > 0)
    order = [F.desc("missing"), F.asc("column_name")]
    long = long.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if k is not None:
        long = long.filter(F.col("rank") <= k)
    return long.select("rank", "column_name", "missing", "share")


def _as_text(c: F.Column, dt) -> F.Column:
    return c.cast("string")


def column_extrema(df: DataFrame) -> DataFrame:
    """Minimum and maximum of every column as text; nulls and NaN ignored, infinities count."""
    fields = df.schema.fields
    exprs = []
    for i, f in enumerate(fields):
        c = null_if_nan(f.name) if _is_float(f.dataType) else F.col(f.name)
        exprs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    agg = df.agg(*exprs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                     _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value")) for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def column_quality_report(df: DataFrame) -> DataFrame:
    """present, missing, infinite, distinct (non-missing, NaN excluded), min and max per column.

    Distinct counts are computed in long form - (column, value text) pairs de-duplicated
    once and counted per column - instead of one distinct aggregate per column.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        miss = _missing(f.name, f.dataType)
        c = null_if_nan(f.name) if _is_float(f.dataType) else F.col(f.name)
        inf = (F.count_if(F.col(f.name).isin(float("inf"), float("-inf"))) if _is_float(f.dataType)
               else F.lit(0).cast("bigint"))
        exprs += [F.count_if(~miss).alias(f"p{i}"), F.count_if(miss).alias(f"m{i}"), inf.alias(f"i{i}"),
                  F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    agg = df.agg(*exprs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"p{i}").alias("present"), F.col(f"m{i}").alias("missing"),
                     F.col(f"i{i}").alias("infinite"),
                     F.col(f"lo{i}").cast("string").alias("min_value"), F.col(f"hi{i}").cast("string").alias("max_value"))
            for i, f in enumerate(fields)]
    stats = agg.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")

    def as_text(f):
        c = F.col(f.name)
        if _is_float(f.dataType):
            c = F.when(F.isnan(c), None).when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")
    names = [f.name for f in fields]
    text = df.select(*[as_text(f).alias(f.name) for f in fields])
    distinct = text.unpivot([], names, "column_name", "v").filter(F.col("v").isNotNull()).distinct() \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    out = stats.join(distinct, "column_name", "left")
    return out.select("column_name", "type", "present", "missing", "infinite",
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "min_value", "max_value")


def attack_flag_text(label: str = "label") -> F.Column:
    return F.when(contains_benign(label), "0").otherwise("1")


def label_counts(df: DataFrame) -> DataFrame:
    """Rows and share per label, per attack flag and per protocol name, in one output.

    One aggregate per (label, flag, protocol name) combination, then the three
    dimensions are rolled up from that small table.
    """
    base = df.select(F.col("label"), attack_flag_text("label").alias("attack"),
                     protocol_name("protocol_type").alias("protocol"))
    combos = base.groupBy("label", "attack", "protocol").agg(F.count(F.lit(1)).alias("n"))
    out = combos.unpivot("n", ["label", "attack", "protocol"], "dimension", "value") \
        .groupBy("dimension", "value").agg(F.sum("n").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dimension"))
    return out.select("dimension", "value", F.col("rows").cast("bigint").alias("rows"),
                      (F.col("rows") / total).alias("share")) \
        .orderBy("dimension", F.desc("rows"), F.asc_nulls_first("value"))


def distinct_labels(df: DataFrame) -> DataFrame:
    counts = df.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    top = F.first("label").over(Window.orderBy(F.desc("rows"), F.asc("label"))
                                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select("label", "rows", F.count(F.lit(1)).over(everything).alias("n_labels"),
                         top.alias("most_frequent"))


def protocol_summary(df: DataFrame) -> DataFrame:
    named = df.select(protocol_name("protocol_type").alias("protocol_name"), "flow_duration", "rate", "tot_size")
    return named.groupBy("protocol_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(finite_or_null("flow_duration")).alias("mean_flow_duration"),
        F.avg(finite_or_null("rate")).alias("mean_rate"),
        F.avg(finite_or_null("tot_size")).alias("mean_tot_size"))


def feature_histograms(df: DataFrame, cols: list[str] | None = None, bins: int = 30) -> DataFrame:
    cols = cols or numeric_features(df)
    long = df.select(*cols).unpivot([], cols, "feature", "x")
    return equal_width_histogram(long, ["feature"], "x", bins)


def histogram_by_class(df: DataFrame, feature: str = "rate", by: F.Column | None = None, bins: int = 50) -> DataFrame:
    cls = attack_flag_text("label") if by is None else by
    long = df.select(F.lit(feature).alias("_feature"), cls.alias("class_value"), F.col(feature).alias("x"))
    hist = equal_width_histogram(long, ["_feature", "class_value"], "x", bins, edge_groups=["_feature"])
    return hist.select("class_value", "bin", "bin_lo", "bin_hi", "count")


def box_stats(df: DataFrame, cols: list[str] | None = None, by: F.Column | None = None,
              accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per feature and class."""
    cols = cols or numeric_features(df)
    cls = attack_flag_text("label") if by is None else by
    clean = df.select(cls.alias("class_value"), *[finite_or_null(c).alias(c) for c in cols])
    qs = feature_quantiles(clean, cols, [0.25, 0.5, 0.75], by=["class_value"], accuracy=accuracy) \
        .select("class_value", "feature", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    long = clean.unpivot(["class_value"], cols, "feature", "x").filter(F.col("x").isNotNull())
    fences = qs.select(F.col("class_value").alias("_c"), F.col("feature").alias("_f"), "q1", "median", "q3",
                       (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                       (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    on = [F.col("class_value").eqNullSafe(F.col("_c")), F.col("feature") == F.col("_f")]
    j = long.join(fences, on).select("class_value", "feature", "x", "q1", "median", "q3", "_lf", "_uf")
    low, high = F.col("x") < F.col("_lf"), F.col("x") > F.col("_uf")     # outside the fences is outside the whiskers
    return j.groupBy("feature", "class_value", "q1", "median", "q3").agg(
        F.min(F.when(~low, F.col("x"))).alias("whisker_lo"), F.max(F.when(~high, F.col("x"))).alias("whisker_hi"),
        F.count_if(low | high).alias("outliers"))


def iqr_outlier_counts(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Values strictly outside [q1 - 1.5 iqr, q3 + 1.5 iqr] per feature, in one pass after the quartiles."""
    cols = cols or numeric_features(df)
    clean = df.select(*[finite_or_null(c).alias(c) for c in cols])
    qs = {r["feature"]: r for r in feature_quantiles(clean, cols, [0.25, 0.75], accuracy=accuracy).collect()}
    nothing = {"q0": None, "q1": None, "n": 0}      # a feature without finite values
    exprs = []
    for i, c in enumerate(cols):
        q1, q3 = (qs.get(c, nothing)[q] for q in ("q0", "q1"))
        if q1 is None:
            exprs.append(F.lit(0).cast("bigint").alias(f"o{i}"))
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        exprs.append(F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(f"o{i}"))
    agg = clean.agg(*exprs).first()
    rows = []
    for i, c in enumerate(cols):
        q1, q3, n = (qs.get(c, nothing)[q] for q in ("q0", "q1", "n"))
        lo = None if q1 is None else q1 - 1.5 * (q3 - q1)
        hi = None if q1 is None else q3 + 1.5 * (q3 - q1)
        o = int(agg[f"o{i}"])
        rows.append((c, q1, q3, lo, hi, o, (o / n) if n else None))
    schema = "feature string, q1 double, q3 double, lower double, upper double, outliers bigint, share double"
    return df.sparkSession.createDataFrame(rows, schema)


def exact_f2(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum over distinct keys of count squared (nulls one value, NaN one value), exact as decimal(38,0)."""
    keys = keys or ["header_length", "protocol_type"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.sum("c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                      F.sum(F.col("c").cast("decimal(38,0)") * F.col("c").cast("decimal(38,0)"))
                      .cast("decimal(38,0)").alias("f2"))


def estimate_f2(df: DataFrame, keys: list[str] | None = None, k: int = 20, seed: int = 42) -> DataFrame:
    """The second frequency moment estimated by ``k`` sums of random signs, without counting any key.

    In each round a seeded hash gives every distinct key +1 or -1; the squared sum over all rows has the
    moment as its mean.  The error shrinks with the square root of ``k``.
    """
    parts = [x for c in keys or ["header_length", "protocol_type"] for x in (F.col(c), F.col(c).isNull())]
    sign = lambda i: 1 - 2 * F.getbit(F.xxhash64(F.lit(seed), F.lit(i), *parts), F.lit(40))
    sums = df.agg(F.array(*[F.coalesce(F.sum(sign(i)), F.lit(0)).cast("double") for i in range(k)]).alias("sums"))
    total = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x * x)
    return sums.select(F.lit(k).alias("k"), (total / k).alias("estimate"))


def split_summary(df: DataFrame) -> DataFrame:
    per = df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(contains_benign("label")).alias("benign"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select("split", "rows", (F.col("rows") / total).alias("share"), "benign",
                      (F.col("benign") / F.col("rows")).alias("benign_share"))


def constant_features(df: DataFrame, cols: list[str] | None = None, split: str | None = "train") -> DataFrame:
    """Features whose finite values on the split have min = max (or none at all)."""
    cols = cols or numeric_features(df)
    rows = df if split is None else df.filter(F.col("split") == split)
    out = _long_finite(rows, cols).groupBy("feature").agg(F.min("x").alias("min"), F.max("x").alias("max"))
    return out.withColumn("constant", F.coalesce(F.col("min") == F.col("max"), F.lit(True)))
