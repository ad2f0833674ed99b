"""Equal-width histograms with the last bin closed, for any number of groups in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numeric import finite_or_null


def equal_width_histogram(long: DataFrame, groups: list[str], value: str = "x", bins: int = 30,
                          edge_groups: list[str] | None = None) -> DataFrame:
    """Counts per group and bin over the finite values of ``value``.

    Bin b covers [lo + b w, lo + (b + 1) w), w = (hi - lo) / bins, the last bin includes
    hi.  A constant group has one bin 0 with bin_lo = bin_hi = the value.  Empty bins
    are emitted with count 0; groups without a finite value give no rows.

    ``edge_groups`` (a prefix of ``groups``) shares bin edges across the remaining
    group columns, e.g. one feature's edges for every class.

    The bounds are one small aggregate (one row per edge group) joined back; adaptive
    execution broadcasts it once its real size is known.  Counting is a partial
    aggregate, so the shuffle carries at most groups x bins rows per partition.
    """
    if not groups:
        out = equal_width_histogram(long.withColumn("_g", F.lit(0)), ["_g"], value, bins)
        return out.drop("_g")
    edge_groups = list(groups if edge_groups is None else edge_groups)
    clean = long.select(*groups, finite_or_null(F.col(value)).alias("_x")).filter(F.col("_x").isNotNull())
    # bounds carry their own key names so the join back is not a self-join
    ek = {c: f"_e{i}" for i, c in enumerate(edge_groups)}
    bounds = clean.groupBy(*edge_groups).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")) \
        .select(*[F.col(c).alias(ek[c]) for c in edge_groups], "_lo", "_hi")
    on_bounds = [F.col(c).eqNullSafe(F.col(ek[c])) for c in edge_groups]
    nb = int(bins)
    joined = clean.join(F.broadcast(bounds), on_bounds, "inner").select(*groups, "_x", "_lo", "_hi")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(nb)
    raw = F.floor((F.col("_x") - F.col("_lo")) / w).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(nb - 1))

    def edge(b):
        return F.col("_lo") + b.cast("double") * w

    b1 = F.when(F.col("_x") < edge(b0), b0 - 1) \
        .when((b0 < nb - 1) & (F.col("_x") >= edge(b0 + 1)), b0 + 1).otherwise(b0)
    binned = joined.withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(b1))
    gk = {c: f"_g{i}" for i, c in enumerate(groups)}
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count")) \
        .select(*[F.col(c).alias(gk[c]) for c in groups], F.col("bin").alias("_bin"), "count")

    # every (group, bin) with its edges; groups come from the data, bins from sequence()
    grid = clean.select(*groups).distinct().join(bounds, on_bounds, "inner").select(*groups, "_lo", "_hi")
    grid = grid.select(
        *groups, "_lo", "_hi",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.lit(nb - 1)))).alias("bin"))
    gw = (F.col("_hi") - F.col("_lo")) / F.lit(nb)
    grid = grid.select(
        *groups, "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
         .otherwise(F.col("_lo") + F.col("bin").cast("double") * gw).alias("bin_lo"),
        F.when((F.col("_hi") == F.col("_lo")) | (F.col("bin") == nb - 1), F.col("_hi"))
         .otherwise(F.col("_lo") + (F.col("bin") + 1).cast("double") * gw).alias("bin_hi"))
    cond = [F.col(c).eqNullSafe(F.col(gk[c])) for c in groups] + [F.col("bin") == F.col("_bin")]
    out = grid.join(counts, cond, "left").select(
        *groups, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out
