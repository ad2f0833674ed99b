"""Tumbling-window traffic statistics per label, with the stream job's lateness rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.timeseries import window_start_micros
from flowlens.sources.store import duration_micros

STAT_COLUMNS = ["count", "avg_rate", "std_rate", "avg_header_length", "max_tot_sum", "min_tot_sum", "avg_variance"]

# Offsets per block when computing the running event-time maximum; bounds the rows one task sorts.
OFFSET_BLOCK = 1 << 17


def window_stat_aggs() -> list:
    """The stream job's statistics; nulls ignored, NaN and infinities count as values."""
    return [
        F.count(F.lit(1)).alias("count"),
        F.avg("rate").alias("avg_rate"),
        F.stddev_samp("rate").alias("std_rate"),
        F.avg("header_length").alias("avg_header_length"),
        F.max("tot_sum").alias("max_tot_sum"),
        F.min("tot_sum").alias("min_tot_sum"),
        F.avg("variance").alias("avg_variance"),
    ]


def window_stats(flows: DataFrame, every="10 seconds", ts: str = "msg_ts") -> DataFrame:
    """Per epoch-aligned tumbling window and label (null its own group).  Works on streams too."""
    w = F.window(F.col(ts), f"{duration_micros(every)} microseconds")
    out = flows.groupBy(w.alias("w"), "label").agg(*window_stat_aggs())
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "label", *STAT_COLUMNS)


def drop_late(flows: DataFrame, every="10 seconds", delay="10 seconds", ts: str = "msg_ts") -> DataFrame:
    """Batch form of the stream's lateness rule.

    Per topic partition in offset order, a record is dropped when its window ended at or
    before (the largest event time seen earlier in that partition) minus ``delay``.
    The running maximum is computed in two levels, per block of offsets and then
    within each block, so a hot partition is sorted in many tasks, not one.
    """
    every_us, delay_us = duration_micros(every), duration_micros(delay)
    us = F.unix_micros(F.col(ts))
    rows = flows.withColumn("_us", us).withColumn("_blk", F.floor(F.col("kafka_offset") / OFFSET_BLOCK))
    blocks = rows.groupBy("kafka_partition", "_blk").agg(F.max("_us").alias("_bmax"))
    prior = Window.partitionBy("kafka_partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(prior)).drop("_bmax")
    inner = Window.partitionBy("kafka_partition", "_blk").orderBy("kafka_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(blocks, ["kafka_partition", "_blk"], "left") \
        .withColumn("_seen", F.greatest(F.col("_before"), F.max("_us").over(inner)))
    window_end = window_start_micros(F.col(ts), every_us) + F.lit(every_us)
    late = F.col("_seen").isNotNull() & (window_end <= F.col("_seen") - F.lit(delay_us))
    return rows.filter(~F.coalesce(late, F.lit(False))).drop("_us", "_blk", "_before", "_seen")
