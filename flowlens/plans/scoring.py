"""Preparation recipes and scoring jobs with a supplied detector, in batch form.

The same expressions run inside the streaming jobs of ``flowlens.streaming``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.numeric import contains_benign, finite_or_null, finite_or_zero
from flowlens.functions.protocols import protocol_number
from flowlens.operators import recipes
from flowlens.operators.drift import detect_drift
from flowlens.operators.features import minmax_stats, standard_scale_stats
from flowlens.operators.quantiles import exact_quantiles
from flowlens.operators.scoring import Detector, score_columns, score_frame
from flowlens.schemas import MODEL_INPUTS, RESEARCH_BENIGN, STREAM_BENIGN, STREAM_NUMERIC_FIELDS, score_field, snake
from flowlens.session import scratch_path
from flowlens.sources.messages import RECORD_KEY, land_flows
from flowlens.sources.store import forensic_points
from flowlens.sources.tables import flow_messages, flow_samples, store_points

TRAFFIC_FIELDS_OUT = ["header_length", "time_to_live", "rate", "tot_sum", "avg", "std", "variance", "iat"]


def prepare_row_features(spark: SparkSession, tables: str) -> DataFrame:
    return recipes.prepare_row(flow_samples(spark, tables)).table


def prepare_sequence_features(spark: SparkSession, tables: str) -> DataFrame:
    return recipes.prepare_sequence(flow_samples(spark, tables)).table


def prepare_forest_features(spark: SparkSession, tables: str) -> DataFrame:
    return recipes.prepare_forest(flow_samples(spark, tables)).table


def _percentile(df: DataFrame, col: str, q: float):
    r = exact_quantiles(df.select(F.col(col).alias("e")).filter(F.col("e").isNotNull()), ["e"], [q],
                        name_col=None).first()
    return r["q0"]


def _with_time_to_live(flows: DataFrame) -> DataFrame:
    """Research flows hold the time to live under the name ``duration``."""
    return flows if "time_to_live" in flows.columns else flows.withColumn("time_to_live", F.col("duration"))


def default_mse_detector(flows: DataFrame, names: list[str] | None = None, q: float = 0.95) -> Detector:
    """Standard scaling of the model inputs fitted on benign training flows, g = 0, and the
    threshold at the q-quantile of benign validation errors."""
    names = list(names or MODEL_INPUTS)
    flows = _with_time_to_live(flows)
    cols = list(map(snake, names))
    present = [c for c in cols if c in flows.columns]       # an input that the flows lack is 0 and stays as it is
    fitted = flows.filter((F.col("split") == "train") & (F.col("label") == RESEARCH_BENIGN))
    st = {r["feature"]: r for r in standard_scale_stats(fitted, present).collect()}
    center = [float(st[c]["mean"] or 0.0) if c in st else 0.0 for c in cols]
    scale = [float(st[c]["scale"]) if c in st else 1.0 for c in cols]
    det = Detector(cols, center, scale, threshold=float("inf"), kind="mse")
    val = score_frame(flows.filter((F.col("split") == "validation") & (F.col("label") == RESEARCH_BENIGN)), det)
    cut = _percentile(val, "error", q)
    det.threshold = float("inf") if cut is None else float(cut)
    return det


def default_mae_detector(flows: DataFrame, names: list[str] | None = None, q: float = 0.99) -> Detector:
    """Min-max scaling of the model inputs fitted on training flows, g = 0, threshold at the
    q-quantile of benign validation mean absolute errors."""
    names = list(names or MODEL_INPUTS)
    flows = _with_time_to_live(flows)
    cols = list(map(snake, names))
    present = [c for c in cols if c in flows.columns]       # an input that the flows lack is 0 and stays as it is
    st = {r["feature"]: r for r in minmax_stats(flows.filter(F.col("split") == "train"), present).collect()}
    center = [float(st[c]["min"]) if c in st else 0.0 for c in cols]
    scale = [float(st[c]["range"]) if c in st else 1.0 for c in cols]
    det = Detector(cols, center, scale, threshold=float("inf"), kind="mae")
    val = score_frame(flows.filter((F.col("split") == "validation") & (F.col("label") == RESEARCH_BENIGN)), det,
                      nonfinite="zero")
    cut = _percentile(val, "error", q)
    det.threshold = float("inf") if cut is None else float(cut)
    return det


def score_flows(flows: DataFrame, det: Detector) -> DataFrame:
    scored = score_frame(_with_time_to_live(flows).filter(F.col("split") == "test"), det)
    attack = F.when(contains_benign("label"), 0).otherwise(1)
    return scored.select("flow_id", "label", attack.alias("attack"), "error", "flagged")


def score_flows_batch(spark: SparkSession, tables: str, detector: Detector | None = None) -> DataFrame:
    flows = flow_samples(spark, tables)
    return score_flows(flows, detector or default_mse_detector(flows))


def traffic_points_of(flows: DataFrame, det: Detector) -> DataFrame:
    """Score landed flows and shape them as traffic points (the live scorer's layout)."""
    x = [F.coalesce(F.col(c), F.lit(0.0)) if c in flows.columns else F.lit(0.0) for c in det.features]
    error, flag = score_columns(det, x)
    proto = protocol_number("protocol_type").cast("string")
    ttl = finite_or_zero("time_to_live")
    ttl = F.when(ttl >= 0, F.floor(ttl)).otherwise(F.ceil(ttl)).cast("double")
    out_fields = [finite_or_zero(c).alias(c) if c != "time_to_live" else ttl.alias(c) for c in TRAFFIC_FIELDS_OUT]
    return flows.select(*RECORD_KEY, F.col("msg_ts").alias("point_time"), "label", proto.alias("protocol"),
                        flag.alias("predicted_anomaly"), error.alias("reconstruction_error"), *out_fields)


def live_flow_scoring(spark: SparkSession, tables: str, detector: Detector | None = None) -> DataFrame:
    det = detector or default_mse_detector(flow_samples(spark, tables))
    return traffic_points_of(land_flows(flow_messages(spark, tables)), det)


def score_points_of(flows: DataFrame, det: Detector) -> DataFrame:
    """Score parsable landed flows by mean absolute error on min-max input (score layout)."""
    ok = flows.filter("parse_ok")
    x = [F.coalesce(F.col(c), F.lit(0.0)) if c in ok.columns else F.lit(0.0) for c in det.features]
    error, _ = score_columns(det, x, nonfinite="zero")
    anomaly = F.when(error > F.lit(float(det.threshold)), 1).otherwise(0)
    fields = [finite_or_zero(snake(k)).alias(score_field(k)) for k in STREAM_NUMERIC_FIELDS]
    return ok.select(*RECORD_KEY, F.col("msg_ts").alias("point_time"), error.alias("mae"), anomaly.alias("anomaly"),
                     *fields)


def live_mae_scoring(spark: SparkSession, tables: str, detector: Detector | None = None) -> DataFrame:
    det = detector or default_mae_detector(flow_samples(spark, tables))
    return score_points_of(land_flows(flow_messages(spark, tables)), det)


def drift_watch(spark: SparkSession, tables: str, delta: float = 0.01) -> DataFrame:
    """Where each device's stored reconstruction error shifts in mean."""
    errs = forensic_points(store_points(spark, tables)).filter(F.col("field") == "reconstruction_error").dropDuplicates()
    out = detect_drift(errs, "device_ip", "value", ["point_time", "value"], delta=delta)
    return out.withColumnRenamed("key", "device_ip")


def stream_batch_summary(spark: SparkSession, tables: str, detector: Detector | None = None, max_files: int | None = None) -> DataFrame:
    """Flows that each micro-batch of the live scorer has written, and how many were normal and anomalous."""
    from flowlens.streaming.jobs import start_live_scoring
    root = scratch_path(spark, f"live-{uuid.uuid4().hex}")
    topic = os.path.join(tables, "flow_messages.parque[t]")     # a pattern, as a stream can't start from a single file's name
    start_live_scoring(spark, topic, os.path.join(root, "store"), detector or default_mse_detector(flow_samples(spark, tables)),
                       os.path.join(root, "stream"), summaries=os.path.join(root, "summaries"), max_files=max_files).awaitTermination()
    return spark.read.schema("batch_id long, written long, normal long, anomalous long").parquet(os.path.join(root, "summaries")).drop("batch")


def input_shift(flows: DataFrame, live: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per model input, how far its mean over live benign records lies from that over benign training flows.

    ``shift`` is in units of the training deviation.  An input far from 0 makes a detector flag everything.
    """
    cols = [snake(c) for c in names or MODEL_INPUTS]
    flows = _with_time_to_live(flows)
    fitted = flows.filter((F.col("split") == "train") & (F.col("label") == RESEARCH_BENIGN))
    trained = standard_scale_stats(fitted, [c for c in cols if c in flows.columns])
    benign = live.filter(F.col("label") == STREAM_BENIGN).select(*[finite_or_null(c).alias(c) for c in cols])
    means = benign.agg(F.count("*").alias("n"), *[F.struct(F.count(c).alias("live_n"), F.avg(c).alias("live_mean")).alias(c) for c in cols])
    rows = means.select("n", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), f"{c}.live_n", f"{c}.live_mean") for c in cols])).alias("r")).select("n", "r.*")
    return rows.join(F.broadcast(trained.select("feature", F.col("mean").alias("train_mean"), "scale")), "feature", "left").select(
        "feature", "train_mean", "live_n", (F.col("n") - F.col("live_n")).alias("live_missing"), "live_mean",
        ((F.col("live_mean") - F.col("train_mean")) / F.col("scale")).alias("shift"))


def input_shift_report(spark: SparkSession, tables: str) -> DataFrame:
    return input_shift(flow_samples(spark, tables), land_flows(flow_messages(spark, tables)))
