"""Streaming jobs over a landed topic folder (or a Kafka topic through ``read_topic``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.ingest import dynamic_points, quarantine_reasons
from flowlens.operators.scoring import Detector, load_detector
from flowlens.operators.traffic_stats import window_stats
from flowlens.sources.forensic import forensic_points as event_points
from flowlens.sources.forensic import validate_events
from flowlens.sources.messages import MESSAGE_SCHEMA_DDL, RECORD_KEY, parse_flows
from flowlens.sources.store import STORE_SCHEMA_DDL, forensic_points, forensic_rows, score_rows, traffic_rows
from flowlens.streaming.sinks import append_new, batch_folder, stream_checkpoint, write_once
from flowlens.streaming.state import drop_replays, watch_drift

STAT_INPUTS = ["rate", "header_length", "tot_sum", "variance"]
REQUEST_SCHEMA_DDL = "request_id bigint, received_at timestamp, client string, body string"


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
               max_files: int | None = None) -> DataFrame:
    """Landed records as a stream with a declared schema.

    ``fmt='kafka'`` reads a topic from the earliest offset instead (the connector must be on
    the class path); its key, partition, offset and timestamp map to the landed columns.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest",
                                                          "failOnDataLoss": "false", **(options or {})}).load()
        return raw.selectExpr("cast(partition as int) as kafka_partition", "offset as kafka_offset",
                              "timestamp as msg_ts", "cast(key as string) as msg_key", "cast(value as string) as value")
    reader = spark.readStream.schema(MESSAGE_SCHEMA_DDL).options(**(options or {}))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(fmt).load(source)


def _run(df: DataFrame, name: str, spark, handler, checkpoint, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", stream_checkpoint(spark, name, checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_landing(spark: SparkSession, source: str, target: str, checkpoint: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Parse the topic continuously into a table partitioned by the date of msg_ts."""
    def handle(batch: DataFrame, number: int) -> None:
        append_new(batch, number, "landing", target, RECORD_KEY, "msg_ts")
    return _run(parse_flows(read_topic(spark, source)), "landing", spark, handle, checkpoint, available_now)


def start_live_scoring(spark: SparkSession, source: str, store: str, detector: Detector | str,
                       checkpoint: str | None = None, available_now: bool = True, summaries: str | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """Score every record and append it to the point store, in the layout that the dashboard queries read.

    ``detector`` may name the folder of a saved one; it is checked before the stream starts.  ``summaries`` names a
    table that gets one row per micro-batch: batch_id, and the flows written, normal and anomalous.
    """
    from flowlens.plans.scoring import traffic_points_of
    if isinstance(detector, str):
        detector = load_detector(spark, detector)
    detector.check()
    points = traffic_points_of(parse_flows(read_topic(spark, source, max_files=max_files)), detector)

    def handle(batch: DataFrame, number: int) -> None:
        append_new(batch, number, "traffic", store, RECORD_KEY, "point_time", traffic_rows)
        if summaries:
            stored = spark.read.schema(f"{STORE_SCHEMA_DDL}, date date").parquet(batch_folder(store, "traffic", number))
            write_once(batch_summary(stored, number), number, "traffic", summaries)
    return _run(points, "live_scoring", spark, handle, checkpoint, available_now)


def batch_summary(stored: DataFrame, number: int) -> DataFrame:
    """Flows written, normal and anomalous among a micro-batch's stored points; no row if it wrote none."""
    flows = stored.where("field = 'rate'")          # every flow has one
    counts = flows.agg(F.count("*").alias("written"), F.count_if(F.col("predicted_anomaly") == "false").alias("normal"),
                       F.count_if(F.col("predicted_anomaly") == "true").alias("anomalous"))
    return counts.where("written > 0").select(F.lit(number).cast("long").alias("batch_id"), "*")


def start_mae_scoring(spark: SparkSession, source: str, store: str, detector: Detector | str,
                      checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Score by absolute error and append to the point store, in its score layout."""
    from flowlens.plans.scoring import score_points_of
    if isinstance(detector, str):
        detector = load_detector(spark, detector)
    detector.check()
    points = score_points_of(parse_flows(read_topic(spark, source)), detector)

    def handle(batch: DataFrame, number: int) -> None:
        append_new(batch, number, "scores", store, RECORD_KEY, "point_time", score_rows)
    return _run(points, "mae_scoring", spark, handle, checkpoint, available_now)


def start_archive(spark: SparkSession, source: str, archive: str, quarantine: str, checkpoint: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep every message without a schema, and list those that the scorer can't use, with the reason.

    Malformed messages are in the quarantine table only, so counting its rows of that reason counts them.
    """
    def handle(batch: DataFrame, number: int) -> None:
        append_new(batch, number, "archive", archive, RECORD_KEY, "point_time", dynamic_points)
        append_new(batch, number, "quarantine", quarantine, RECORD_KEY, "msg_ts", quarantine_reasons)
    return _run(read_topic(spark, source), "archive", spark, handle, checkpoint, available_now)


def start_window_stats(spark: SparkSession, source: str, target: str, every: str = "10 seconds",
                       delay: str = "10 seconds", checkpoint: str | None = None, available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """A second stream over the topic with its own checkpoint: windowed statistics, each window emitted once.

    Replayed records count once.  A record that is late counts as long as its window is open.
    """
    flows = parse_flows(read_topic(spark, source, max_files=max_files)).select(*RECORD_KEY, "msg_ts", "label", *STAT_INPUTS)
    stats = window_stats(drop_replays(flows, forget=not available_now).withWatermark("msg_ts", delay), every)
    return _append(stats, "window_stats", target, checkpoint, available_now)


def start_drift_watch(spark: SparkSession, source: str, target: str, delta: float = 0.01, checkpoint: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Report where a device's mean reconstruction error shifts, over the point store read as a stream."""
    points = forensic_points(spark.readStream.schema(STORE_SCHEMA_DDL).parquet(source)).where("field = 'reconstruction_error'")
    return _append(watch_drift(points, delta), "drift", target, checkpoint, available_now)


def _append(df: DataFrame, name: str, target: str, checkpoint: str | None, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("append").format("parquet").option("path", target).option(
        "checkpointLocation", stream_checkpoint(df.sparkSession, name, checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def start_forensic_ingest(spark: SparkSession, source: str, inventory: DataFrame, store: str, quarantine: str,
                          checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate submissions; rejected ones go to quarantine with reasons, valid ones become points of the store."""
    requests = spark.readStream.schema(REQUEST_SCHEMA_DDL).parquet(source)

    def rejected(new: DataFrame) -> DataFrame:
        return validate_events(new).where("not valid").select("request_id", "errors").join(new.select("request_id", "received_at"), "request_id")

    def handle(batch: DataFrame, number: int) -> None:
        append_new(batch, number, "rejected", quarantine, ["request_id"], "received_at", rejected)
        append_new(batch, number, "forensic", store, ["request_id"], "point_time",
                   lambda new: forensic_rows(event_points(validate_events(new).where("valid"), inventory)))
    return _run(requests, "forensic_ingest", spark, handle, checkpoint, available_now)
