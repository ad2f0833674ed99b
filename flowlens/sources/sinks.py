"""Bulk exports: JSON messages, line-protocol text and headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import ALL_TAGS


def to_json_messages(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """One JSON object per row with every column, nulls written as null (NaN / infinities as values
    Spark's reader turns back into the same doubles)."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("message"))


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row (a text folder a topic producer or bulk loader can read)."""
    df.select(column).write.mode("overwrite").text(path)


def _escape(c):
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One line per point (point_time, measurement and the six tags); a field's greatest value wins.

    The table is partitioned by point once; both aggregates (per field, then per point)
    reuse that partitioning, so there is a single shuffle.
    """
    key = ["point_time", "measurement", *ALL_TAGS]
    rows = points.repartition(*key)
    per_field = rows.groupBy(*key, "field").agg(F.max("value").alias("value"))
    per_point = per_field.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("field", "value"))).alias("_fv"))
    tags = sorted(ALL_TAGS)
    tag_text = F.concat_ws("", *[F.when(F.col(t).isNotNull(), F.concat(F.lit("," + t + "="), _escape(F.col(t))))
                                 for t in tags])
    fields = F.array_join(F.transform("_fv", lambda e: F.concat(_escape(e["field"]), F.lit("="),
                                                                 e["value"].cast("string"))), ",")
    ns = (F.unix_micros("point_time") * F.lit(1000)).cast("string")
    line = F.concat(_escape(F.col("measurement")), tag_text, F.lit(" "), fields, F.lit(" "), ns)
    return per_point.select("point_time", "measurement", line.alias("line"))
