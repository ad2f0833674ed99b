"""Labelled research flows from headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import RESEARCH_BENIGN, STREAM_BENIGN

LABEL = "Label"
INFINITIES = {"inf": float("inf"), "+inf": float("inf"), "infinity": float("inf"), "-inf": float("-inf"), "-infinity": float("-inf")}


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file or of a folder's files; fails if there is none."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns


def number(text: str) -> F.Column:
    """Text as a double: infinities by name; an empty cell or text that is no number gives null."""
    plain = F.lower(F.trim(F.col(text)))
    value = F.when(plain.isin(*INFINITIES), F.when(plain.startswith("-"), float("-inf")).otherwise(float("inf"))).otherwise(
        plain.try_cast("double"))
    return F.when(~F.isnan(value), value)


def read_labelled_flows(spark: SparkSession, paths: list[str], text: tuple[str, ...] = ("split",), whole: tuple[str, ...] = ("flow_id",)) -> DataFrame:
    """All rows of the headed CSV files or folders ``paths`` in one typed table; repeated flows stay.

    Columns are matched by name.  ``text`` columns stay text, ``whole`` ones become whole numbers, the others doubles,
    infinities included.  The column 'Label' becomes ``label``: exactly 'BENIGN' is renamed 'BenignTraffic', an empty one is
    null, and other text stays as it is.  A missing path, and a file without the label column, raise an error.
    """
    tables = []
    for path in paths:
        names = header_of(spark, path)
        if LABEL not in names:
            raise ValueError(f"{path} has no column {LABEL}")
        schema = ", ".join(f"`{c}` string" for c in names)
        raw = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, mode="FAILFAST").schema(schema).csv(path)
        label = F.when(F.col(LABEL) == STREAM_BENIGN, RESEARCH_BENIGN).when(F.col(LABEL) != "", F.col(LABEL))
        tables.append(raw.select(*[
            label.alias("label") if c == LABEL else F.col(c) if c in text else F.col(c).try_cast("bigint").alias(c) if c in whole
            else number(c).alias(c) for c in names]))
    out = tables[0]
    for more in tables[1:]:
        out = out.unionByName(more)
    return out
