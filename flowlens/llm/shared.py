"""Small helpers shared by the text operators: shared scratch tables, sizes and Arrow conversions."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

# A lookup side up to this many rows may be sent to every task; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 4 << 20           # text that a Python worker gets at a time


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Jobs run inside hand Python workers about ``size`` bytes at a time, however long the texts are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A text column with nulls as empty strings and offsets that start at its own data."""
    col = batch.column(batch.schema.get_field_index(name))
    return col.cast(pa.large_string()).fill_null("")


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a large_string array in one buffer, and each text's bounds in it."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give freed memory back to the system: workers live on between tasks, beside others of their executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def add_columns(df: DataFrame, new: str, make: Callable[[pa.RecordBatch], Iterator[list]],
                keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``df`` (default all) and new ones that ``make`` derives from each Arrow batch.

    ``make`` yields (first row, last row, new arrays) for consecutive rows, so a batch of long texts need
    not be held in worked-out form at once.  A kept column with a new column's name is replaced.
    """
    fields = T._parse_datatype_string(new).fields
    names = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    schema = T.StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, arrays in make(batch):
                old = [batch.column(batch.schema.get_field_index(c)).slice(first, last - first) for c in kept]
                yield pa.RecordBatch.from_arrays(old + arrays, names=[f.name for f in schema])
        release_memory()

    return df.mapInArrow(run, schema)
