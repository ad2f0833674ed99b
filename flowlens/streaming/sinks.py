"""Idempotent micro-batch appends to Parquet tables.

Each micro-batch writes a folder of its own, ``batch=<name>-<number>``, partitioned by date.  The keys of what is
stored lie beside the table, in narrow files by blocks of keys, so a batch looks up only the blocks it touches and never
reads the table itself.  A batch that runs again adds only what its first run didn't store.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root

KEY_BLOCK = 1 << 20         # consecutive numbers of the last key column that share a folder of keys


def exists(spark, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def batch_folder(path: str, name: str, number: int) -> str:
    return os.path.join(path, f"batch={name}-{number}")


def append_new(batch: DataFrame, number: int, name: str, path: str, key: list[str], time_col: str,
               shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append the rows of micro-batch ``number`` whose ``key`` isn't stored yet, under the date of ``time_col``.

    ``key`` ends in a whole number that grows with time.  ``shape`` turns new rows into those to store, which keep the
    key columns; it may leave rows out.  ``name`` tells jobs apart that write to one table.
    """
    spark = batch.sparkSession
    *outer, last = key
    rows = batch.dropDuplicates(key).withColumn("key_block", F.floor(F.col(last) / KEY_BLOCK)).persist()
    try:
        keys, folder = os.path.join(path.rstrip("/") + "-keys", name), batch_folder(path, name, number)
        slots = rows.select(*outer, "key_block").distinct().collect()       # a few, as keys grow with time
        touched = [os.path.join(keys, *[f"{c}={slot[c]}" for c in (*outer, "key_block")]) for slot in slots]
        new = rows
        if known := [f for f in touched if exists(spark, f)]:
            stored = spark.read.option("basePath", keys).parquet(*known).where(F.col("batch") != number)
            new = new.join(stored.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in key]), key, "left_anti")
        missing = new
        if exists(spark, folder):                                           # this batch ran before
            missing = new.join(spark.read.parquet(folder).select(*key), key, "left_anti")
        shape(missing.drop("key_block")).withColumn("date", F.to_date(time_col)).write.mode("append").partitionBy("date").parquet(folder)
        blocks = new.select(*key, "key_block", F.lit(number).alias("batch")).repartition(*outer, "key_block")     # one file each
        blocks.write.mode("append").partitionBy(*outer, "key_block").parquet(keys)
    finally:
        rows.unpersist()


def write_once(row: DataFrame, number: int, name: str, path: str) -> None:
    """Write the single-file result of micro-batch ``number``, unless an earlier run of the batch has."""
    folder = batch_folder(path, name, number)
    if not exists(row.sparkSession, os.path.join(folder, "_SUCCESS")):
        row.coalesce(1).write.mode("append").parquet(folder)


def stream_checkpoint(spark, name: str, checkpoint: str | None = None) -> str:
    return checkpoint or os.path.join(checkpoint_root(spark), "streams", name)
