"""Exact duplicates by sorting texts.

Texts are range-partitioned between sampled splitters and sorted, so equal ones lie side by side and each is
compared in full with its neighbour only.  The order is by a text's first characters, then its digest, then the
document's number: splitters stay short however long the texts are, and a text that a third of all documents
hold spreads over many partitions.  Groups that cross a border between partitions are joined afterwards from one row
per border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import shared_table, small_side

HEAD = 32           # characters of a text that splitters hold
RUNS = ("part long, run long, doc_id long, text_sha256 string, keep_id long, group_size long, first boolean, border string")


def normalized(text: str = "text"):
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")),
                            "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in sorted rows (doc_id, text_sha256, text).

    Of an unfinished run only the numbers are held.  The first and the last run of a partition carry their text.
    """
    part = TaskContext.get().partitionId()
    done, held, text, digest = 0, [], None, None      # finished runs; numbers, text and digest of the open one

    def finished(ids: pa.Array, digests: pa.Array, heads: np.ndarray, border: list[str | None]) -> pa.RecordBatch:
        """Runs that start at ``heads``; ``border`` has the text of the first one, if it is wanted."""
        sizes = np.diff(np.append(heads, len(ids)))
        run = np.repeat(np.arange(len(heads)), sizes)
        first = np.zeros(len(ids), bool)
        first[heads] = True
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(ids), part)), pa.array(run + done), ids, digests, ids.take(pa.array(heads[run])), pa.array(sizes[run]),
            pa.array(first), pa.concat_arrays([pa.array(border, pa.string()), pa.nulls(len(ids) - 1, pa.string())])],
            names=["part", "run", "doc_id", "text_sha256", "keep_id", "group_size", "first", "border"])

    for batch in batches:
        if not len(batch):
            continue
        ids, digests, texts = batch.column(0), batch.column(1), batch.column(2)
        heads = np.flatnonzero(np.concatenate(([True], ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False).astype(bool))))
        if held and texts[0].as_py() == text:
            heads = heads[1:]
        if len(heads):                                  # the open run ends here, or the first one begins
            before, last = sum(map(len, held)), int(heads[-1])
            starts = np.concatenate(([0] * bool(held), heads[:-1] + before)).astype(np.int64)
            if len(starts):
                all_digests = pa.concat_arrays([pa.repeat(pa.scalar(digest, pa.string()), before), digests[:last].cast(pa.string())])
                border = text if held else texts[0].as_py()
                yield finished(pa.concat_arrays([*held, ids[:last]]), all_digests, starts, [None if done else border])
                done += len(starts)
            held, text, digest = [ids[last:]], texts[last].as_py(), digests[last].as_py()
        else:
            held.append(ids)
    if held:
        ids = pa.concat_arrays(held)
        yield finished(ids, pa.repeat(pa.scalar(digest, pa.string()), len(ids)), np.zeros(1, np.int64), [text])


def _across_borders(runs: DataFrame) -> DataFrame:
    """(part, run, keep, total, head) of runs that go on in another partition; ``head``: the group starts with this run."""
    edges = runs.where("border is not null").select("part", "run", "keep_id", "group_size", "border")
    in_order = Window.orderBy("part", "run")        # at most two rows per partition, without their texts
    order = edges.select("part", "run", F.lag("part").over(in_order).alias("part_before"), F.lag("run").over(in_order).alias("run_before"))
    before = edges.select(F.col("part").alias("part_before"), F.col("run").alias("run_before"), F.col("border").alias("text_before"))
    new = ~F.coalesce((F.col("border") == F.col("text_before")) & (F.col("part") != F.col("part_before")), F.lit(False))
    linked = edges.join(order, ["part", "run"]).join(before, ["part_before", "run_before"], "left").select(
        "part", "run", "keep_id", "group_size", new.cast("long").alias("new"))
    chained = linked.withColumn("chain", F.sum("new").over(in_order))
    totals = chained.groupBy("chain").agg(F.min_by("keep_id", F.struct("part", "run")).alias("keep"), F.sum("group_size").alias("total"), F.count("*").alias("n"))
    return chained.join(totals.where("n > 1"), "chain").select("part", "run", "keep", "total", (F.col("new") == 1).alias("head"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Texts are equal if they are identical once each run of ASCII white space is one space.  Of equal texts, the one
    with the smallest doc_id is kept.  Null texts count as empty, and empty texts equal each other.  A null doc_id
    sorts last; where rows repeat a doc_id and its text, one of them is kept.  Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized().alias("text"))
    keyed = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text", F.substring("text", 1, HEAD).alias("head"))
    order = ["head", "text_sha256", F.col("doc_id").asc_nulls_last()]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = shared_table(ranged.select("doc_id", "text_sha256", "text").mapInArrow(_runs, RUNS), "runs")
    found = runs.drop("border").join(small_side(_across_borders(runs)), ["part", "run"], "left")
    return found.select(
        "doc_id", F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce("head", F.lit(True))).alias("kept"), "text_sha256")
