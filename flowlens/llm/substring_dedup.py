"""Remove passages that already stand in an earlier document: seed, extend, keep the first.

Each window of ``min_words`` words is seeded by the smallest fingerprint among its short runs.  Windows
meet at the task that owns their seed and are compared there as a whole; neighbouring windows share a
seed, so a repeat is followed to both sides within one task, and the union of equal windows is the
maximal repeat.  Only the first document of each task's share travels, so a passage that a third of all
documents hold costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import add_columns, tasks, text_column
from .words import WORD_BASE, covered, run_hashes_at, sliding_min, words_of

SEED_WORDS = 5
UNIT_WORDS = 1 << 19            # words compared within a task before anything is sent
BUCKET_BYTES = 4 << 20          # text whose windows one receiving task compares
SENT_BYTES = 7                  # of a window's fingerprint; with its bucket they tell as much as all eight
SENT = "bucket int, doc_id long, version long, kind int, ids binary, counts binary, places binary, windows binary"


def drop_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """doc_id, ``text`` without the repeats, n_words and n_removed per document.

    Words are separated by ASCII white space and compared unchanged.  A word goes if a window of ``min_words``
    words over it also starts in a document with a smaller doc_id; windows are judged on the input, so each
    passage stays in its first document.  Kept words are joined by one space.

    Null texts count as empty.  Rows without a doc_id are neither compared nor changed.  Rows that share a
    doc_id don't remove each other's words.  Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("version", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(tasks(docs.sparkSession), -(-size // BUCKET_BYTES))
    sent = keyed.where("doc_id is not null").mapInArrow(lambda it: _send(it, min_words, buckets), SENT)
    gone = (sent.repartition(buckets, "bucket").mapInArrow(_compare, "doc_id long, version long, starts binary")
            .groupBy("doc_id", "version").agg(F.collect_list("starts").alias("starts")))

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        starts = batch.column(batch.schema.get_field_index("starts"))
        out = []
        for text, found in zip(text_column(batch), starts, strict=True):
            words = text.as_buffer().to_pybytes().split()
            n, removed = len(words), 0
            if found.is_valid:
                gone = covered(np.frombuffer(b"".join(found.as_py()), np.int32).astype(np.int64), min_words, n)
                words, removed = compress(words, (~gone).tolist()), int(gone.sum())
            out.append((b" ".join(words).decode(), n, removed))
        yield 0, len(batch), [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]

    return add_columns(keyed.join(gone, ["doc_id", "version"], "left"), "text string, n_words long, n_removed long",
                       make, ["doc_id"])


def _send(batches: Iterator[pa.RecordBatch], min_words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows that are first in their unit of text, by bucket; and starts of the others, which are repeats."""
    parts: list[tuple] = []
    held = 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        versions = batch.column(batch.schema.get_field_index("version")).to_numpy(zero_copy_only=False)
        for w in words_of(text_column(batch)):
            text = w.texts()
            at = np.arange(max(0, len(w.hashes) - min_words + 1))
            at = at[text[at] == text[at + min_words - 1]]
            seeds = sliding_min(run_hashes_at(w.hashes, np.arange(max(0, len(w.hashes) - SEED_WORDS + 1)), SEED_WORDS,
                                              WORD_BASE), min_words - SEED_WORDS + 1)[at]
            row = text[at] + w.first_row
            parts.append((run_hashes_at(w.hashes, at, min_words, WORD_BASE), (seeds % np.uint64(buckets)).astype(np.int32),
                          ids[row], versions[row], (at - w.of_text[text[at]]).astype(np.int32)))
            held += len(at)
            if held >= UNIT_WORDS:
                yield from _unit(parts, buckets)
                parts, held = [], 0
    if held:
        yield from _unit(parts, buckets)


def _later(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also stand in a document with a smaller id."""
    order = np.argsort(windows)
    ordered = windows[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    least = np.minimum.reduceat(ids[order], first)
    out = np.empty(len(windows), bool)
    out[order] = ids[order] > np.repeat(least, np.diff(np.concatenate((first, [len(windows)]))))
    return out


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Bounds of the stretches over which all keys are constant."""
    change = np.zeros(len(keys[0]) - 1, bool)
    for k in keys:
        change |= k[1:] != k[:-1]
    return np.concatenate(([0], np.flatnonzero(change) + 1, [len(keys[0])]))


def _unit(parts: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    windows, bucket, ids, versions, places = (np.concatenate(x) for x in zip(*parts, strict=True))
    later = _later(windows, ids)
    rows: list[tuple] = []
    if later.any():
        i, v, p = ids[later], versions[later], places[later]
        cuts = _groups(i, v)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows.append((int(i[a]) % buckets, int(i[a]), int(v[a]), 1, None, None, p[a:b].tobytes(), None))
    first = np.flatnonzero(~later)
    first = first[np.argsort(bucket[first], kind="stable")]
    w, k, i, v, p = windows[first], bucket[first], ids[first], versions[first], places[first]
    by_bucket = _groups(k)
    for a, b in zip(by_bucket[:-1], by_bucket[1:], strict=True):
        cuts = _groups(i[a:b], v[a:b])
        heads = a + cuts[:-1]
        steps = np.diff(p[a:b], prepend=np.int32(0))        # mostly ones, which compress well
        rows.append((int(k[a]), None, None, 0, np.stack([i[heads], v[heads]]).tobytes(),
                     np.diff(cuts).astype(np.int32).tobytes(), steps.tobytes(), w[a:b].view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()))
    names = ["bucket", "doc_id", "version", "kind", "ids", "counts", "places", "windows"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of windows that another task's text holds in a document with a smaller id."""
    names = ["doc_id", "version", "starts"]
    parts: list[tuple] = []
    for batch in batches:
        known = batch.filter(pa.compute.equal(batch.column(3), 1))
        if len(known):
            yield pa.RecordBatch.from_arrays([known.column(1), known.column(2), known.column(6)], names=names)
        for row in batch.filter(pa.compute.equal(batch.column(3), 0)).to_pylist():
            i, v = np.frombuffer(row["ids"], np.int64).reshape(2, -1)
            n = np.frombuffer(row["counts"], np.int32)
            windows = np.zeros((int(n.sum()), 8), np.uint8)
            windows[:, :SENT_BYTES] = np.frombuffer(row["windows"], np.uint8).reshape(-1, SENT_BYTES)
            parts.append((windows.view(np.uint64).ravel(), np.repeat(i, n), np.repeat(v, n),
                          np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int32)))
    if not parts:
        return
    windows, ids, versions, places = (np.concatenate(x) for x in zip(*parts, strict=True))
    parts.clear()
    later = _later(windows, ids)
    if later.any():
        i, v, p = ids[later], versions[later], places[later]
        order = np.lexsort((p, v, i))
        i, v, p = i[order], v[order], p[order]
        cuts = _groups(i, v)
        for a in range(0, len(cuts) - 1, 10_000):
            piece = cuts[a:a + 10_001]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i[piece[:-1]]), pa.array(v[piece[:-1]]),
                 pa.array([p[x:y].tobytes() for x, y in zip(piece[:-1], piece[1:], strict=True)], pa.binary())], names=names)
