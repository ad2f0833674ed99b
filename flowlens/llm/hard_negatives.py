"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Every vector's angles to a few reference directions are stored.  By the triangle inequality, the angles of an anchor
and of another row to one direction bound the angle between the two, and so their cosine; times both norms that
bounds their score.  Rows lie sorted by their closest direction, in tiles with narrow angle ranges.  Only tiles whose
bounds reach into an anchor's window of scores get exact integer scores.

Anchors are taken block by block.  A block is of fixed size, so what the driver holds and tasks receive doesn't grow
with the table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .shared import add_columns, shared_table, tasks
from .vectors import integer_vectors

DIRECTIONS = 16
TILE = 512              # rows that share one bound
BLOCK = 4096            # anchors searched for at a time
NONE = -(2 ** 63 - 1)   # below every score
EXACT = 2.0 ** 52       # products of norms up to here are exact in floating point
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as rows of ``width`` numbers; shorter lists end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def angles(x: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(norms, angles to each direction); a vector of zeros is at right angles to all."""
    norms = np.sqrt((x.astype(float) ** 2).sum(1))
    lengths = norms[:, None] * np.sqrt((directions.astype(float) ** 2).sum(1))[None]
    cosines = np.divide(x.astype(float) @ directions.astype(float).T, lengths, out=np.zeros(lengths.shape), where=lengths > 0)
    return norms, np.arccos(np.clip(cosines, -1, 1))


def measured(rows: DataFrame, width: int, count: int = DIRECTIONS) -> DataFrame:
    """``rows`` (vec_id, label, vector) with norm and angles to ``count`` of the vectors, sorted by the closest."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(count).select("vector").collect()
    directions = np.array([[*r[0], *[0] * (width - len(r[0]))] for r in chosen], np.int64).reshape(-1, width)

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        norms, to = angles(matrix(batch.column(batch.schema.get_field_index("vector")), width), directions)
        bounds = pa.array(np.arange(len(to) + 1, dtype=np.int32) * to.shape[1])
        yield 0, len(batch), [pa.array(norms), pa.ListArray.from_arrays(bounds, pa.array(to.ravel())), pa.array(to.argmin(1)), pa.array(to.min(1))]

    sortable = add_columns(rows, "norm double, angles array<double>, closest long, angle double", make)
    order = ["closest", "angle", "vec_id"]
    return shared_table(sortable.repartitionByRange(tasks(rows.sparkSession), *order).sortWithinPartitions(*order).drop("closest", "angle"), "measured")


@dataclass
class Rows:
    """Some rows as arrays: number, label, vector, norm and angles to the directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @staticmethod
    def read(batch: pa.RecordBatch, width: int) -> Rows:
        ids, labels, vectors, norms, to = (batch.column(batch.schema.get_field_index(c)) for c in ("vec_id", "label", "vector", "norm", "angles"))
        to = to.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        return Rows(ids.to_numpy(), labels.to_numpy(), matrix(vectors, width), norms.to_numpy(), to)

    def take(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at], self.norms[at], self.angles[at])

    def scores(self, other: Rows) -> np.ndarray:
        """Exact inner products with the rows of ``other``."""
        if self.norms.max(initial=0) * other.norms.max(initial=0) < EXACT:
            return (self.vectors.astype(float) @ other.vectors.astype(float).T).astype(np.int64)
        return self.vectors @ other.vectors.T


def score_bounds(anchors: Rows, tile: Rows) -> tuple[np.ndarray, np.ndarray]:
    """(least, most) that each anchor can score with any row of the tile, widened beyond rounding errors."""
    low, high = tile.angles.min(0), tile.angles.max(0)
    closest = np.maximum(np.maximum(anchors.angles - high, low - anchors.angles), 0).max(1)
    farthest = np.minimum(np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low), np.pi).min(1)
    short, long = tile.norms.min(), tile.norms.max()
    most, least = np.cos(closest), np.cos(farthest)
    slack = anchors.norms * long * 1e-6 + 1
    return (anchors.norms * least * np.where(least < 0, long, short) - slack,
            anchors.norms * most * np.where(most < 0, short, long) + slack)


class Best:
    """The ``k`` highest scores seen for each row of a search; of equal scores, the smaller numbers."""

    def __init__(self, rows: int, k: int):
        self.scores = np.full((rows, k), NONE)
        self.ids = np.full((rows, k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of the rows ``at`` with columns ``ids``, which ascend."""
        good = scores.max(1) >= np.maximum(self.scores[at, -1], NONE + 1)
        at, scores = at[good], scores[good]
        k = self.scores.shape[1]
        first = np.argsort(-scores, 1, kind="stable")[:, :k]
        both = np.concatenate([self.scores[at], np.take_along_axis(scores, first, 1)], 1)
        names = np.concatenate([self.ids[at], ids[first]], 1)
        order = np.lexsort((names, -both))[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def search(rows: DataFrame, width: int, keys: int, k: int, look: Callable[[Rows, Best], None]) -> DataFrame:
    """(key, vec_id, score): the ``k`` best of each key over all ``rows``; ``look`` enters one tile's scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(keys, k)
        for batch in batches:
            part = Rows.read(batch, width)
            for first in range(0, len(part.ids), TILE):
                tile = part.take(slice(first, first + TILE))
                look(tile.take(np.argsort(tile.ids, kind="stable")), best)
        key, place = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(best.ids[key, place]), pa.array(best.scores[key, place])], names=["key", "vec_id", "score"])

    found = rows.mapInArrow(run, "key long, vec_id long, score long")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives_of(anchors: Rows, rows: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's own label; ``key`` is the anchor's place."""
    def look(tile: Rows, best: Best) -> None:
        at = np.flatnonzero((score_bounds(anchors, tile)[1] >= best.scores[:, -1]) & np.isin(anchors.labels, tile.labels))
        if len(at):
            few = anchors.take(at)
            other = (few.labels[:, None] != tile.labels) | (few.ids[:, None] == tile.ids)
            best.add(at, np.where(other, NONE, few.scores(tile)), tile.ids)

    return search(rows, width, len(anchors.ids), k, look)


def negatives_of(anchors: Rows, at: np.ndarray, most: np.ndarray, percent: int, rows: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of other labels that score from ``percent`` of ``most`` to ``most`` with the anchors ``at``."""
    least = -(-percent * most // 100)

    def look(tile: Rows, best: Best) -> None:
        low, high = score_bounds(anchors, tile)
        wanted = np.flatnonzero((high[at] >= np.maximum(least, best.scores[:, -1])) & (low[at] <= most) & (least <= most))
        if len(wanted):
            used, place = np.unique(at[wanted], return_inverse=True)
            few = anchors.take(used)
            scores = np.where((few.labels[:, None] == tile.labels) | (few.ids[:, None] == tile.ids), NONE, few.scores(tile))[place]
            inside = (scores >= least[wanted, None]) & (scores <= most[wanted, None])
            best.add(wanted, np.where(inside, scores, NONE), tile.ids)

    return search(rows, width, len(at), k, look)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label; components become floor(``scale`` * component), and a score is the
    inner product of two vectors.  An anchor's positives are its ``positives`` best rows of the same label.  For each,
    the ``negatives`` best rows of other labels come back that score at most as high, and at least ``percent`` of that.
    Equal scores are ordered by vec_id.

    Rows with a null vec_id, label or vector, or with null or non-finite components, take no part.  A shorter vector
    counts as if it ended in zeros.  Rows with the anchor's own vec_id are never its partners; a repeated anchor counts
    once.  Anchors without positives or negatives, and empty tables, give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    whole = shared_table(integer_vectors(usable, scale).drop("embedding"), "vectors")
    width, n = whole.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    if not n or not width:
        return spark.createDataFrame([], RESULT)
    rows = measured(whole, width)
    blocks = -(-n // BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    root = scratch_path(spark, f"negatives-{uuid.uuid4().hex}")
    for number in range(blocks):
        table = rows.where("anchor").where(block == number).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if not len(table):
            continue
        anchors = Rows.read(table.to_batches()[0], width)
        best = positives_of(anchors, rows, width, positives).orderBy("key", "rank").toPandas()      # a few rows per anchor
        at, score = best["key"].to_numpy(), best["score"].to_numpy()
        pairs = spark.createDataFrame(pa.table({"key": np.arange(len(at)), "anchor_id": anchors.ids[at], "positive_id": best["vec_id"].to_numpy(), "positive_score": score}))
        found = negatives_of(anchors, at, score, percent, rows, width, negatives)
        found.join(F.broadcast(pairs), "key").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(os.path.join(root, str(number)))
    return spark.read.schema(RESULT).option("recursiveFileLookup", "true").parquet(root)
