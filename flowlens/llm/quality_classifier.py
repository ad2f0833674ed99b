"""Quality scores learned from trusted good documents and unlabelled text.

The unlabelled text is a mixture of good and bad.  With the share of good documents (the class prior)
estimated, the risk on bad documents is the unlabelled risk less the good documents' part in it.  A
flexible model can push that difference below zero by memorising; training then steps back instead of on,
which keeps the estimated risk non-negative.

Every unlabelled document takes part: in each round all partitions take training steps over their own rows from
the same start, and their results are averaged by rows.  Only the trusted documents, of which a set number is enough,
travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_dedup import shingles
from .shared import add_columns, shared_table, text_column
from .words import words_of

HIDDEN, BATCH, RATE, DECAY = 16, 1024, 0.01, 1e-3
ROUNDS, STEPS = 10, 150         # rounds over all rows, and steps on each piece of PIECE rows
PIECE = 10_000
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"", b"!", b"|", b"#*$%&<>@=+_~^\\/", b"()[]{}", b"\n"]


def features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``features``: shares of character kinds, word length and how much words, pairs and triples repeat."""
    kind = np.zeros(256, np.uint8)
    for k, letters in enumerate(KINDS, 1):
        kind[list(letters)] = k

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        for w in words_of(text_column(batch)):
            n, size = np.diff(w.of_text), np.maximum(1, np.diff(w.bounds))
            owner = np.repeat(np.arange(len(n)), np.diff(w.bounds))
            counts = np.bincount(owner * (len(KINDS) + 1) + kind[w.data], minlength=len(n) * (len(KINDS) + 1))
            shares = np.sqrt(counts.reshape(len(n), -1)[:, 1:] / size[:, None])
            distinct = [np.diff(shingles(w, k)[1]) / np.maximum(1, n - k + 1) for k in (1, 2, 3)]
            again = np.concatenate(([0], np.cumsum(np.concatenate(([False], w.hashes[1:] == w.hashes[:-1]))[:len(w.hashes)])))
            again = (again[w.of_text[1:]] - again[w.of_text[:-1]]) / np.maximum(1, n)
            columns = [*shares.T, *distinct, again, np.log1p(size / np.maximum(1, n)), np.log1p(n) / 10]
            table = np.stack(columns, 1).astype(np.float32)
            yield w.first_row, w.first_row + len(n), [
                pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float32()))]

    return add_columns(docs, "features array<float>", make, keep)


@dataclass
class Classifier:
    """One hidden layer over standardised features; gives the probability of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.centre) / self.scale, -5, 5)
        return 1 / (1 + np.exp(-(self.hidden(x) @ self.weights[2] + self.weights[3])))


def risk_slopes(good: np.ndarray, other: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Slopes of the non-negative risk by each output, with sigmoid loss, and the risk on bad documents."""
    g, o = 1 / (1 + np.exp(-good)), 1 / (1 + np.exp(-other))        # loss of calling a document good if it is bad
    bad = float(o.mean() - prior * g.mean())
    by_good, by_other = g * (1 - g) / len(g), o * (1 - o) / len(o)
    if bad < 0:                                                     # step back on the part that went below zero
        return prior * by_good, -by_other, bad
    return -2 * prior * by_good, by_other, bad


def shapes(width: int) -> list[tuple[int, ...]]:
    return [(width, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]


def parts_of(flat: np.ndarray, width: int) -> list[np.ndarray]:
    """The model's weights as views of one array."""
    ends = np.cumsum([int(np.prod(s)) for s in shapes(width)])
    return [x.reshape(s) for x, s in zip(np.split(flat, ends[:-1]), shapes(width), strict=True)]


def train(state: np.ndarray, model: Classifier, good: np.ndarray, unlabelled: np.ndarray, prior: float, random: np.random.Generator) -> None:
    """Adam steps on the non-negative risk; ``state`` has weights, both moments and the number of steps, and is changed."""
    size = len(state) // 3
    weights, mean, square = state[:size], state[size:2 * size], state[2 * size:-1]
    model = Classifier(model.centre, model.scale, parts_of(weights, good.shape[1]))
    good, unlabelled = (np.clip((x - model.centre) / model.scale, -5, 5) for x in (good, unlabelled))
    for _ in range(STEPS):
        state[-1] += 1
        x = np.concatenate([x[random.integers(0, len(x), BATCH)] for x in (good, unlabelled)])
        hidden = model.hidden(x)
        out = hidden @ model.weights[2] + model.weights[3]
        slope = np.concatenate(risk_slopes(out[:BATCH], out[BATCH:], prior)[:2])
        back = slope[:, None] * model.weights[2] * (1 - hidden ** 2)
        d = np.concatenate([(x.T @ back).ravel(), back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]) + DECAY * weights
        mean[:] = 0.9 * mean + 0.1 * d
        square[:] = 0.999 * square + 0.001 * d * d
        weights -= RATE * (mean / (1 - 0.9 ** state[-1])) / (np.sqrt(square / (1 - 0.999 ** state[-1])) + 1e-8)


def fit(good: np.ndarray, unlabelled: DataFrame, prior: float, seed: int = 7) -> Classifier:
    """Minimise the non-negative risk over all rows of ``unlabelled`` (features)."""
    width = good.shape[1]
    moments = unlabelled.agg(*[f(F.col("features")[k]) for f in (F.avg, F.stddev_pop) for k in range(width)]).first()
    start = np.concatenate([np.random.default_rng(seed).normal(0, s[0] ** -0.5, s).ravel() if k in (0, 2) else np.zeros(s)
                            for k, s in enumerate(shapes(width))])
    model = Classifier(np.array(moments[:width]), np.array(moments[width:]) + 1e-6, parts_of(start, width))
    state = np.concatenate([start, np.zeros(2 * len(start) + 1)])
    for number in range(ROUNDS):
        def run(batches: Iterator[pa.RecordBatch], before: np.ndarray = state, number: int = number) -> Iterator[pa.RecordBatch]:
            new, n = before.copy(), 0
            for batch in batches:
                for first in range(0, len(batch), PIECE):
                    x = batch.column(0).slice(first, PIECE).flatten().to_numpy().reshape(-1, width)
                    train(new, model, good, x, prior, np.random.default_rng([seed, number, n]))
                    n += len(x)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(new))), pa.array(new * n), pa.array(np.full(len(new), n))], names=["at", "value", "n"])

        parts = unlabelled.select("features").mapInArrow(run, "at long, value double, n long")
        found = parts.groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas()
        state = found.sort_values("at")["value"].to_numpy()
    return Classifier(model.centre, model.scale, parts_of(state[:len(start)], width))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents whose labels are for testing only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, trusted: int = 20_000) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better) and predicted (1 from ``threshold`` on) per document.

    Only texts are scored on.  ``labels`` (doc_id, quality) gives trusted good documents (1) and, with the bad ones
    (0), the class prior; labels of held-out documents are never read.  The model is fitted on all
    documents as unlabelled ones, held-out ones aside, and on at most ``trusted`` good ones, picked by a hash of
    doc_id.  Without good documents every score is the prior, or 0.5 without labels.  Null texts count as empty.  Other columns are left out.
    """
    rows = shared_table(features(docs.select("doc_id", "text"), ["doc_id"]).withColumn("held_out", held_out()), "features")
    known = rows.where("not held_out").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", "left")
    count = known.agg(F.avg("quality").alias("prior")).first()
    prior = 0.5 if count["prior"] is None else float(count["prior"])
    picked = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted)
    good = np.array([r[0] for r in picked.select("features").collect()])
    model = fit(good, rows.where("not held_out"), min(prior, 0.98)) if len(good) else None

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        column = batch.column(batch.schema.get_field_index("features"))
        x = column.flatten().to_numpy().reshape(len(batch), -1)
        yield 0, len(batch), [pa.array(model.score(x) if model else np.full(len(batch), prior), pa.float64())]

    scored = add_columns(rows, "score double", make, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
