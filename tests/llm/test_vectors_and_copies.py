"""Hard negatives, centroid clusters and exact copies against plain Python on small rows made up here."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import exact_dedup, hard_negatives
from flowlens.llm.centroids import cluster_vectors
from flowlens.llm.hard_negatives import Rows, angles, score_bounds

VECTORS = "vec_id long, embedding array<float>, label int, key string, score double"     # the last two clash with results


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(0, 0.125, (12, 64))
    out = []
    for k in range(600):
        v = base[k % 12] * rng.choice([0.9, 1.0, 1.3]) + rng.normal(0, 0.03, 64) if k % 3 else rng.normal(0, 0.125, 64)
        out.append((k, np.float32(v).tolist(), k % 5))
    out += [(600 + k, out[6][1], k % 5) for k in range(80)]                    # copies: ties everywhere
    out += [(700, [0.0] * 64, 1), (701, None, 1), (702, [0.1] * 63 + [None], 1), (703, [float("nan")] * 64, 2),
            (704, [float("inf")] + [0.0] * 63, 2), (705, out[0][1], None), (706, [0.5] * 10, 3), (707, [], 3)]
    return out


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*v, "clash", 0.5) for v in vectors], VECTORS).repartition(6)


def expected_negatives(vectors, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v] + [0] * (64 - len(v)), label) for i, v, label in vectors if usable(v) and label is not None]
    ids, x, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out |= {(ids[a], ids[p], rank, ids[k], score[p], score[k]) for rank, k in enumerate(fits[:5], 1)}
    return {tuple(map(int, r)) for r in out}


def test_hard_negatives_are_those_of_brute_force(table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)         # several blocks of anchors
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 500
    assert set(rows) == expected_negatives(vectors, lambda i: i % 10 == 0)


def test_no_score_leaves_its_bounds():
    rng = np.random.default_rng(1)
    x = rng.integers(-300, 300, (400, 8)) * rng.integers(0, 3, (400, 1))
    norms, to = angles(x, x[:5])
    rows = Rows(np.arange(400), np.zeros(400), x, norms, to)
    for first in range(0, 400, 20):
        tile = rows.take(slice(first, first + 20))
        low, high = score_bounds(rows, tile)
        scores = rows.scores(tile)
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()


def test_large_components_are_scored_exactly():
    x = np.array([[2 ** 26, -(2 ** 26) + 1, 3], [2 ** 26 - 1, 2 ** 26, 5]])
    norms, to = angles(x, x)
    rows = Rows(np.arange(2), np.zeros(2), x, norms, to)
    assert rows.scores(rows).tolist() == [[sum(int(a) * int(b) for a, b in zip(u, v)) for v in x] for u in x]


def test_no_anchors_or_rows_give_no_negatives(spark, table):
    for rows in (table, table.limit(0)):
        found = hard_negatives.hard_negatives(rows, F.col("vec_id") < 0)
        assert found.count() == 0 and found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def expected_clusters(vectors, clusters, rounds):
    rows = {i: [math.floor(256 * x) for x in v] for i, v, _ in vectors if usable(v) and len(v) == 64}
    centers = [rows[i] for i in sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in rows.values():
            members[place(v)[1]].append(v)
        centers = [[sum(column) // len(members[k]) for column in zip(*members[k])] if members[k] else c for k, c in enumerate(centers)]
    placed = {i: place(v) for i, v in rows.items()}
    inertia = defaultdict(int)
    for d, k in placed.values():
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in placed.items()}


def test_clusters_are_those_of_plain_python(table, vectors):
    found = cluster_vectors(table, clusters=7, rounds=3)
    assert {tuple(r) for r in found.collect()} == expected_clusters(vectors, 7, 3)


def test_few_or_no_vectors_still_cluster(table):
    few = cluster_vectors(table.where("vec_id in (1, 2, 701)"), clusters=7, rounds=2)
    assert sorted((r["vec_id"], r["distance"]) for r in few.collect()) == [(1, 0), (2, 0)]
    none = cluster_vectors(table.limit(0))
    assert none.count() == 0 and none.columns == few.columns


DOCS = "doc_id long, text string, keep_id string, run int"       # names that results use


@pytest.fixture(scope="module")
def texts():
    long = "word " * 50_000
    kinds = [None, "", "a b", "a  b", "a\tb", " a b", "a b ", "\n", " ", "A b", "a b", long, long + "x", "x" * 40 + "1", "x" * 40 + "2"]
    rows = [(k, t) for k, t in enumerate(kinds * 2)]
    rows += [(100 + k, "copied\n text") for k in range(3000)] + [(5000 + k, f"copied text {k % 700}") for k in range(1400)]
    return rows


def test_exact_copies_are_those_of_a_dictionary(spark, texts, monkeypatch):
    groups = defaultdict(list)
    plain = lambda t: re.sub("[\x20\x09-\x0D]+", " ", t or "")
    for i, t in texts:
        groups[plain(t)].append(i)
    want = {(i, min(groups[plain(t)]), len(groups[plain(t)]), i == min(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
            for i, t in texts}
    docs = spark.createDataFrame([(*r, "clash", 1) for r in texts], DOCS).repartition(7)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")      # the large group crosses several borders
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        found = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(texts) and set(found) == want


def test_repeated_and_missing_numbers_keep_one_row(spark):
    docs = spark.createDataFrame([(None, "t"), (3, "t"), (3, "t"), (None, "u"), (None, "u")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in found) == [
        ("3", "3", 3), ("3", "3", 3), ("None", "3", 3), ("None", "None", 2), ("None", "None", 2)]
    assert sum(r["kept"] for r in found) == 2
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
