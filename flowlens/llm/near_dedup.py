"""Groups of near-duplicate documents by one-permutation MinHash.

One hash per shingle fills 128 bins; an empty bin borrows from a bin that a fixed random sequence names.
Documents that agree on all four bins of a band share a bucket.  In a bucket only star-shaped candidates
are made, one for each document: with the bucket's first one, so pairs grow with documents, not with
their square.  A bit map of each set gives a lower bound on what two sets don't share, so most pairs below
the similarity are never made; full shingle sets confirm the others.  Where groups share a bucket but aren't linked
yet, a second round tries each document with its two most similar members of other groups, and a last one tries
every pair left that may be similar enough.  The members of a crowded bucket are dealt into slices: the first round
looks inside each slice, the others compare slice with slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, join_groups
from .shared import add_columns, arrow_batches, release_memory, shared_table, small_side, text_column
from .words import LOWER, WORD_BASE, Words, mix, run_hashes_at, words_of

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
PARITY_BITS = 1024
STEP_PAIRS = 200_000            # pairs held before they are passed on
SLICE = 1024                    # members of a bucket compared side by side; more are dealt into slices
DONORS = (mix(np.arange(BINS * 4096, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64).reshape(4096, BINS)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints, bounds): each text's distinct runs of ``length`` words in order; a shorter text is one run."""
    n = np.diff(words.of_text)
    text = words.texts()
    at = np.arange(max(0, len(text) - length + 1))
    at = at[text[at] == text[at + length - 1]]
    found, owner = [run_hashes_at(words.hashes, at, length, WORD_BASE)], [text[at]]
    for short in range(1, length):
        texts = np.flatnonzero(n == short)
        found.append(run_hashes_at(words.hashes, words.of_text[texts], short, WORD_BASE))
        owner.append(texts)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[:len(hashes)]
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least fingerprint in each bin, one row per text with shingles; the others' rows stay zero."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    least = np.concatenate(([True], (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])))[:len(hashes)]
    out = np.zeros((len(bounds) - 1, BINS), np.uint64)
    full = np.zeros(out.shape, bool)
    out[owner[least], bins[least]] = hashes[least]
    full[owner[least], bins[least]] = True
    row, column = np.nonzero(~full & (np.diff(bounds) > 0)[:, None])
    for donors in DONORS:
        if not len(row):
            break
        donor = donors[column]
        found = full[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return out


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One bit map per text: each fingerprint flips one bit, so two maps differ in no more bits than the sets do."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    bit = (mix(hashes) % np.uint64(PARITY_BITS)).astype(np.int64)
    out = np.zeros((texts, PARITY_BITS), bool)
    for first in range(0, texts, 1024):
        a, b = bounds[first], bounds[min(first + 1024, texts)]
        flips = np.bincount((owner[a:b] - first) * PARITY_BITS + bit[a:b], minlength=min(1024, texts - first) * PARITY_BITS)
        out[first:first + 1024] = (flips % 2).astype(bool).reshape(-1, PARITY_BITS)
    return np.packbits(out, axis=1)


def sketch(docs: DataFrame, length: int) -> DataFrame:
    """Per document: shingle count, a fingerprint of the whole set, band keys, one byte of each bin, and the bit map."""
    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        for words in words_of(text_column(batch), letters=LOWER):
            hashes, bounds = shingles(words, length)
            n = np.diff(bounds)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt))))) for salt in (1, 2)]
            one, two = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            bins = signatures(hashes, bounds)
            bands = np.zeros((len(n), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(WORD_BASE) + bins[:, k::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield words.first_row, words.first_row + len(n), [
                pa.array(n), pa.array(one), pa.array(two),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in (bins >> np.uint64(20)).astype(np.uint8)], pa.binary()),
                pa.array([row.tobytes() for row in parities(hashes, bounds)], pa.binary())]

    return add_columns(docs, "n_shingles long, set_one long, set_two long, bands array<long>, bins binary, parity binary", make, ["doc_id"])


def blocks(members: DataFrame) -> DataFrame:
    """``members`` with ``block`` and ``side``: members of different components in a bucket meet in some block.

    A crowded bucket's slices meet two by two, one as side 1 and the other as side 2; where a slice meets itself,
    and in other buckets, the side is 0.  A component of more than ``SLICE`` members has slices of its own, which
    don't meet each other.
    """
    few = members.where(f"size <= {SLICE}").withColumns({"block": F.lit(0).cast("long"), "side": F.lit(0)})
    many = members.where(f"size > {SLICE}")
    if many.isEmpty():
        return few
    counts = shared_table(many.groupBy("bucket", "component").agg(F.count("*").alias("n")), "counts")
    large = counts.where(f"n > {SLICE}").withColumn("owner", F.col("component"))
    rest = counts.where(f"n <= {SLICE}").groupBy("bucket").agg(F.sum("n").alias("rest"))
    number = F.expr(f"pmod(xxhash64(doc_id, bucket), ceil(coalesce(n, rest) / {SLICE}))")
    dealt = (many.join(small_side(large), ["bucket", "component"], "left").join(small_side(rest), "bucket", "left")
             .withColumn("slice", F.concat_ws(":", "owner", number)).drop("n", "rest"))
    slices = shared_table(dealt.groupBy("bucket").agg(F.collect_set(F.struct("slice", "owner")).alias("slices")), "slices")
    met = dealt.join(small_side(slices), "bucket").withColumn(
        "other", F.explode(F.expr("filter(slices, x -> x.owner is null or owner is null or x.owner <> owner).slice")))
    return few.unionByName(met.withColumns({
        "block": F.xxhash64(F.least("slice", "other"), F.greatest("slice", "other")),
        "side": F.when(F.col("slice") == F.col("other"), 0).when(F.col("slice") < F.col("other"), 1).otherwise(2),
    }).select(few.columns))


def candidates(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a, b) worth confirming among ``members`` (bucket, block, doc_id, component, n_shingles, bins,
    parity, side), and a row with only ``bucket`` for each bucket that holds more of them.

    Turn 0 links to the first member of a bucket, or to the most similar one where the first is too different;
    turn 1 to the two most similar ones, turn 2 to all.  Members of one component aren't paired.
    """
    similarity = percent / 100
    most = (1, 2, None)[turn]

    def pairs(part: list[np.ndarray]) -> tuple[np.ndarray, bool]:
        """Pairs of ids, and whether some member has more partners than this turn tries."""
        side = part[-1]
        ids, group, n, bins, parity = (x[side != 2] for x in part[:-1])
        ids_to, group_to, n_to, bins_to, parity_to = (x[side != 1] for x in part[:-1])
        alike = np.empty((len(ids), len(ids_to)), np.float32)
        for k in range(0, len(ids), 64):
            alike[k:k + 64] = (bins[k:k + 64, None] == bins_to[None]).mean(2, dtype=np.float32)
            apart = np.bitwise_count(parity[k:k + 64, None] ^ parity_to[None]).sum(2, dtype=np.int64)
            alike[k:k + 64][(100 + percent) * apart > (100 - percent) * (n[k:k + 64, None] + n_to[None])] = -1
        # an estimate from few shingles is rough: allow four standard deviations
        least, least_to = (similarity - 4 * np.sqrt(similarity * (1 - similarity) / np.clip(x, 1, BINS)) for x in (n, n_to))
        alike[(group[:, None] == group_to[None]) | (alike < np.minimum(least[:, None], least_to[None]))] = -1
        if turn == 0:
            first = int(np.argmin(ids_to))
            others = np.where(alike[:, first] < 0, alike.argmax(1), first)[:, None]
        else:
            others = np.argsort(-alike, 1, kind="stable")[:, :most]
        row, k = np.nonzero(np.take_along_axis(alike, others, 1) >= 0)
        both = np.sort(np.stack([ids[row], ids_to[others[row, k]]], 1), 1)
        return both, most is not None and bool(((alike >= 0).sum(1) > most).any())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            bucket, block, ids, group, n, side = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 2, 3, 4, 7))
            bins = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8).reshape(-1, BINS)
            parity = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
            now = [bucket, block, ids, group, n, bins, parity, side]
            held = [np.concatenate(x) for x in zip(held, now, strict=True)] if held else now
            change = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])) + 1
            if len(change):
                yield from emit(held, np.concatenate(([0], change)))
                held = [x[change[-1]:] for x in held]
        if held:
            yield from emit(held, np.array([0, len(held[0])]))
        held = batch = None
        release_memory()

    def emit(held: list, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, unfinished, size = [], [], 0
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                both, more = pairs([x[a:b] for x in held[2:]])
                found.append(both)
                size += len(both)
                if more:
                    unfinished.append(held[0][a])
            if found and (size > STEP_PAIRS or b == cuts[-1]):
                both = np.unique(np.concatenate(found), axis=0)
                none = pa.nulls(len(unfinished), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([pa.array(both[:, 1]), none]), pa.concat_arrays([pa.array(both[:, 0]), none]),
                    pa.concat_arrays([pa.nulls(len(both), pa.int64()), pa.array(unfinished, pa.int64())])], names=["a", "b", "bucket"])
                found, unfinished, size = [], [], 0

    return (members.select("bucket", "block", "doc_id", "component", "n_shingles", "bins", "parity", "side")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block")
            .mapInArrow(run, "a long, b long, bucket long").distinct())


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    wanted = small_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(wanted, "doc_id", "left_semi")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                left, right = ([s for w in words_of(text_column(part, name), letters=LOWER)
                                for s in split(*shingles(w, length))] for name in ("text_a", "text_b"))
                same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                good = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(same, left, right, strict=True)]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(good)) for c in (part["a"], part["b"])], names=["a", "b"])
        release_memory()

    def split(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Words are separated by ASCII white space, A-Z lower-cased.  A document's set holds its distinct runs of
    ``shingle_words`` words, or all its words as one run if it has fewer.  Documents are linked if their sets
    share at least ``percent`` of their union; a component is named by its smallest doc_id, which is ``kept``.

    Null and empty texts are linked with nothing.  Rows without a doc_id aren't compared: component_id is null
    and they are kept.  Rows that repeat a doc_id share its component.  Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with arrow_batches(docs.sparkSession):
        sketches = shared_table(sketch(docs, shingle_words), "sketches")
    whole = ["set_one", "set_two", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = shared_table(usable.groupBy(*whole).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    copies = small_side(classes.where("copies > 1"))       # equal sets: the first stands for all
    single = usable.join(copies.select(*whole, "first"), whole, "left").where("first is null or first = doc_id").drop("first")
    rows = single.select("doc_id", "n_shingles", "bins", "parity", F.explode("bands").alias("bucket"))

    bare = rows.select("bucket", "doc_id")
    crowded = shared_table(bare.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = shared_table(rows.join(small_side(crowded), "bucket").select(
        "bucket", "size", "doc_id", "n_shingles", "bins", "parity"), "members")
    tried = groups = None
    now = members.withColumns({"component": F.col("doc_id"), "side": F.lit(0),
                               "block": F.expr(f"pmod(xxhash64(doc_id, bucket), ceil(size / {SLICE}))")})
    turn = 0
    while True:
        found = shared_table(candidates(now, percent, turn), "candidates")
        pairs = found.where("bucket is null").select("a", "b")
        if tried is not None:
            pairs = shared_table(pairs.join(small_side(tried), ["a", "b"], "left_anti"), "pairs")
        with arrow_batches(docs.sparkSession):
            new = shared_table(confirmed(pairs, docs, shingle_words, percent), "confirmed")
        if not new.isEmpty():
            groups = shared_table(components(new) if groups is None else join_groups(groups, new), "groups")
        unfinished = found.where("bucket is not null").select("bucket")
        if turn == 0:           # members of different slices haven't met yet
            unfinished = unfinished.union(crowded.where(f"size > {SLICE}").select("bucket")).distinct()
        if unfinished.isEmpty():
            break
        now = members.join(small_side(unfinished), "bucket", "left_semi").withColumn("component", F.col("doc_id"))
        if groups is not None:
            now = now.drop("component").join(small_side(groups.withColumnRenamed("node", "doc_id")), "doc_id", "left").withColumn(
                "component", F.coalesce("component", "doc_id"))
        mixed = now.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        now = shared_table(now.join(small_side(mixed.select("bucket")), "bucket", "left_semi"), "unfinished")
        if now.isEmpty():
            break
        now = blocks(now)
        tried = pairs if tried is None else tried.union(pairs)
        turn += 1
    named = classes.withColumn("component", F.col("first")) if groups is None else classes.join(
        small_side(groups.withColumnRenamed("node", "first")), "first", "left").withColumn(
            "component", F.coalesce("component", "first"))
    named = small_side(named.where("copies > 1 or component <> first").select(*whole, "component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(named, whole, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
