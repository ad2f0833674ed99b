"""Find passages of benchmark items in training documents by winnowed fingerprints.

Every ``window`` consecutive words have a seed: the smallest fingerprint among their runs of
``SEED_WORDS`` words.  Equal windows have equal seeds, so looking up seeds finds every shared
window; each hit is then confirmed on the whole window and grown to the words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import add_columns, text_column
from .words import LOWER, NOT_WORD, SECOND_BASE, WORD_BASE, Words, covered, run_hashes_at, sliding_min, words_of

SEED_WORDS = 5
BLOCK_BYTES = 8 << 20       # benchmark text looked for in one pass; more text takes more passes
SPANS = "array<struct<first_word: int, last_word: int>>"


class Passages:
    """Windows of one block of benchmark items, by length in words."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        found: dict[int, list] = {}
        for w in words_of(pa.array(texts, pa.large_string()).fill_null(""), NOT_WORD, LOWER):
            for k, n in enumerate(np.diff(w.of_text)):
                if n:
                    length = min(int(n), window)
                    at = np.arange(w.of_text[k], w.of_text[k + 1] - length + 1)
                    found.setdefault(length, []).append((
                        run_hashes_at(w.hashes, at, length, WORD_BASE), run_hashes_at(w.hashes, at, length, SECOND_BASE),
                        np.full(len(at), w.first_row + k), self.seeds(w.hashes[at[0]:at[-1] + length], length)))
        self.window = window
        self.ids = np.array(ids, object)
        self.by_length = {}
        for length, parts in found.items():
            first, second, item, seeds = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(first, kind="stable")
            self.by_length[length] = first[order], second[order], item[order], np.unique(seeds)

    @staticmethod
    def seeds(hashes: np.ndarray, length: int) -> np.ndarray:
        """The seed of every window of ``length`` words."""
        short = min(SEED_WORDS, length)
        runs = run_hashes_at(hashes, np.arange(max(0, len(hashes) - short + 1)), short, WORD_BASE)
        return sliding_min(runs, length - short + 1)

    def hits(self, words: Words) -> dict[int, tuple[list, list[str]]]:
        """For each text with a shared passage: its spans of hit words, and the items found."""
        text_of = words.texts()
        hit = np.zeros(len(words.hashes), bool)
        items: dict[int, set] = {}
        for length, (first, second, item, seeds) in self.by_length.items():
            own = self.seeds(words.hashes, length)
            at = np.flatnonzero(np.isin(own, seeds))
            at = at[text_of[at] == text_of[at + length - 1]]
            keys = run_hashes_at(words.hashes, at, length, WORD_BASE)
            low, high = np.searchsorted(first, keys), np.searchsorted(first, keys, "right")
            at, keys, low, high = (x[high > low] for x in (at, keys, low, high))
            if not len(at):
                continue
            same = second[low] == run_hashes_at(words.hashes, at, length, SECOND_BASE)
            at, low, high = at[same], low[same], high[same]
            hit |= covered(at, length, len(hit))
            for text, a, b in np.unique(np.stack([text_of[at], low, high], 1), axis=0):
                items.setdefault(int(text), set()).update(item[a:b].tolist())
        out = {}
        for text, found in items.items():
            a, b = words.of_text[text], words.of_text[text + 1]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0]))))
            spans = [{"first_word": int(x), "last_word": int(y) - 1} for x, y in edges.reshape(-1, 2)]
            out[text] = spans, sorted({self.ids[i] for i in found})
        return out


def merge_spans(spans: list[dict]) -> list[dict]:
    """Union of word spans, in order."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first_word"]):
        if out and s["first_word"] <= out[-1]["last_word"] + 1:
            out[-1]["last_word"] = max(out[-1]["last_word"], s["last_word"])
        else:
            out.append(dict(s))
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to documents that hold benchmark passages.

    Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.  A passage is ``window``
    consecutive words of an item, or the whole of a shorter item.  ``hit_spans`` lists the covered words
    (0-based, inclusive), ``hit_items`` the ids, as text in order, of the items found.

    Null texts and items without words have no passages; items with null ids are named ''.  Copies of an item
    count by id.  Input columns with the new names are replaced; ``keep`` restricts the others.

    The benchmark is looked up in blocks of bounded size, so a large one costs passes, not memory.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = Passages([r["id"] for r in rows], [r["text"] for r in rows], window)
        last = block == blocks - 1
        out = _one_pass(out, passages, earlier=block > 0, keep=keep if last or keep is None else
                        list(dict.fromkeys([*keep, "text"])) + ["hit_spans", "hit_items"] * (block > 0))
    return out


def _one_pass(docs: DataFrame, passages: Passages, earlier: bool, keep: list[str] | None) -> DataFrame:
    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        for words in words_of(text_column(batch), NOT_WORD, LOWER):
            n = len(words.bounds) - 1
            found = passages.hits(words)
            if earlier:
                for name, place in (("hit_spans", 0), ("hit_items", 1)):
                    column = batch.column(batch.schema.get_field_index(name)).slice(words.first_row, n).to_pylist()
                    for k, old in enumerate(column):
                        if old:
                            both = found.get(k, ([], []))
                            new = merge_spans(old + both[0]) if place == 0 else sorted({*old, *both[1]})
                            found[k] = (new, both[1]) if place == 0 else (both[0], new)
            none = ([], [])
            yield words.first_row, words.first_row + n, [
                pa.array(np.diff(words.of_text), pa.int64()),
                pa.array([found.get(k, none)[0] for k in range(n)],
                         pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32())]))),
                pa.array([found.get(k, none)[1] for k in range(n)], pa.list_(pa.string()))]

    return add_columns(docs, f"n_words long, hit_spans {SPANS}, hit_items array<string>", make, keep)


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (hit words) and ``contaminated`` (at least one word in twenty is hit) to passages found."""
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
