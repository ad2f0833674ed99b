"""Pack documents into token sequences of fixed length, best fit first, keeping relatives apart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import arrow_batches, shared_table

GROUP_ROWS = 20_000             # documents that one task packs together
PACKED = "doc_id long, piece int, first_token long, n_tokens long, sequence long, offset int"


class Bins:
    """Open sequences ordered by the room they have left, each with a bitmap of the sources and clusters in it."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.rooms: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]    # room -> bitmap -> bins
        self.in_use = 0             # bit r is set if a bin has room r
        self.count = 0

    def put(self, size: int, marks: int) -> tuple[int, int]:
        """Place ``size`` tokens in the tightest bin without any of ``marks``; (bin, offset)."""
        room, left = size, self.in_use >> size
        while left:
            step = (left & -left).bit_length() - 1
            room += step
            held = next((m for m in self.rooms[room] if not m & marks), None)
            if held is not None:
                bins = self.rooms[room][held]
                number = bins.pop()
                if not bins:
                    del self.rooms[room][held]
                    if not self.rooms[room]:
                        self.in_use &= ~(1 << room)
                break
            left >>= step + 1
            room += 1
        else:
            number, room, held = self.count, self.capacity, 0
            self.count += 1
        self.rooms[room - size].setdefault(held | marks, []).append(number)
        self.in_use |= 1 << (room - size)
        return number, self.capacity - room


def pack(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, first_token, n_tokens, sequence and offset.

    ``docs`` has doc_id, n_tokens, source and cluster (documents that are copies of each other).  A document
    longer than ``capacity`` fills sequences of its own; what is left over, and shorter documents, go longest
    first into the sequence that they fill best, among those that hold neither the same source nor the same
    cluster.  Groups of about ``GROUP_ROWS`` documents, dealt by a hash, are packed independently.

    Documents without tokens (or with null n_tokens) have one row without a sequence.  A null source or
    cluster conflicts with nothing.  Repeated rows are packed each for itself.
    """
    with arrow_batches(docs.sparkSession):
        docs = shared_table(docs.select("doc_id", "n_tokens", "source", "cluster"), "sizes")     # token counts are dear
    groups = -(-docs.count() // GROUP_ROWS) or 1

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "n_tokens"], kind="stable")
        marks = [0] * len(rows)
        width = 0
        for name in ("source", "cluster"):
            codes, values = pd.factorize(rows[name])
            shared = pd.Series(codes).map(pd.Series(codes).value_counts()).to_numpy() > 1     # others can't conflict
            renamed, seen = pd.factorize(pd.Series(codes).where(shared & (codes >= 0)))
            marks = [m | (1 << (width + int(c)) if c >= 0 else 0) for m, c in zip(marks, renamed, strict=True)]
            width += len(seen)
        group = int(rows["packing_group"].iloc[0])
        ids, sizes = rows["doc_id"].tolist(), [int(n) for n in rows["n_tokens"].fillna(0)]
        bins, out = Bins(capacity), []
        name = lambda number: group << 32 | number
        for k, size in enumerate(sizes):
            if not size:
                out.append((ids[k], 0, 0, 0, None, None))
            for piece in range(size // capacity):
                out.append((ids[k], piece, piece * capacity, capacity, name(bins.count), 0))
                bins.count += 1
        for k in sorted(range(len(sizes)), key=lambda k: -(sizes[k] % capacity)):
            if rest := sizes[k] % capacity:
                number, offset = bins.put(rest, marks[k])
                whole = sizes[k] // capacity
                out.append((ids[k], whole, whole * capacity, rest, name(number), offset))
        columns = ["doc_id", "piece", "first_token", "n_tokens", "sequence", "offset"]
        return pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64", "sequence": "Int64", "offset": "Int32"})

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", "source", "cluster",
                        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)).alias("packing_group"))
    return dealt.groupBy("packing_group").applyInPandas(one, PACKED)
