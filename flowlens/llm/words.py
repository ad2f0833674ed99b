"""Words of many texts at once, as 64-bit fingerprints computed on whole byte buffers.

Word separators are ASCII characters, so words can be cut on UTF-8 bytes.  A word's
fingerprint depends on its bytes only; a run of words is fingerprinted from its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .shared import flat_bytes

STEP_BYTES = 1 << 20            # bytes handled at a time; a longer text makes its own step
BASE = 0x9E3779B97F4A7C15       # odd, so it has an inverse modulo 2**64
WORD_BASE = 0xD6E8FEB86659FD93
SECOND_BASE = 0xC2B2AE3D27D4EB4F

WHITE = np.zeros(256, bool)     # space and the controls 0x09-0x0D
WHITE[[0x20, *range(0x09, 0x0E)]] = True

NOT_WORD = np.zeros(256, bool)  # every ASCII character that is neither digit nor lower-case letter
NOT_WORD[:128] = True
NOT_WORD[0x30:0x3A] = NOT_WORD[0x61:0x7B] = False

SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int, memo: dict = {}) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; at least ``n`` of them."""
    if base not in memo or len(memo[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        memo[base] = np.multiply.accumulate(steps)
    return memo[base]


def run_hashes(values: np.ndarray, lengths: int, base: int = WORD_BASE) -> np.ndarray:
    """Fingerprint of every run of ``lengths`` consecutive values."""
    n = len(values) - lengths + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(lengths):
        total = total * np.uint64(base) + values[k:k + n]
    return mix(total + np.uint64(lengths))


@dataclass
class Words:
    """Words of some consecutive rows of a batch."""

    first_row: int          # row of the batch that text 0 is
    data: np.ndarray        # bytes of these texts
    bounds: np.ndarray      # where each text starts and ends in ``data``
    starts: np.ndarray      # where each word starts in ``data``
    ends: np.ndarray
    hashes: np.ndarray      # fingerprint of each word
    of_text: np.ndarray     # index of each text's first word, and the end

    def texts(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.of_text))

    def runs(self, length: int, base: int = WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
        """(fingerprints, usable): the run of ``length`` words from each word on, and if its text has it all."""
        hashes = run_hashes(self.hashes, length, base)
        left = np.repeat(self.of_text[1:], np.diff(self.of_text)) - np.arange(len(self.hashes))
        return hashes, left[:len(hashes)] >= length


def steps_of(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, to
        at = to


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges, from prefix sums taken over pieces of whole words."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP_BYTES, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        scale = powers(BASE, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * scale[:high - low], out=sums[1:])
        inverse = powers(pow(BASE, -1, 1 << 64), high - low + 1)
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


def words_of(texts: pa.Array, separators: np.ndarray = WHITE, letters: np.ndarray = SAME) -> Iterator[Words]:
    """Cut every text into words; ``letters`` maps bytes first (LOWER lower-cases A-Z)."""
    everything, all_bounds = flat_bytes(texts)
    for first, last in steps_of(all_bounds, STEP_BYTES):
        data = letters[everything[all_bounds[first]:all_bounds[last]]]
        bounds = all_bounds[first:last + 1] - all_bounds[first]
        n = len(data)
        inside = ~separators[data]
        cut = np.zeros(n + 1, bool)     # a text begins or ends here
        cut[bounds] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        yield Words(first, data, bounds, starts, ends, word_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` from one of ``starts``."""
    change = np.zeros(n + length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:n] > 0


def run_hashes_at(values: np.ndarray, at: np.ndarray, length: int, base: int) -> np.ndarray:
    """``run_hashes`` at chosen positions only."""
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * np.uint64(base) + values[at + k]
    return mix(total + np.uint64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:]) if len(out) > reach else out[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest and len(out) > rest else out[:0] if rest else out
