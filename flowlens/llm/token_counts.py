"""Count byte-pair tokens with finite-state transducers instead of merging every text.

Two machines do the work.  The splitter cuts text where the tokenizer's pattern

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?other|white space

cuts it.  Its state maps form a small set closed under composition, so each is a number: chunks of text
compose their maps side by side, a prefix scan joins the chunks, and no chunk waits for the one before.
The counter then reads the bytes of each piece; every transition says how many tokens it adds.  Its
states are compiled as text needs them and kept for later batches.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import types
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .shared import add_columns, flat_bytes, release_memory, text_column
from .words import steps_of, word_hashes

STEP_BYTES = 1 << 18            # text whose pieces are found at a time
CHUNK = 256                     # characters whose maps are composed one after another
MAX_STATES = 1 << 17            # compiled states kept by a worker; beyond it compilation starts afresh
MAX_PIECES = 1 << 21            # counted pieces remembered by a worker
MAX_PAIRS = 600_000             # neighbouring tokens remembered as apart or merging

# Character classes of the splitter.  'c' stands for s, t, m and d, which end a contraction at once.
CLASSES = ["end", "letter", "c", "r", "v", "l", "e", "digit", "space", "white", "'", "other"]
LETTERS = {"letter", "c", "r", "v", "l", "e"}
BLANKS = {"space", "white"}
# What the splitter has just read: the start, a run of one kind, a blank, an apostrophe that begins a piece,
# such an apostrophe with r, v or l, or a whole contraction.
STATES = ["start", "letters", "digits", "others", "space", "white", "'", "'r", "'v", "'l", "contraction"]
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def after(state: str, kind: str) -> str:
    """The splitter's next state."""
    if kind in LETTERS:
        if state == "'":
            return {"c": "contraction", "r": "'r", "v": "'v", "l": "'l"}.get(kind, "letters")
        return "contraction" if (state, kind) in {("'r", "e"), ("'v", "e"), ("'l", "l")} else "letters"
    if kind == "'":
        return "others" if state in {"space", "others", "'"} else "'"
    return {"end": "start", "digit": "digits", "other": "others"}.get(kind, kind)


def begins(state: str, kind: str, following: str) -> bool:
    """Whether a character of ``kind`` begins a piece."""
    if kind in BLANKS:      # a run of blanks leaves its last one to what follows
        return state not in BLANKS or following not in BLANKS | {"end"}
    if state == "space" or kind == "end":
        return False
    if kind in LETTERS:
        if state == "'":
            return not (kind == "c" or (kind, following) in {("r", "e"), ("v", "e"), ("l", "l")})
        return state not in {"letters", "'r", "'v", "'l"}
    return state != "digits" if kind == "digit" else state not in {"others", "'"}


class Splitter:
    """The pattern as a machine whose state maps are numbered."""

    def __init__(self) -> None:
        number = {s: k for k, s in enumerate(STATES)}
        single = [tuple(number[after(s, c)] for s in STATES) for c in CLASSES]
        maps = dict.fromkeys([tuple(range(len(STATES))), *single])
        todo = list(maps)
        while todo:
            one = todo.pop()
            for then in single:
                both = tuple(then[s] for s in one)
                if both not in maps:
                    maps[both] = None
                    todo.append(both)
        index = {m: k for k, m in enumerate(maps)}
        table = np.array(list(maps), np.uint8)
        self.size = len(maps)
        self.of_class = np.array([index[m] for m in single], np.uint16)
        self.join = np.array([[index[tuple(b[a].tolist())] for b in table] for a in table], np.uint16)
        self.from_start = table[:, 0]
        self.begins = np.array([[[begins(s, c, f) for f in CLASSES] for c in CLASSES] for s in STATES])
        kinds = np.full(0x110000, CLASSES.index("other"), np.uint8)
        for code in range(0x110000):
            major = unicodedata.category(chr(code))[0]
            if major in "LN":
                kinds[code] = CLASSES.index("letter" if major == "L" else "digit")
        kinds[WHITE_SPACE] = CLASSES.index("white")
        for letters, kind in (("stmd", "c"), ("r", "r"), ("v", "v"), ("l", "l"), ("e", "e"), (" ", "space"), ("'", "'")):
            kinds[[ord(x) for x in letters]] = CLASSES.index(kind)
        self.kinds = kinds

    def pieces(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Byte positions at which pieces begin; ``cuts`` are positions where a text begins."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.kinds[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        first = np.searchsorted(lead, cuts)
        first = np.unique(first[first < len(lead)])
        maps = self.of_class[kinds]
        maps[first] = self.join[self.of_class[0], maps[first]]
        prefix = self.scan(maps)
        before = np.concatenate(([0], self.from_start[prefix[:-1]]))
        before[first] = 0
        following = np.concatenate((kinds[1:], [0]))
        following[first[first > 0] - 1] = 0
        return lead[self.begins[before, kinds, following]]

    def scan(self, maps: np.ndarray) -> np.ndarray:
        """Composition of all maps up to each place."""
        chunks = -(-len(maps) // CHUNK)
        grid = np.zeros((CHUNK, chunks), np.uint16)        # map 0 changes nothing
        grid.T.flat[:len(maps)] = maps
        for k in range(1, CHUNK):
            grid[k] = self.join[grid[k - 1], grid[k]]
        whole, reach = grid[-1].copy(), 1
        while reach < chunks:
            whole[reach:] = self.join[whole[:-reach], whole[reach:]]
            reach *= 2
        grid[:, 1:] = self.join[whole[:-1], grid[:, 1:]]
        return grid.T.reshape(-1)[:len(maps)]


def token_bytes() -> dict[str, int]:
    """How vocabulary files write bytes: printable ones as themselves, the rest from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Counter:
    """Byte-pair merging as a transducer that says how many tokens each further byte adds.

    The last token of a text's first i bytes is the one token ending there that merging keeps apart from the
    last token before it.  So a state needs only the last tokens at those places where a longer token could
    still begin, with the token counts there relative to the newest place.

    A worker keeps over 100,000 states, so each is one byte string: the number of the last token at each place
    (-1: none, at the start; -2: no longer token begins here), the counts, and the bytes since the first place.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.tokens = {t: k for k, t in enumerate(t for t in self.tokens if self.merge(t) == [t])}
        self.texts = list(self.tokens)
        self.openings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.apart: dict[int, bool] = {}                   # a pair is one number, which takes the least memory
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.clear()

    def clear(self) -> None:
        start = array("i", (-1, 0)).tobytes()
        self.states, self.numbers = [start], {start: 0}
        self.room(1 << 16)

    def room(self, slots: int) -> None:
        """An empty hash table of transitions: most states have one or two, so a row of 256 for each would lie idle."""
        self.used, self.shift = 0, np.uint64(64 - slots.bit_length() + 1)
        self.steps = np.full(slots, -1, np.int64)          # state and byte as one number; -1: free
        self.next, self.adds = np.zeros(slots, np.int32), np.zeros(slots, np.int8)

    def slots(self, steps: np.ndarray) -> np.ndarray:
        """Where each transition lies, or the free slot where it would."""
        at = (steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        held = self.steps[at]
        going = np.flatnonzero((held != steps) & (held >= 0))
        while going.size:
            at[going] = (at[going] + 1) & (len(self.steps) - 1)
            held = self.steps[at[going]]
            going = going[(held != steps[going]) & (held >= 0)]
        return at

    def store(self, step: int, to: int, adds: int) -> None:
        if 4 * self.used > len(self.steps):
            full = self.steps >= 0
            old = zip(self.steps[full].tolist(), self.next[full].tolist(), self.adds[full].tolist())
            self.room(2 * len(self.steps))
            for one in old:
                self.store(*one)
        at = (step * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> int(self.shift)
        while self.steps[at] >= 0:
            at = (at + 1) % len(self.steps)
        self.steps[at], self.next[at], self.adds[at] = step, to, adds
        self.used += 1

    def merge(self, text: bytes) -> list[bytes]:
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, 1 << 40) for pair in zip(parts, parts[1:])]
            if (rank := min(ranks)) == 1 << 40:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        pair = left * len(self.tokens) + right
        if pair not in self.apart:
            if len(self.apart) >= MAX_PAIRS:
                self.apart.clear()
            left, right = self.texts[left], self.texts[right]
            self.apart[pair] = self.merge(left + right) == [left, right]
        return self.apart[pair]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``."""
        key = self.states[state]
        n = len(key) // 9 + 1                              # places: 8 bytes for each, and one between two
        numbers = array("i", key[:8 * n]).tolist()
        last, counts, tail = numbers[:n], numbers[n:], key[8 * n:] + bytes([byte])
        for k, token in enumerate(last):                   # tail[k:] is what follows place k
            if token > -2 and (new := self.tokens.get(tail[k:])) is not None and self.stay_apart(token, new):
                adds = counts[k] + 1
                break
        open_at = [k for k, token in enumerate(last) if token > -2 and tail[k:] in self.openings]
        first = open_at[0] if open_at else n
        last_now, counts_now = [-2] * (n - first) + [new], [0] * (n - first + 1)
        for k in open_at:
            last_now[k - first], counts_now[k - first] = last[k], counts[k] - adds
        key = array("i", last_now + counts_now).tobytes() + tail[first:]
        to = self.numbers.get(key)
        if to is None:
            to = self.numbers[key] = len(self.states)
            self.states.append(key)
        self.store(state << 8 | byte, to, adds)

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each byte range, all ranges read in step."""
        out = np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")   # longest first, so those still read are in front
        lengths = (ends - starts)[order]
        at, state, total = starts[order], np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for k in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -k, "left"))
            steps = state[:n] << 8 | data[at[:n] + k]
            slots = self.slots(steps)
            missing = self.steps[slots] < 0
            if missing.any():
                for step in np.unique(steps[missing]).tolist():
                    self.compile(step >> 8, step & 255)
                slots = self.slots(steps)
            total[:n] += self.adds[slots]
            state[:n] = self.next[slots]
        out[order] = total
        return out

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece; pieces met before are looked up."""
        hashes, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known[0]) > MAX_PIECES:
            self.known = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        keys, counts = self.known
        place = np.searchsorted(keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(keys)
        new[inside] = keys[place[inside]] != hashes[inside]
        own = np.zeros(len(hashes), np.int32)
        own[~new] = counts[place[~new]]
        if new.any():
            if len(self.states) > MAX_STATES:
                self.clear()
            own[new] = self.run(data, starts[first[new]], ends[first[new]])
            self.known = np.insert(keys, place[new], hashes[new]), np.insert(counts, place[new], own[new])
        return own[which]


class TokenCounter:
    """Both machines for one tokenizer file."""

    def __init__(self, content: bytes) -> None:
        file = json.loads(content)
        if file["model"]["type"] != "BPE" or file["pre_tokenizer"]["type"] != "ByteLevel" or file["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer can be compiled")
        code = token_bytes()
        as_bytes = lambda s: bytes(code[c] for c in s)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.counter = Counter([(as_bytes(a), as_bytes(b)) for a, b in merges])
        self.splitter = Splitter()
        added = sorted((t["content"].encode() for t in file["added_tokens"]), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text in ``data``."""
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64)
        whole = np.zeros(0, np.int64)
        if self.added:      # each added token's string is one token, and what surrounds it is cut there
            whole = np.array([m.span() for m in self.added.finditer(data.tobytes())], np.int64).reshape(-1, 2)
            whole = whole[np.searchsorted(bounds, whole[:, 0], "right") == np.searchsorted(bounds, whole[:, 1] - 1, "right")]
        starts = self.splitter.pieces(data, np.concatenate((bounds[:-1], whole.ravel())))
        if len(whole):
            inside = np.searchsorted(whole[:, 0], starts, "right") - 1
            inside = (inside >= 0) & (starts < whole[inside, 1])
            edge = np.isin(starts, whole[:, 0])
            starts, edge = starts[~inside | edge], edge[~inside | edge]
        ends = np.append(starts[1:], len(data))
        tokens = self.counter.count(data, starts, ends)
        if len(whole):
            tokens[edge] = 1
        sums = np.concatenate(([0], np.cumsum(tokens, dtype=np.int64)))
        return np.diff(sums[np.searchsorted(starts, bounds)])


def loaded(content: bytes) -> TokenCounter:
    """The compiled tokenizer of this worker process, kept from task to task."""
    store = sys.modules.setdefault("_compiled_tokenizers", types.ModuleType("_compiled_tokenizers")).__dict__
    key = hashlib.sha256(content).hexdigest()
    if key not in store:
        store[key] = TokenCounter(content)
        release_memory()
    return store[key]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole ``text``.

    ``tokenizer`` is a byte-level BPE file in the format of the tokenizers library; by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Only the submitting process reads it.  Counts equal
    the library's without begin, end or padding tokens; strings of added tokens count as these tokens.
    Null texts count as empty.  Input columns with the new names are replaced; ``keep`` restricts the others.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        machine = loaded(content.value)
        data, bounds = flat_bytes(text_column(batch))
        counts = [machine.counts(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in steps_of(bounds, STEP_BYTES)]
        yield 0, len(batch), [pa.array(np.diff(bounds)), pa.array(np.concatenate(counts))]
        release_memory()

    return add_columns(docs, "n_bytes long, n_tokens long", make, keep)
