"""Cutting batches of texts into words or tokenizer pieces with numpy, for operators that run in
Arrow batches on the executors.

A block of texts becomes one array of code points. Character classes give the piece starts, and a
polynomial hash over running sums gives every piece a 64-bit key, so only pieces not met before need
any per-piece work. Memory is a fixed multiple of the block, which holds ``BLOCK`` code points or one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

BLOCK = 1 << 20
LETTER, NUMBER, SPACE, OTHER = range(4)

_BASE = 0x9E3779B97F4A7C15
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            table[ord(every[m.start()]):ord(every[m.end() - 1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


@cache
def _values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_BASE))


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        base = 0xD1342543DE82EF95
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            t = np.full(max(n, BLOCK + 1), b, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers[:] = tables
    return _powers


@dataclass
class Pieces:
    """Pieces of a block of texts: code points, piece limits, piece keys and each text's first piece."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    rows: np.ndarray  # one more entry than texts

    def text(self, i: int) -> str:
        return self.codes[self.starts[i]:self.ends[i]].tobytes().decode("utf-32-le")

    def texts(self, which: np.ndarray) -> list[str]:
        """The pieces with these numbers. The block is decoded once, as that costs less than decoding every piece."""
        block = self.codes.tobytes().decode("utf-32-le")
        return [block[start:end] for start, end in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def _pieces(codes: np.ndarray, row_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_values()[codes] * powers[:len(codes)], out=sums[1:])
    keys = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Pieces(codes, starts, ends, keys, np.searchsorted(starts, row_starts))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def words(texts: list[str]) -> Pieces:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    codes, rows = _codes(texts)
    codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = rows[(rows > 0) & (rows < len(codes))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    return _pieces(codes, rows, np.flatnonzero(first), np.flatnonzero(last) + 1)


def split(texts: list[str], join_space: bool = True) -> Pieces:
    """Tokenizer pieces: contractions, then runs of letters, numbers, other signs and white space.

    With ``join_space`` a blank joins the run after it and all characters lie in some piece, as byte-level
    tokenizers have it. Without, white space is dropped and every number character is a piece."""
    codes, rows = _codes(texts)
    n = len(codes)
    kind = _classes()[codes]
    start = np.ones(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    row_start = np.zeros(n + 1, bool)
    row_start[rows] = True
    start |= row_start
    if join_space:
        # The last white space before a run leaves its own run; a plain blank joins the next run.
        turn = np.flatnonzero(start[1:n] & ~row_start[1:n] & (kind[:-1] == SPACE)) + 1
        start[turn - 1] = True
        start[turn[codes[turn - 1] == 32]] = False
    else:
        start[:n] |= kind == NUMBER
    # An apostrophe that begins a piece takes a contraction's letters with it.
    quotes = np.flatnonzero((codes == 39) & start[:n])
    limit = rows[np.searchsorted(rows, quotes, side="right")] if len(quotes) else quotes
    for ending in _CONTRACTIONS:
        at = quotes[quotes + len(ending) < limit]
        for i, c in enumerate(ending, 1):
            at = at[codes[at + i] == ord(c)]
        start[at + 1] = False
        start[at + len(ending) + 1] = True
    bounds = np.flatnonzero(start)
    starts, ends = bounds[:-1], bounds[1:]
    if not join_space:
        keep = kind[starts] != SPACE if n else np.zeros(0, bool)
        starts, ends = starts[keep], ends[keep]
    return _pieces(codes, rows, starts, ends)


def blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``BLOCK`` code points; null counts as empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > BLOCK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of each stretch, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class PieceMemory:
    """Values (arrays of numbers) of pieces, computed by ``encode`` once per distinct piece.

    ``encode`` takes a list of strings and returns all their values in a row and the count of each. The
    memory is emptied when it holds ``limit`` pieces, so it stays bounded whatever the corpus."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool: np.ndarray | None = None

    def look_up(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All values of the block's pieces in text order, and how many each piece has."""
        keys, first, where = np.unique(pieces.keys, return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self._clear()
        known = self.known
        listed = keys.tolist()
        new = [i for i, k in enumerate(listed) if k not in known]
        if new or self.pool is None:
            values, lengths = self.encode(pieces.texts(first[new]) if new else [])
            base = 0 if self.pool is None else len(self.pool)
            self.starts = np.concatenate([self.starts, base + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = values if self.pool is None else np.concatenate([self.pool, values])
            known.update(zip((listed[i] for i in new), range(len(known), len(known) + len(new))))
        slots = np.fromiter(map(known.__getitem__, listed), np.int64, len(listed))[where]
        lengths = self.lengths[slots]
        return self.pool[ragged(self.starts[slots], lengths)], lengths
