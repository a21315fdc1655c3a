"""Byte-level BPE encoding and decoding by a rank table.

A piece of text starts as single bytes; the adjacent pair whose merged bytes have the lowest rank is
merged, the leftmost on ties, until no pair has a rank. A segment tree over the byte positions keeps the
leftmost lowest pair at its root; a merge changes three leaves (the pair's, its left neighbour's and the
swallowed one's) and their paths to the root, so a piece of n bytes costs O(n log n). Pieces of similar
length are merged together, one row of the arrays each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import PieceMemory, blocks, ragged, split
from salesgrid.llm.workers import map_batches

_CELLS = 1 << 21  # positions merged together at most, or one piece


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = np.int64(1 << 62)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        ordered = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            ordered[rank] = token
        self.sizes = np.array([len(t) for t in ordered], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree value of a pair: its rank, then its position, in one number; ``none`` without a rank."""
        wanted = (left << 32) | right
        i = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[i] == wanted) & (right >= 0), self.merged[i] * width + at, self.none)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        places = np.arange(width)
        alive = places < sizes[:, None]
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width][alive] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (count, 1))  # where the next live token starts
        before = after - 2
        tree = np.full((count, 2 * width), self.none, np.int64)
        tree[:, width:] = np.where(alive, self._leaf(ids[:, :-1], ids[:, 1:], places, width), self.none)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < self.none)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following = after[rows, gone]
            ids[rows, at] = rank
            after[rows, at] = following
            alive[rows, gone] = False
            inner = following < width
            before[rows[inner], following[inner]] = at[inner]
            put(rows, gone, self.none)
            put(rows, at, self._leaf(rank, ids[rows, following], at, width))
            previous = before[rows, at]
            has = previous >= 0
            r, p = rows[has], previous[has]
            put(r, p, self._leaf(ids[r, p], rank[has], p, width))
            rows = rows[tree[rows, 1] < self.none]
        return ids[:, :width][alive], alive.sum(axis=1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of each piece's ids. A piece that is itself a
        token stays whole."""
        raw = [p.encode() for p in pieces]
        lengths = np.zeros(len(raw), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []  # piece of each id, id
        whole = [i for i, p in enumerate(raw) if p in self.ranks]
        lengths[whole] = 1
        parts.append((np.array(whole, np.int64), np.array([self.ranks[raw[i]] for i in whole], np.int64)))
        groups: dict[int, list[int]] = {}
        for i, p in enumerate(raw):
            if not lengths[i] and p:
                groups.setdefault(1 << (len(p) - 1).bit_length(), []).append(i)
        for width, members in groups.items():
            step = max(1, _CELLS // width)
            for k in range(0, len(members), step):
                some = np.array(members[k:k + step])
                ids, counts = self._merge([raw[i] for i in some], width)
                lengths[some] = counts
                parts.append((np.repeat(some, counts), ids))
        owner = np.concatenate([p[0] for p in parts])
        return np.concatenate([p[1] for p in parts])[np.argsort(owner, kind="stable")].astype(np.uint32), lengths

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The ids' bytes in a row."""
        return self.all_bytes[ragged(self.offsets[ids], self.sizes[ids])]


@lru_cache(maxsize=2)
def read_ranks(content: bytes) -> ByteBpe:
    """The encoder of a rank file: a line per token, its bytes in base64 and its rank."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A column of byte strings that lie in a row in ``data``; lengths in bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids) for every row of (doc_id, text): token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; texts are encoded whole, without special tokens. ``ranks`` is the
    content of a rank file, of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = PieceMemory(read_ranks(shared.value).encode_pieces)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1).to_pylist()):
                pieces = split(texts)
                ids, per_piece = memory.look_up(pieces)
                ends = np.concatenate([[0], np.cumsum(per_piece)])[pieces.rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), binary_column(ids, 4 * np.diff(ends))], ["doc_id", "ids"])
                done += len(texts)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of each row stand for, to rows of (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_ranks(shared.value)
        for batch in batches:
            rows = [np.frombuffer(x, np.uint32) for x in batch.column(1).to_pylist()]
            decoded = pa.array([bpe.decode(ids).tobytes() for ids in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id bigint, ids binary, decoded binary")
