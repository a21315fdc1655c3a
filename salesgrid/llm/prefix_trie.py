"""What conversations share from their start: every common beginning as a node of a trie, with its savings.

Conversations are sorted by the digests of their turns and cut into shards. A shard's trie is a string of
balanced parentheses. Minima of its excess over blocks of 1, 2, 4, ... places find where a parenthesis closes, and
so delimit subtrees; counts of pairs without anything inside give leaves, and running sums give members and
savings. Only the nodes on a shard's first and last path, its spines, can lie in other shards too: their numbers are
put right for what an earlier shard has counted already, and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.stored import stored
from salesgrid.llm.text_pieces import ragged
from salesgrid.llm.workers import map_batches

SHARD_TURNS = 1 << 17  # from so many turns on, a shard is complete
_DIGEST = 16

_NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string, shard bigint, node bigint, parent bigint, spine binary, ends string, "
          "on_first boolean, on_last boolean, last boolean, words bigint, path_words bigint")


def gathered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) of the rows (conv_id, turn, role, text): each conversation's (role, text) by ``turn``, null first.

    Rows that repeat a turn's number come in the order of role and text; a null role or text is an empty one.
    Rows without a conv_id belong to no conversation."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


class Parentheses:
    """The trie of sorted, distinct sequences as balanced parentheses, from their numbers of nodes (the root's
    included) and how many of these each shares with the one before. Nodes are numbered in order of opening."""

    def __init__(self, sizes: np.ndarray, shared: np.ndarray):
        opened = sizes - shared
        closed = np.concatenate([[0], sizes[:-1] - shared[1:]])
        signs = np.repeat(np.tile([-1, 1], len(sizes)), np.stack([closed, opened], axis=1).ravel())
        signs = np.concatenate([signs, np.full(sizes[-1], -1)])
        self.levels = self._minima(np.cumsum(signs))
        self.opens = np.flatnonzero(signs > 0)
        self.depths = self.levels[0][self.opens] - 1
        self.closes = self._find_closes()
        self.sequence = np.repeat(np.arange(len(sizes)), opened)  # that opens the node
        firsts = self.opens[np.cumsum(opened) - opened]
        self.sequence_end = np.searchsorted(firsts, self.closes)  # the first one after the subtree
        self.subtree_end = np.arange(len(self.opens)) + (self.closes - self.opens + 1) // 2
        self.last_of = np.cumsum(opened) - 1  # the node where a sequence ends

    @staticmethod
    def _minima(excess: np.ndarray) -> list[np.ndarray]:
        levels = [excess]
        while len(levels[-1]) > 1:
            low = levels[-1]
            low = np.append(low, low[-1]) if len(low) % 2 else low
            levels[-1] = low
            levels.append(np.minimum(low[::2], low[1::2]))
        return levels

    def _find_closes(self) -> np.ndarray:
        """For each opening place, the first later one with less excess: up to a block that has it, then down into it."""
        at, limit = self.opens + 1, self.levels[0][self.opens]
        found = np.full(len(at), -1)
        for level, low in enumerate(self.levels):
            last = level == len(self.levels) - 1
            seek = np.flatnonzero((found < 0) & ((at % 2 == 1) | last))
            hit = low[at[seek]] < limit[seek]
            found[seek[hit]] = level
            at[seek[~hit]] += 1
            at[found < 0] //= 2
        for level in range(len(self.levels) - 1, 0, -1):
            inside = np.flatnonzero(found >= level)
            at[inside] *= 2
            at[inside[self.levels[level - 1][at[inside]] >= limit[inside]]] += 1
        return at

    def parents(self) -> np.ndarray:
        """The last node before each that is one level higher; -1 for the root."""
        n = len(self.opens)
        by_depth = np.sort(self.depths * n + np.arange(n))
        before = np.searchsorted(by_depth, (self.depths - 1) * n + np.arange(n)) - 1
        return np.where(self.depths > 0, by_depth[before] % n, -1)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sums of the nodes' values over their subtrees."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.subtree_end] - sums[:-1]


def range_minima(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """min(values[first:end]) for many ranges, none of them empty, each from two that overlap and have 2**k values."""
    found, power = np.zeros(len(first), values.dtype), np.log2(end - first).astype(int)
    for k in range(power.max(initial=-1) + 1):
        at = np.flatnonzero(power == k)
        found[at] = np.minimum(values[first[at]], values[end[at] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return found


def _shared_turns(sequences: list[bytes]) -> np.ndarray:
    """How many turns each sequence has in common with the one before."""
    counts = np.array([len(s) // _DIGEST for s in sequences])
    turns = np.frombuffer(b"".join(sequences), np.uint64).reshape(-1, 2)
    starts = np.cumsum(counts) - counts
    both = np.minimum(counts[1:], counts[:-1])
    differ = (turns[ragged(starts[:-1], both)] != turns[ragged(starts[1:], both)]).any(axis=1)
    places = np.append(np.flatnonzero(differ), len(differ))
    begin = np.cumsum(both) - both
    return np.concatenate([[0], np.minimum(places[np.searchsorted(places, begin)] - begin, both)])


def _encode(shard: int, ids: np.ndarray, sequences: list[bytes], words: np.ndarray) -> pa.RecordBatch:
    """All nodes of a shard's trie. Complete ones have their final numbers, those on a spine what the shard adds."""
    shared = _shared_turns(sequences)
    counts = np.array([len(s) // _DIGEST for s in sequences])
    new = np.concatenate([[True], (shared[1:] < counts[1:]) | (counts[1:] != counts[:-1])])
    groups = np.append(np.flatnonzero(new), len(ids))  # equal sequences stand together, ids ascending
    kept = groups[:-1]
    trie = Parentheses(counts[kept] + 1, np.where(np.arange(len(kept)) > 0, shared[kept] + 1, 0))
    n = len(trie.opens)

    first_turn = (np.cumsum(counts) - counts)[kept]
    own_words = np.where(trie.depths > 0, np.append(words, 0)[np.where(trie.depths > 0, first_turn[trie.sequence] + trie.depths - 1, -1)], 0)
    n_convs = groups[trie.sequence_end] - groups[trie.sequence]
    lowest = range_minima(ids[kept], trie.sequence, trie.sequence_end)
    parents = trie.parents()
    leaf = trie.closes == trie.opens + 1

    ends: list[str] = [""] * n
    for node, a, b in zip(trie.last_of.tolist(), groups[:-1].tolist(), groups[1:].tolist()):
        ends[node] = ",".join(map(str, ids[a:b].tolist()))
    on_first = np.arange(n) <= trie.last_of[0]
    on_last = trie.closes >= 2 * n - (counts[kept[-1]] + 1)
    spine: list[bytes | None] = [None] * n
    path_words = np.zeros(n, np.int64)
    for path, sequence in ((on_first, sequences[0]), (on_last, sequences[-1])):
        so_far, total = sha256(), 0
        for depth, node in enumerate(np.flatnonzero(path).tolist()):
            so_far.update(sequence[max(0, depth - 1) * _DIGEST:depth * _DIGEST])
            total += int(own_words[node])
            spine[node], path_words[node] = so_far.digest(), total
    whole = [s is None for s in spine]
    above = [p >= 0 and whole[p] for p in parents.tolist()]
    return pa.RecordBatch.from_arrays([
        pa.array(lowest), pa.array(trie.depths), pa.array(lowest[parents], mask=~np.array(above)), pa.array(n_convs),
        pa.array(np.bincount(parents[1:], minlength=n)), pa.array(trie.below(leaf)), pa.array(trie.below((n_convs - 1) * own_words)),
        pa.array([sha256(e.encode()).hexdigest() if w else None for e, w in zip(ends, whole)], pa.string()),
        pa.array(np.full(n, shard)), pa.array(np.arange(n)), pa.array(parents), pa.array(spine, pa.binary()),
        pa.array([None if w else e for e, w in zip(ends, whole)], pa.string()), pa.array(on_first), pa.array(on_last),
        pa.array(np.arange(n) == trie.last_of[-1]), pa.array(own_words), pa.array(path_words)],
        [c.split()[0] for c in _NODES.split(", ")])


def _encode_shards(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    waiting: list[pa.RecordBatch] = []

    def encode() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        words = np.concatenate([c.flatten().to_numpy() for c in table.column(2).chunks]).astype(np.int64)
        return _encode(shard, table.column(0).to_numpy(), table.column(1).to_pylist(), words)

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(len(b.column(2).flatten()) + b.num_rows for b in waiting) >= shard_turns:
            yield encode()
            shard, waiting = shard + 1, []
    if waiting:
        yield encode()


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the parts of each spine node's list, which come in order; a list is never held whole."""
    spine, digest = None, sha256()
    for batch in batches:
        done = []
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == spine:
                digest.update(b",")
            else:
                done.append((spine, digest.hexdigest()))
                spine, digest = key, sha256()
            digest.update(part.encode())
        yield _digest_rows(done)
    yield _digest_rows([(spine, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes | None, str]]) -> pa.RecordBatch:
    rows = [r for r in rows if r[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["spine", "ends_sha256"])


def _merged_spines(spines: DataFrame) -> DataFrame:
    """One row for each spine node: the sum of what its shards add, less what more than one has counted."""
    known = F.col("known_depth")
    twice = F.coalesce(F.col("on_first") & (F.col("depth") <= known), F.lit(False))
    goes_on = F.coalesce(F.col("on_last") & F.col("goes_on"), F.lit(False))
    child_known = F.coalesce(F.col("on_first") & (F.col("depth") < known), F.lit(False))
    right = spines.withColumns({
        # Words count as saved once less than a node has members, not once less in each shard.
        "saved_tokens": F.col("saved_tokens") + F.when(twice, F.col("known_words") - F.col("path_words") + F.col("words")).otherwise(0),
        "n_children": F.col("n_children") - child_known.cast("long"),
        "n_leaves": F.col("n_leaves") - goes_on.cast("long")})
    above = spines.select("shard", F.col("node").alias("parent"), F.col("lowest").alias("above"))
    merged = right.join(above, ["shard", "parent"], "left").groupBy("spine").agg(
        F.first("lowest").alias("conv_id"), F.first("depth").alias("depth"), F.min("above").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parts = (spines.where("ends != ''").select("spine", "shard", "ends").repartition("spine")
             .sortWithinPartitions("spine", "shard").select("spine", "ends"))
    digests = map_batches(parts, _joined_digests, "spine binary, ends_sha256 string")
    return merged.join(digests, "spine", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for every distinct beginning of the conversations (conv_id, turns: array of (role, text)), the empty one
    included: the conversations that start with it (``conv_id`` is the smallest of them, ``n_convs`` their number), its
    ``depth`` in turns, its children and the leaves below it, the tokens (words) saved in its subtree if every turn were
    kept once, and a digest of the ids of the conversations that end there.

    Null turns, roles and texts count as empty, conversations without a conv_id are left out, and repeated conversations
    count as often as they occur. Without conversations there are no nodes. A conversation's turns must fit into one row."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digest = F.transform(turns, lambda t: F.md5(F.concat(F.char_length(role(t)), F.lit(":"), role(t), text(t))))
    sorted_turns = (conversations.where("conv_id is not null")
                    .select(F.col("conv_id").cast("long"), F.unhex(F.array_join(digest, "")).alias("sequence"),
                            F.transform(turns, lambda t: words_in(text(t))).alias("words"))
                    .repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id"))
    nodes = stored(map_batches(sorted_turns, partial(_encode_shards, shard_turns), _NODES))

    same, shard = Window.partitionBy("spine"), Window.partitionBy("shard")
    spines = nodes.where("spine is not null").withColumns({
        "lowest": F.min("conv_id").over(same), "seen": F.col("on_first") & (F.min("shard").over(same) < F.col("shard")),
        "more": F.col("last") & (F.max("shard").over(same) > F.col("shard"))})
    spines = stored(spines.withColumns({
        "known_depth": F.max(F.when(F.col("seen"), F.col("depth"))).over(shard),
        "known_words": F.max(F.when(F.col("seen"), F.col("path_words"))).over(shard), "goes_on": F.max("more").over(shard)}))

    whole, above = nodes.where("spine is null"), spines.select("shard", F.col("node").alias("parent"), "lowest")
    # A shard's nodes under one spine node are few enough for a task, however many there are in all.
    under = whole.where("parent_conv_id is null").join(above, ["shard", "parent"]).withColumn("parent_conv_id", F.col("lowest"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (whole.where("parent_conv_id is not null").select(columns).union(under.select(columns))
            .union(_merged_spines(spines).select(columns)))
