"""A word-pair language model in Elias-Fano tries, built and queried on the executors.

The corpus is counted in one pass and dealt into shards by context word; each shard becomes one file in the
cluster's shared folder, which scoring tasks map into memory, so the model may outgrow any executor. A shard
holds, level by level,

* its context words in order, with their counts;
* monotone pointers to each context's successors, as Elias-Fano keeps them: a bit string with a one per
  successor and a zero per context, and a small directory to find the n-th zero;
* the successors, sorted within their context, with smoothed log probabilities of one byte each.

A pair is looked up by its context's position, the two pointers around it and a search between them. Pairs
are discounted; what that frees goes to the single-word estimate.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import Pieces, blocks, mix, words
from salesgrid.llm.workers import map_batches
from salesgrid.session import new_run_dir

DISCOUNT = 0.75
LOWEST = -10.0  # log10 probability that the smallest byte stands for
FLUSH = 1 << 22  # tokens counted in a task before it passes its counts on

END = np.uint64(0x1F83D9ABFB41BD6B)  # key of the end of a text, which is also the context of its first word
_ZEROS = np.array([[8 - bin(b).count("1")] for b in range(256)], np.int64)[:, 0]
_NTH_ZERO = np.array([([i for i in range(8) if not b >> i & 1] + [8] * 8)[:8] for b in range(256)], np.int64)


def pairs(found: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(contexts, tokens, first token of each text): the words of every text and its end."""
    tokens = np.insert(found.keys, found.rows[1:], END)
    first = found.rows + np.arange(len(found.rows))
    contexts = np.concatenate([[END], tokens[:-1]])
    contexts[first[:-1]] = END
    return contexts, tokens, first


def _short(tokens: np.ndarray) -> np.ndarray:
    """Successors are told apart by 32 bits within their context."""
    return (tokens >> np.uint64(32)).astype(np.uint32)


def shard_of(contexts: np.ndarray, shards: int) -> np.ndarray:
    return (mix(contexts) % np.uint64(shards)).astype(np.int64)


class Pointers:
    """Where each context's successors start, for counts given in order of the contexts."""

    @staticmethod
    def build(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bits, directory): the directory has the number of zeros before every 8 bytes."""
        bits = np.ones(-(-(int(counts.sum()) + len(counts) + 1) // 64) * 64, np.uint8)
        bits[np.cumsum(counts) + np.arange(len(counts))] = 0
        packed = np.packbits(bits, bitorder="little")
        zeros = _ZEROS[packed].reshape(-1, 8).sum(axis=1)
        return packed, np.cumsum(zeros) - zeros

    def __init__(self, bits: np.ndarray, directory: np.ndarray):
        self.words, self.directory = bits.reshape(-1, 8), directory

    def start(self, context: np.ndarray) -> np.ndarray:
        """Position of the first successor: the ones before the context's predecessor's zero."""
        nth = np.maximum(context - 1, 0)
        word = np.searchsorted(self.directory, nth, side="right") - 1
        rest = nth - self.directory[word]
        chunk = self.words[word]
        upto = np.cumsum(_ZEROS[chunk], axis=1)
        byte = (upto <= rest[:, None]).sum(axis=1)
        at = np.arange(len(nth))
        rest = rest - np.where(byte > 0, upto[at, byte - 1], 0)
        place = word * 64 + byte * 8 + _NTH_ZERO[chunk[at, byte], rest]
        return np.where(context > 0, place - nth, 0)


class Shard:
    """One mapped file."""

    KINDS = (("contexts", np.uint64), ("counts", np.int64), ("bits", np.uint8), ("directory", np.int64),
             ("successors", np.uint32), ("chances", np.uint8))

    def __init__(self, path: str):
        with open(path, "rb") as f:
            data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(data, np.int64, len(self.KINDS))
        parts, offset = {}, sizes.nbytes
        for (name, kind), size in zip(self.KINDS, sizes.tolist()):
            parts[name] = np.frombuffer(data, kind, size, offset)
            offset += -(-parts[name].nbytes // 8) * 8
        self.contexts, self.counts = parts["contexts"], parts["counts"]
        self.successors, self.chances = parts["successors"], parts["chances"]
        self.pointers = Pointers(parts["bits"], parts["directory"])

    @classmethod
    def write(cls, path: str, parts: dict[str, np.ndarray]) -> None:
        """Written aside and renamed, so a repeated task leaves a whole file."""
        aside = f"{path}.{os.getpid()}"
        with open(aside, "wb") as f:
            f.write(np.array([len(parts[name]) for name, _ in cls.KINDS], np.int64).tobytes())
            for name, kind in cls.KINDS:
                data = parts[name].astype(kind).tobytes()
                f.write(data + bytes(-len(data) % 8))
        os.replace(aside, path)

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of context words and whether they are there."""
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return at, self.contexts[at] == contexts

    def chance(self, contexts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(discounted probability of each pair, share that its context leaves to single words)."""
        at, known = self.find(contexts)
        low, end = self.pointers.start(at), self.pointers.start(at + 1)
        left = np.where(known, DISCOUNT * (end - low) / self.counts[at], 1.0)
        wanted, high = _short(tokens), end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.successors[np.minimum(middle, len(self.successors) - 1)] < wanted)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        spot = np.minimum(low, len(self.successors) - 1)
        seen = known & (low < end) & (self.successors[spot] == wanted)
        return np.where(seen, 10.0 ** (LOWEST * (255 - self.chances[spot].astype(float)) / 255), 0.0), left


def _shard_parts(contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a shard from its pairs, which may repeat."""
    order = np.lexsort((successors, contexts))
    contexts, successors, counts = contexts[order], successors[order], counts[order]
    first = np.flatnonzero(np.r_[True, (contexts[1:] != contexts[:-1]) | (successors[1:] != successors[:-1])])
    contexts, successors, counts = contexts[first], successors[first], np.add.reduceat(counts, first)
    starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
    kinds = np.diff(np.r_[starts, len(contexts)])
    totals = np.add.reduceat(counts, starts)
    chance = np.log10((counts - DISCOUNT) / np.repeat(totals, kinds))
    bits, directory = Pointers.build(kinds)
    return {"contexts": contexts[starts], "counts": totals, "bits": bits, "directory": directory,
            "successors": successors, "chances": np.rint(255 - 255 * np.clip(chance / LOWEST, 0, 1))}


@dataclass(frozen=True)
class LanguageModel:
    """Where the shards lie, and the corpus totals: tokens and distinct tokens."""

    folder: str
    shards: int
    tokens: int
    kinds: int
    written: frozenset[int]  # shards that have words


def _local(folder: str) -> str:
    """The shared folder as a path that executors can map files from."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that executors mount as a file system, not {folder}")
    return parsed.path


def fit(docs: DataFrame) -> LanguageModel:
    """Count all texts of ``docs`` (null: empty) and write the model to a new shared folder."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = _local(new_run_dir(spark, "language_model"))

    def packed(blocks_: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, tokens = (np.concatenate(x) for x in zip(*blocks_))
        successors = _short(tokens)
        order = np.lexsort((successors, contexts))
        contexts, successors = contexts[order], successors[order]
        first = np.flatnonzero(np.r_[True, (contexts[1:] != contexts[:-1]) | (successors[1:] != successors[:-1])])
        counts = np.diff(np.r_[first, len(contexts)]).astype(np.uint32)
        contexts, successors = contexts[first], successors[first]
        shard = shard_of(contexts, shards)
        order = np.argsort(shard, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            own = contexts[part]
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            rows.append((int(shard[part[0]]), own[starts].tobytes(), np.diff(np.r_[starts, len(own)]).astype(np.uint32).tobytes(),
                         successors[part].tobytes(), counts[part].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
            ["shard", "contexts", "kinds", "successors", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for texts in blocks(batch.column(0).to_pylist()):
                contexts, tokens, _ = pairs(words(texts))
                waiting.append((contexts, tokens))
                size += len(tokens)
                if size >= FLUSH:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple]] = {}
        for batch in batches:
            for shard, contexts, kinds, successors, counts in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(shard, []).append((
                    np.repeat(np.frombuffer(contexts, np.uint64), np.frombuffer(kinds, np.uint32)),
                    np.frombuffer(successors, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64)))
        os.makedirs(folder, exist_ok=True)
        for shard in list(parts):
            made = _shard_parts(*(np.concatenate(x) for x in zip(*parts.pop(shard))))
            Shard.write(f"{folder}/{shard}", made)
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([int(made["counts"].sum())]),
                                              pa.array([len(made["counts"])])], ["shard", "tokens", "kinds"])

    counted = map_batches(docs.select("text"), count,
                          "shard int, contexts binary, kinds binary, successors binary, counts binary")
    made = map_batches(counted.repartition(shards, "shard"), build, "shard bigint, tokens bigint, kinds bigint").collect()
    return LanguageModel(folder, shards, sum(m.tokens for m in made), sum(m.kinds for m in made), frozenset(m.shard for m in made))


@lru_cache(maxsize=4096)
def _shard(path: str) -> Shard:
    """A shard's files; an executor that doesn't see them fails."""
    return Shard(path)


def _by_shard(model: LanguageModel, contexts: np.ndarray) -> Iterator[tuple[Shard, np.ndarray]]:
    """Each shard that holds some of the words, with their positions."""
    shard = shard_of(contexts, model.shards)
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
        if int(shard[part[0]]) in model.written:
            yield _shard(f"{model.folder}/{shard[part[0]]}"), part


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of (doc_id, text): tokens with the text's end,
    how many of them the corpus has, and log10 probabilities of the text by single words (add one half) and
    by the model. A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1).to_pylist()):
                contexts, tokens, first = pairs(words(texts))
                once, where = np.unique(tokens, return_inverse=True)
                seen = np.zeros(len(once), np.int64)
                for shard, part in _by_shard(model, once):
                    at, known = shard.find(once[part])
                    seen[part] = np.where(known, shard.counts[at], 0)
                single = ((seen + 0.5) / (model.tokens + 0.5 * (model.kinds + 1)))[where]
                paired, left = np.zeros(len(tokens)), np.ones(len(tokens))
                for shard, part in _by_shard(model, contexts):
                    paired[part], left[part] = shard.chance(contexts[part], tokens[part])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array(np.diff(first)),
                    pa.array(np.add.reduceat((seen > 0)[where].astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(np.log10(single), first[:-1])),
                    pa.array(np.add.reduceat(np.log10(paired + left * single), first[:-1]))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                done += len(texts)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
