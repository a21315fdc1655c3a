"""Packing tokenized examples into training sequences under several limits at once.

Each sequence has room for so many tokens, examples (segments) and loss-bearing tokens. Placing examples
is vector bin packing: the open sequence takes the example whose needs, as shares of the limits, have the
largest dot product with the room that is left. When none fits whole, the best one is cut to fill the
sequence. Every partition packs its own examples from a waiting pool of bounded size, so nothing is
shuffled; the sequences it can't fill at its end are cut to powers of two, which need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import PieceMemory, blocks, split
from salesgrid.llm.workers import map_batches

END_ID = 0
POOL = 256

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Example:
    """What is left to place of a tokenized example. Tokens from ``loss_from`` on bear loss (the answer
    after a prompt; 0 for plain documents)."""

    key: int | None | tuple[int | None, int]
    ids: np.ndarray
    start: int = 0
    loss_from: int = 0

    @property
    def length(self) -> int:
        return len(self.ids) - self.start

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Length of the longest beginning with no more tokens and loss-bearing tokens than these."""
        return min(self.length, tokens, max(0, self.loss_from - self.start) + loss_tokens)


class Packer:
    """Packs a stream of examples; ``ready`` collects the placed pieces as
    (key, start, ids, example's tokens, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[Example] = []
        self.needs = np.zeros((0, 3))
        self.ready: list[tuple] = []

    def add(self, examples: list[Example]) -> None:
        waiting = []
        for e in examples:
            while e.length >= self.limits.tokens and e.longest(self.limits.tokens, self.limits.loss_tokens) == self.limits.tokens:
                self._close([(e, e.start, self.limits.tokens)])
                e.start += self.limits.tokens
            if e.length:
                waiting.append(e)
        for i in range(0, len(waiting), POOL):
            some = waiting[i:i + POOL]
            self.pool += some
            self.needs = np.concatenate([self.needs, [self._need(e) for e in some]])
            while len(self.pool) > POOL:
                self._fill()

    def finish(self) -> None:
        while self.pool:
            self._fill()

    def _need(self, e: Example) -> tuple[int, int, int]:
        return e.length, 1, e.loss(e.length)

    def _fill(self) -> None:
        """Pack and close one sequence."""
        room, taken = self.room.copy(), []
        while self.pool and room[0] and room[1]:
            likeness = self.needs @ (room / self.room**2)
            fits = (self.needs <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, likeness, -1.0)))
                length = self.pool[best].length
            else:
                best = int(np.argmax(likeness))
                length = self.pool[best].longest(int(room[0]), int(room[2]))
                if not length:
                    break
            e = self.pool[best]
            taken.append((e, e.start, length))
            room -= (length, 1, e.loss(length))
            e.start += length
            if e.length:
                self.needs[best] = self._need(e)
            else:
                last = self.pool.pop()
                if best < len(self.pool):
                    self.pool[best] = last
                    self.needs[best] = self.needs[-1]
                self.needs = self.needs[:-1]
        self._close(taken)

    def _close(self, taken: list[tuple[Example, int, int]]) -> None:
        """Number the pieces of a full sequence; cut a shorter one into sequences of 2**k tokens."""
        total = sum(length for _, _, length in taken)
        size = total if total == self.limits.tokens else 1 << (total.bit_length() - 1)
        offset = 0
        for e, start, length in taken:
            while length:
                part = min(length, size - offset)
                self.ready.append((e.key, start, e.ids[start:start + part], len(e.ids), self.sequence, offset))
                start, length, offset, total = start + part, length - part, offset + part, total - part
                if offset == size:
                    self.sequence += 1
                    offset, size = 0, 1 << max(0, total.bit_length() - 1)

    def take(self, prompted: bool = False) -> pa.RecordBatch:
        """The placed pieces as rows; with ``prompted``, keys are pairs with the number of the prompt's tokens."""
        done, self.ready = self.ready, []
        keys, starts, ids, tokens, sequences, offsets = zip(*done) if done else [()] * 6
        keys, before = (zip(*keys) if keys else [()] * 2) if prompted else (keys, None)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
            pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(tokens, pa.int64()),
            pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
            *([pa.array(before, pa.int64())] if prompted else [])],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", *(["prompt_tokens"] if prompted else [])])


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Tokenize every row of (doc_id, text), append ``END_ID`` and pack; one row per placed piece, with its
    token ids (little-endian unsigned 32-bit), the tokens of its document before it and its place.

    A null or empty text is just its end token; repeated rows are packed as often as they occur.
    ``tokenizer`` is the content of a byte-level tokenizer file, of fixed size.

    ``prompt`` names a column with what comes before each text. Its tokens are packed with the text's but bear no
    loss; a column ``prompt_tokens`` then says how many of the document's tokens they are (null prompt: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(shared.value)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = array("I"), []
            for found in model.encode_batch_fast(pieces, add_special_tokens=False):
                some = found.ids
                ids.extend(some)
                counts.append(len(some))
            return np.array(ids, np.uint32), np.array(counts, np.int64)

        memory = PieceMemory(encode)

        def look_up(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """The ids of all texts and where each text's ids end."""
            pieces = split(texts)
            ids, counts = memory.look_up(pieces)
            return ids, np.concatenate([[0], np.cumsum(counts)])[pieces.rows][1:]

        def prompts(texts: list[str | None]) -> Iterator[np.ndarray]:
            for block in blocks(texts):
                ids, ends = look_up(block)
                yield from np.split(ids, ends[:-1])

        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            before = prompts(batch.column(2).to_pylist()) if prompt else None
            for texts in blocks(batch.column(1).to_pylist()):
                ids, ends = look_up(texts)
                ids = np.insert(ids, ends, END_ID)
                examples = [Example(k, x) for k, x in zip(keys, np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1]))]
                if before:
                    examples = [Example((e.key, len(x)), np.concatenate([x, e.ids]), loss_from=len(x))
                                for e, x in zip(examples, before)]
                packer.add(examples)
                del keys[:len(texts)]
                yield packer.take(bool(prompt))
        packer.finish()
        yield packer.take(bool(prompt))

    columns = [F.col("doc_id").cast("long"), "text", *([F.col(prompt).alias("prompt")] if prompt else [])]
    return map_batches(docs.select(columns), run, PIECES + (", prompt_tokens bigint" if prompt else ""))
