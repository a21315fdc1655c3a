"""Token counts of greedy longest-match tokenization, without building the tokens.

The vocabulary is a trie. Each node also has a failure link, to the node that remains after the tokens
certain by then are taken off the front, and the number of those tokens. A word is read once, symbol by
symbol: where the trie has no way on, the automaton follows failure links and adds their counts, which
takes time linear in the word however long the vocabulary's tokens are.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import PieceMemory, blocks, split
from salesgrid.llm.workers import map_batches

_END = 256  # added to a word's last byte


class LongestMatch:
    """The automaton over symbols; ``tokens`` are sequences of symbols."""

    def __init__(self, tokens: Iterable[Iterable[int]]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = node > 0
        self.fail = [-1] * len(self.next)  # -1: the text so far can't be matched
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                back, count = self.fail[parent], self.popped[parent]
                while back >= 0 and symbol not in self.next[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][symbol], count

    def count(self, word: Iterable[int]) -> int:
        """Number of tokens; a word that the vocabulary can't spell is one unknown token."""
        node = total = 0
        for symbol in word:
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1 signs stand for
    themselves, the other bytes take the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def word_automaton(vocabulary: str) -> LongestMatch:
    """Automaton for a tokenizer file's byte-level vocabulary that marks word ends with a suffix."""
    model = json.loads(vocabulary)
    suffix, letters = model["model"]["end_of_word_suffix"], _byte_letters()
    special = {t["content"] for t in model["added_tokens"]}

    def symbols(token: str) -> list[int]:
        last = token.endswith(suffix)
        found = [letters[c] for c in token.removesuffix(suffix)]
        if last and found:
            found[-1] += _END
        return found

    return LongestMatch(symbols(t) for t in model["model"]["vocab"] if t not in special)


def word_symbols(word: str) -> list[int]:
    found = list(word.encode())
    found[-1] += _END
    return found


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of (doc_id, text).

    Texts are normalised (NFC) and lower-cased, white space only separates words. Null, empty and blank
    texts count 0. ``vocabulary`` is the content of a tokenizer file, of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = word_automaton(shared.value)

        def count(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            return (np.array([automaton.count(word_symbols(w)) for w in words], np.int64),
                    np.ones(len(words), np.int64))

        memory = PieceMemory(count)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1).to_pylist()):
                words = split([unicodedata.normalize("NFC", t).lower() for t in texts], join_space=False)
                sums = np.concatenate([[0], np.cumsum(memory.look_up(words)[0])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array(np.diff(words.rows), pa.int64()),
                    pa.array(np.diff(sums[words.rows]), pa.int64())], ["doc_id", "n_words", "n_tokens"])
                done += len(texts)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id bigint, n_words bigint, n_tokens bigint")
