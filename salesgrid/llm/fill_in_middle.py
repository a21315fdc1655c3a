"""Fill-in-the-middle examples: a text is cut in three at token limits and its middle moved to the end.

Tokens are words with the white space before them; white space at a text's end is one more. To find the cuts,
texts are split into chunks where a rolling hash of their characters says so, so a passage that many documents
share gives the same chunks in all of them. What counts of a chunk (finished words, white space at its
beginning, an open word at its end) is worked out once and kept under the chunk's whole content. Running
sums over the chunks give a text's tokens and lead to the chunk that holds a cut; only that one is read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import blocks, mix
from salesgrid.llm.workers import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ROLLED = 16  # characters under the rolling hash
CHUNK_BITS = 8  # chunks have about 2**8 characters
_BLANK = "\x20\x09-\x0D"
_WORD_END = re.compile(f"[^{_BLANK}](?=[{_BLANK}])")


def chunk_starts(codes: np.ndarray) -> np.ndarray:
    """Positions whose next ``ROLLED`` characters hash to a multiple of 2**CHUNK_BITS; runs of one character have none."""
    rolled, width = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while width < ROLLED and len(rolled) > width:
        rolled = rolled[:-width] * np.uint64(pow(0xD1342543DE82EF95, width, 2**64)) + rolled[width:]
        width *= 2
    hit = mix(rolled) >> np.uint64(64 - CHUNK_BITS) == 0
    return np.flatnonzero(hit[1:] & (rolled[1:] != rolled[:-1])) + 1


class ChunkMemory:
    """Summaries of chunks by content: (finished words, begins with white space, ends in a word). The memory is
    emptied when its chunks add up to ``limit`` characters."""

    def __init__(self, limit: int = 1 << 23):
        self.limit, self.size = limit, 0
        self.known: dict[str, tuple[int, bool, bool]] = {}

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            if self.size > self.limit:
                self.known, self.size = {}, 0
            found = len(_WORD_END.findall(chunk)), chunk[0] in " \t\n\v\f\r", chunk[-1] not in " \t\n\v\f\r"
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class TokenLimits:
    """Token counts and limits of a block of texts, from the summaries of their chunks."""

    def __init__(self, texts: list[str], memory: ChunkMemory):
        self.joined = "".join(texts)
        self.rows = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        cuts = chunk_starts(np.frombuffer(self.joined.encode("utf-32-le"), np.uint32))
        self.starts = np.union1d(cuts, self.rows)
        chunks = [self.joined[a:b] for a, b in zip(self.starts[:-1].tolist(), self.starts[1:].tolist())]
        found = np.array([memory.summary(c) for c in chunks], np.int64).reshape(-1, 3)
        inside = ~np.isin(self.starts[:-1], self.rows)  # the chunk goes on with the text of the one before
        self.split_off = inside & (found[:, 1] == 1) & (np.roll(found[:, 2], 1) == 1)
        self.ends = np.concatenate([[0], np.cumsum(found[:, 0] + self.split_off)])
        self.first = self.ends[np.searchsorted(self.starts, self.rows[:-1])]
        last = self.ends[np.searchsorted(self.starts, self.rows[1:])]
        self.counts = last - self.first + (np.diff(self.rows) > 0)

    def position(self, row: int, tokens: int) -> int:
        """Characters of the text's first ``tokens`` tokens."""
        if tokens in (0, self.counts[row]):
            return int(self.rows[row + 1] - self.rows[row]) if tokens else 0
        end = self.first[row] + tokens
        chunk = int(np.searchsorted(self.ends, end)) - 1
        left = int(end - self.ends[chunk] - self.split_off[chunk])
        start, stop = int(self.starts[chunk]), int(self.starts[chunk + 1])
        if left:
            start += next(islice(_WORD_END.finditer(self.joined[start:stop]), left - 1, None)).end()
        return start - int(self.rows[row])


def _limits(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    memory = ChunkMemory()
    for texts, one, other in batches:
        found, draws = [], zip(one.tolist(), other.tolist())
        for block in blocks(texts):
            limits = TokenLimits(block, memory)
            for row, n in enumerate(limits.counts.tolist()):
                cuts = sorted(draw % (n + 1) for draw in next(draws))
                found.append((n, *(limits.position(row, k) for k in cuts)))
        yield pd.DataFrame(found, columns=["n", "prefix", "rest"], dtype="int64")


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of (doc_id, text).

    ``share`` percent of the texts are cut, at two places that ``seed`` and doc_id decide, and of these
    ``suffix_first`` percent take the form spm (suffix, prefix, middle) and the others psm. The rest stay plain,
    as do empty texts and those that hold a mark already. A null text counts as empty and a null
    doc_id as an empty id; repeated rows give repeated results, and an empty table none."""
    ship_package(docs.sparkSession)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    plain = (text == "") | (draws[2] % 100 >= share)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(mark)
    limits = F.pandas_udf(_limits, "n long, prefix long, rest long")
    cut = (docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
           .withColumn("at", limits("text", draws[0], draws[1]))
           .withColumn("form", F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")))
    prefix = text.substr(F.lit(1), F.col("at.prefix").cast("int"))
    middle = text.substr((F.col("at.prefix") + 1).cast("int"), (F.col("at.rest") - F.col("at.prefix")).cast("int"))
    suffix = text.substr((F.col("at.rest") + 1).cast("int"), F.char_length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    changed = F.col("form") != "plain"
    return cut.select("doc_id", F.col("at.n").alias("n"), "form", F.when(changed, F.col("at.prefix")).alias("prefix_chars"),
                      F.when(changed, F.col("at.rest") - F.col("at.prefix")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    def parts(second: str) -> tuple[Column, Column, Column]:
        """What follows the first mark, the second and the one before the middle."""
        turn, last = F.locate(second, output), F.locate(MIDDLE, output)
        return (output.substr(F.lit(4), turn - 4), output.substr(turn + 3, last - turn - 3),
                output.substr(last + 3, F.char_length(output)))

    prefix, suffix, middle = parts(SUFFIX)
    late_suffix, late_prefix, late_middle = parts(PREFIX)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(late_prefix, late_middle, late_suffix)))
