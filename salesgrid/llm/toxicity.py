"""Toxicity scores from two class-conditional Kneser-Ney models of how words are spelled.

One model is learnt from texts labelled toxic, one from the other labelled texts. Both estimate each
character after the ones before it in its word. Where a class has seen a context, its own discounted counts
decide; the rest of the probability follows backoff counts that both classes share, so an expression
that neither has seen, or seen too rarely, weighs the same in both and moves the score little. A text's
score compares the two log-likelihoods per word, through a logistic curve fitted on the labelled texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.text_pieces import PieceMemory, blocks, split
from salesgrid.llm.workers import map_batches, ship_package

CONTEXTS = (5, 3, 1, 0)  # characters before the estimated one, longest first
DISCOUNT = 0.9
TRAINING_TEXTS = 8000
BEGIN, END = "\x02", "\x03"
REMEMBERED = 500_000  # ratios that a task keeps at most
CLEAR = 3.0  # log-likelihood ratio from which a word counts as a clear sign


def _steps(word: str) -> list[str]:
    """Every character of the word and its end, each with the longest context before it."""
    marked = BEGIN + word + END
    return [marked[max(0, i - CONTEXTS[0]):i + 1] for i in range(1, len(marked))]


class SpellingModels:
    """The two models; built from {word: (count in toxic texts, count in other texts)}."""

    def __init__(self, words: dict[str, tuple[int, int]]):
        own: tuple[dict[str, int], dict[str, int]] = (defaultdict(int), defaultdict(int))
        for word, counts in words.items():
            for step in _steps(word):
                for k in (0, 1):
                    if counts[k]:
                        own[k][step] += counts[k]
        # Shared backoff: at each shorter context, the number of different longer steps that end so.
        self.shared: list[dict[str, int]] = []
        longer = set(own[0]) | set(own[1])
        for size in CONTEXTS[1:]:
            level: dict[str, int] = defaultdict(int)
            for step in longer:
                level[step[-size - 1:]] += 1
            self.shared.append(dict(level))
            longer = set(level)
        self.own = [dict(o) for o in own]
        self.totals = [self._totals(o) for o in (*self.own, *self.shared)]
        self.ratios: dict[str, float] = {}

    @staticmethod
    def _totals(counts: dict[str, int]) -> dict[str, tuple[int, int]]:
        """Per context the sum of its counts and how many characters follow it."""
        sums: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for step, n in counts.items():
            entry = sums[step[:-1]]
            entry[0] += n
            entry[1] += 1
        return {c: (n, kinds) for c, (n, kinds) in sums.items()}

    def _mixed(self, counts: dict[str, int], totals: dict[str, tuple[int, int]], step: str, rest: float) -> float:
        total, kinds = totals.get(step[:-1], (0, 0))
        return (max(counts.get(step, 0) - DISCOUNT, 0.0) + DISCOUNT * kinds * rest) / total if total else rest

    def ratio(self, step: str) -> float:
        """log P(character | context, toxic) - log P(character | context, other)."""
        found = self.ratios.get(step)
        if found is None:
            if len(self.ratios) > REMEMBERED:
                self.ratios.clear()
            p = 1e-5
            for size, counts, totals in reversed([*zip(CONTEXTS[1:], self.shared, self.totals[2:])]):
                p = self._mixed(counts, totals, step[-size - 1:], p)
            found = self.ratios[step] = (log(self._mixed(self.own[0], self.totals[0], step, p))
                                         - log(self._mixed(self.own[1], self.totals[1], step, p)))
        return found

    def word_ratios(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return (np.array([sum(map(self.ratio, _steps(w))) for w in words], np.float64),
                np.ones(len(words), np.int64))


def features(texts: list[str], memory: PieceMemory) -> np.ndarray:
    """Per text the mean log-likelihood ratio of its words, and the part of it from clear signs."""
    words = split([t.lower() for t in texts], join_space=False)
    ratios = memory.look_up(words)[0]
    sizes = np.maximum(np.diff(words.rows), 1)

    def mean(x: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(x)])[words.rows]) / sizes

    return np.stack([mean(ratios), mean(np.where(ratios >= CLEAR, ratios, 0.0))], axis=1)


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton steps. A slight pull towards "not toxic" gives the weights a
    defined value without rows or with one class only."""
    x = np.column_stack([np.ones(len(x)), x])
    rest = weights = np.array([-2.0] + [0.0] * (x.shape[1] - 1))
    pull = 1e-3
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull * (weights - rest)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(x.shape[1]), slope)
    return weights


@dataclass
class ToxicityModel:
    """What scoring needs; its size follows the bounded training sample, not the corpus."""

    spelling: SpellingModels
    weights: np.ndarray

    def scores(self, texts: list[str], memory: PieceMemory) -> np.ndarray:
        x = features(texts, memory)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def _word_counts(sample: DataFrame) -> dict[str, tuple[int, int]]:
    """{word: (count in toxic texts, in others)}, counted on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            done = 0
            for texts in blocks(batch.column(0).to_pylist()):
                words = split([t.lower() for t in texts], join_space=False)
                row = np.repeat(toxic[done:done + len(texts)], np.diff(words.rows))
                _, first, where = np.unique(words.keys, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([words.text(i) for i in first], pa.string()),
                    pa.array(np.bincount(where, row, len(first)).astype(np.int64)),
                    pa.array(np.bincount(where, ~row, len(first)).astype(np.int64))], ["word", "toxic", "other"])
                done += len(texts)

    counts = (map_batches(sample.select("text", "toxic"), run, "word string, toxic bigint, other bigint")
              .groupBy("word").agg(F.sum("toxic"), F.sum("other")).toPandas())
    return {w: (int(t), int(o)) for w, t, o in counts.itertuples(index=False)}


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from documents (doc_id, text) that ``labels`` (doc_id, toxic) mark 0 or 1.

    At most ``rows`` labels are used, those whose ids hash lowest, so the choice depends on neither
    the order nor the number of documents. Three quarters train the spelling models, the rest the curve."""
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw"))
              .orderBy("draw").limit(rows))
    # The chosen labels are bounded by ``rows``, so they go to the texts.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic", (F.pmod("draw", F.lit(4)) == 0).alias("curve")).persist())
    spelling = SpellingModels(_word_counts(sample.where("not curve")))
    shared = docs.sparkSession.sparkContext.broadcast(spelling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = PieceMemory(shared.value.word_ratios)
        for batch in batches:
            x = np.concatenate([np.zeros((0, 2)), *(features(t, memory) for t in blocks(batch.column(0).to_pylist()))])
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)],
                                             ["mean", "clear", "toxic"])

    seen = map_batches(sample.where("curve").select("text", F.col("toxic").cast("double")), run,
                       "mean double, clear double, toxic double").toPandas().to_numpy(float)
    sample.unpersist()
    return ToxicityModel(spelling, fit_curve(seen[:, :2], seen[:, 2]))


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """The rows of ``docs`` with column ``name`` (replaced if it exists), 0 to 1, from the whole ``text``; a null
    or empty text gets the curve's value for no words."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = PieceMemory(shared.value.spelling.word_ratios)
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(shared.value.scores(t, memory) for t in blocks(texts))]))

    return docs.withColumn(name, toxicity("text"))
