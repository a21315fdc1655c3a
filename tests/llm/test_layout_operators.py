"""Fill-in-the-middle examples and sharding, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesgrid.llm.fill_in_middle import ChunkMemory, TokenLimits, fill_in_middle, original_text
from salesgrid.llm.rendezvous import number_within_shards, shard_after_growth, shard_of

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def some_texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    passage = " ".join(f"shared{draw.randrange(999)}" for _ in range(400))
    texts = ["", " ", "\n\t ", "one", " one", "one ", "été \U0001f600 x  ", "a" * 5000, " " * 3000, "ab " * 2000]
    while len(texts) < count:
        own = "".join(draw.choice(["a", "bé", " ", "\n", "\U0001f600", "x "]) for _ in range(draw.choice([3, 40, 900])))
        texts.append(own + draw.choice(["", passage]) + own[::-1])
    return texts


def plain_example(doc_id, text):
    """The same example by slicing the list of tokens."""
    text = text or ""
    tokens = TOKEN.findall(text)
    h = [int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_token_limit_is_found():
    texts = some_texts(60, 1)
    memory = ChunkMemory(limit=20_000)  # is emptied a few times
    for i in range(0, len(texts), 20):
        block = texts[i:i + 20]
        limits = TokenLimits(block, memory)
        for row, text in enumerate(block):
            tokens = TOKEN.findall(text)
            assert limits.counts[row] == len(tokens)
            for k in range(0, len(tokens) + 1, max(1, len(tokens) // 50)):
                assert limits.position(row, k) == len("".join(tokens[:k]))


def test_examples_equal_plain_version_and_can_be_undone(spark):
    rows = list(enumerate([*some_texts(300, 2), "holds <M> already", "nearly <P", "<", None, "<P a b <S c d <"]))
    rows += [(5, "one two three")] * 3 + [(None, "no id here at all"), (None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, form string, n int")
    made = fill_in_middle(docs.repartition(5)).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r) for r in made) == Counter((i, *plain_example(i, t), t or "") for i, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_examples_of_an_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_shards_follow_their_weights_and_few_keys_move(spark):
    weights = [1.0, 2.0, 5.0]
    keys = spark.range(40_000).withColumn("shard", shard_of(F.col("id"), weights))
    keys = keys.withColumns({"grown": shard_after_growth(F.col("id"), F.col("shard"), weights, [2.0]),
                             "anew": shard_of(F.col("id"), [*weights, 2.0])}).persist()
    shares = {r.shard: r["count"] / 40_000 for r in keys.groupBy("shard").count().collect()}
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8}, abs=0.01)
    assert keys.where("grown != anew").isEmpty() and keys.where("grown != shard and grown != 3").isEmpty()
    assert keys.where("grown = 3").count() / 40_000 == pytest.approx(0.2, abs=0.01)
    keys.unpersist()


def test_shards_need_positive_weights():
    for weights in ([], [1.0, 0.0]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), weights)


def test_places_are_gapless_even_for_one_hot_key(spark):
    rows = spark.range(0, 3000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.lit("x").alias("part"), F.lit(1).alias("place"))
    placed = number_within_shards(rows.withColumn("shard", shard_of(F.col("key"), [1.0] * 5))).collect()
    assert len(placed) == 3000 and {(r.part, r.place) for r in placed} == {("x", 1)}
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in placed if r.key is None}) == 1
    none = spark.createDataFrame([], "key bigint, shard int")
    assert number_within_shards(none).count() == 0
