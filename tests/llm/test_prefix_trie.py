"""Prefixes of conversations against brute force. The chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from salesgrid.llm import prefix_trie
from salesgrid.llm.prefix_trie import Parentheses, gathered_turns, prefix_nodes

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, spine int"


def brute_nodes(conversations):
    """{(smallest id, depth): numbers} of every prefix, from its members."""
    members = {}
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv, len(turns)))
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    found = {}
    for p in members:
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c, n in sorted(members[p]) if n == len(p))
        found[min(members[p])[0], len(p)] = (
            min(members[p[:-1]])[0] if p else None, len(members[p]), len(children[p]), sum(not children[q] for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q), sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("batch, shard_turns", [(1, 1), (4, 6), (10_000, 1 << 17)])
def test_nodes_equal_brute_force(spark, batch, shard_turns):
    """Small batches and shards make long spines that several shards share."""
    draw = random.Random(5)
    rows = [(i, [(draw.choice("ua"), " ".join("x" * draw.randrange(3))) for _ in range(draw.randrange(5))]) for i in range(150)]
    rows += [(1000 + i, [("u", "a common start"), ("a", "and its answer")]) for i in range(60)]
    rows += [(2000, None), (2001, [(None, None), ("", "")]), (2002, [("u", "long")] * 300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        nodes = prefix_nodes(spark.createDataFrame([(*r, 0) for r in rows + [(None, [("u", "x")])]], SCHEMA), shard_turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = {(n.conv_id, n.depth): tuple(n)[2:] for n in nodes}
    assert len(found) == len(nodes)
    assert found == brute_nodes(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "third"), (1, None, "s", None), (1, 0, None, "second"), (2, 0, "u", "b"), (2, 0, "u", "a"), (None, 0, "u", "x")]
    found = gathered_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("s", ""), ("", "second"), ("a", "third")], 2: [("u", "a"), ("u", "b")]}


def test_parentheses_close_where_a_stack_says():
    draw = random.Random(1)
    sequences = sorted({tuple(draw.randrange(3) for _ in range(draw.randrange(1, 9))) for _ in range(500)})
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) + 1
                    for a, b in zip(sequences, sequences[1:])]
    trie = Parentheses(np.array([len(s) + 1 for s in sequences]), np.array(shared))
    signs, stack, closes = np.diff(trie.levels[0], prepend=0), [], {}
    for place, sign in enumerate(signs[:2 * len(trie.opens)]):
        if sign > 0:
            stack.append(place)
        else:
            closes[stack.pop()] = place
    assert not stack and [closes[o] for o in trie.opens] == trie.closes.tolist()


def test_range_minima():
    values = np.random.default_rng(2).integers(0, 99, 50)
    first = np.repeat(np.arange(50), 50)
    end = np.tile(np.arange(1, 51), 50)
    first, end = first[end > first], end[end > first]
    assert prefix_trie.range_minima(values, first, end).tolist() == [values[a:b].min() for a, b in zip(first, end)]
