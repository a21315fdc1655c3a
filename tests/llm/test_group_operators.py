"""Operators that group similar rows, against brute force. Texts and vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from salesgrid.llm import jaccard_join, vector_groups


def brute_groups(count, linked):
    root = list(range(count))
    for i in range(count):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    return root


@pytest.mark.parametrize("crowded, neighbours", [(100_000, 16), (3, 2)])
def test_jaccard_groups_equal_brute_force(spark, monkeypatch, crowded, neighbours):
    """The small settings deal n-grams to several tasks and compare neighbours in several goes."""
    monkeypatch.setattr(jaccard_join, "CROWDED", crowded)
    monkeypatch.setattr(jaccard_join, "NEIGHBOURS", neighbours)
    draw = random.Random(3)
    texts = [None, "", " \n", "one two", "one two", "ONE two"]
    for _ in range(12):  # families of edited copies, long enough for chains of links
        text = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 30, 90]))]
        for _ in range(8):
            texts.append(" ".join(text))
            text = text[:]
            text[draw.randrange(len(text))] = f"v{draw.randrange(999)}"
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = brute_groups(len(texts), lambda i, j: bool(sets[i] | sets[j]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, node string")
    found = {r.doc_id: (r.size, r.component_id) for r in jaccard_join.similar_groups(docs.repartition(4)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_sets_that_only_share_rare_grams_make_no_pair(spark):
    """Numbers stand for made-up n-grams: sets 1 and 2 meet at three of 60, and set 3 differs from 1 in two."""
    sets = {1: np.arange(60), 2: np.r_[:3, 100:157], 3: np.r_[:58, 200:202]}
    rows = [(gram, 0, node, node, 60, gram, node, 3, *jaccard_join.sketch(grams.astype(np.uint64)).tolist())
            for node, grams in sets.items() for gram in range(3)]
    names = ["gram", "salt", "rank", "node", "size", "place", "root", "largest", *jaccard_join.SKETCH]
    mixed = spark.createDataFrame(rows, ", ".join(f"{n} bigint" for n in names))
    assert [tuple(r) for r in jaccard_join._unconnected(mixed).collect()] == [(1, 3)]
    assert [tuple(r) for r in jaccard_join._neighbours(mixed, 16).collect()] == [(1, 3)]


def test_pairs_of_a_growing_group_do_not_grow_with_its_square(spark, monkeypatch):
    """Copies of one made-up text: those with three words changed are only like those with one, and not like the smallest."""
    rng, compared, whole = random.Random(5), [], jaccard_join._unconnected
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(200 if i else 199)]
        for at in rng.sample(range(5, 195), 3 if i % 3 == 0 else 1):
            words[at] = f"x{rng.random()}"
        texts.append(" ".join(words))

    def listed(mixed):
        pairs = whole(mixed)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_unconnected", listed)
    groups = jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert groups.select("component_id").distinct().count() == 1
    assert sum(compared) <= len(texts), compared


def test_near_duplicates_go_by_row_when_ids_repeat(spark):
    """Made-up rows: an id shared by a copy and another text, near copies under one id, and missing ids."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, f"{c} end"), (None, a), (None, "only here and nowhere else at all"),
            (4, ""), (4, ""), (5, None), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    found = sorted((r.doc_id or 0, (r.text or "")[:4]) for r in kept)
    assert found == [(0, ""), (0, "only"), (1, "a0 a"), (2, "b0 b"), (3, "c0 c"), (4, ""), (5, "")]


def test_near_duplicates_keep_the_smallest_id(spark):
    text = " ".join(f"a{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text), (1, f"{text} end"), (2, "another text of some words"), (4, "")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 2, 4]


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = np.concatenate([c + draw.normal(size=(12, 16)) * s for c, s in zip(centres, np.linspace(0, 0.5, 12))])
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.astype(np.float32).tolist(), labels[i]) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None),
           (905, [None] * 16, 1)]
    exact = np.array([r[1] for r in rows])
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= vector_groups.LEAST_COSINE
    linked &= np.equal.outer(labels, labels)
    root = brute_groups(len(rows), lambda i, j: linked[i, j])
    monkeypatch.setattr(vector_groups, "BLOCK_NODES", 20)
    found = vector_groups.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    expected = {i: (int(linked[i].sum()) - 1, root[i], root[i] == i) for i in range(len(rows))}
    assert got == expected | {i: (0, i, True) for i in range(900, 906)}
    assert sum(n for n, _, _ in expected.values()) > 100
