"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

Vectors are compared within a label only. Equal vectors become one node with a weight. A label's nodes are
dealt into blocks of bounded size, and every pair of blocks is one unit of work. There each block is
a cover tree: nested levels of centres whose radii halve. Two subtrees are descended together and dropped
as soon as their centres lie further apart than both covering radii and the threshold allow.

A unit returns one row per node: how many vectors it links to and the smallest node it is connected to,
so dense groups never turn into lists of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.workers import ship_package
from salesgrid.operators.components import connected_components
from salesgrid.session import ensure_checkpoint_dir

LEAST_COSINE = 0.93
BLOCK_NODES = 2048
_SLACK = 1e-9  # rounding of distances never drops a subtree


@dataclass
class Tree:
    """A cover-tree node: members, its centre among them and the largest distance from it to a member."""

    members: np.ndarray
    radius: float
    children: list[Tree] = field(default_factory=list)

    @property
    def centre(self) -> int:
        return int(self.members[0])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(2.0 - 2.0 * (x @ y.T), 0.0))


def cover_tree(units: np.ndarray, members: np.ndarray, cover: float = 2.0) -> Tree:
    """The tree over ``members`` (rows of ``units``), whose first one is the centre. Children cover half the
    distance; the centre is also its first child's."""
    away = _distances(units[members], units[members[:1]])[:, 0]
    away[0] = 0.0
    tree = Tree(members, float(away.max()))
    if len(members) == 1:
        return tree
    while tree.radius <= cover / 2 and cover > 1e-6:
        cover /= 2
    rest = members
    while len(rest):
        near = _distances(units[rest], units[rest[:1]])[:, 0] <= cover / 2
        near[0] = True
        tree.children.append(rest[near])
        rest = rest[~near]
    if len(tree.children) == 1:  # all but equal: no smaller radius parts them
        tree.children = [Tree(members[i:i + 1], 0.0) for i in range(len(members))]
    else:
        tree.children = [cover_tree(units, m, cover / 2) for m in tree.children]
    return tree


def linked_pairs(units: np.ndarray, left: Tree, right: Tree, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of a member of each tree whose cosine is ``least`` or more."""
    reach = np.sqrt(2.0 - 2.0 * least) + _SLACK
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    waiting = [([left], [right])]
    while waiting:
        xs, ys = waiting.pop()
        cosines = units[[x.centre for x in xs]] @ units[[y.centre for y in ys]].T
        apart = np.sqrt(np.maximum(2.0 - 2.0 * cosines, 0.0))
        radii = np.add.outer([x.radius for x in xs], [y.radius for y in ys])
        single = np.logical_and.outer([not x.children for x in xs], [not y.children for y in ys])
        i, j = np.nonzero(single & (cosines >= least))
        found.append((np.array([x.centre for x in xs])[i], np.array([y.centre for y in ys])[j]))
        for i, j in zip(*np.nonzero(~single & (apart <= radii + reach))):
            waiting.append((xs[i].children or [xs[i]], ys[j].children or [ys[j]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _smallest_connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest one that the links connect it with."""
    least = np.arange(count)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        np.minimum.at(new, least, new.copy())
        new = new[new]
        if (new == least).all():
            return least
        least = new


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, links, root) for the nodes of one or two blocks (column ``side``) that have links there."""
    rows = rows.sort_values("node", ignore_index=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    units = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    trees = [cover_tree(units, np.flatnonzero(rows["side"] == s)) for s in sorted(rows["side"].unique())]
    a, b = linked_pairs(units, trees[0], trees[-1], LEAST_COSINE)
    if len(trees) == 1:
        a, b = a[a < b], b[a < b]
    weights = rows["weight"].to_numpy()
    links = np.bincount(a, weights[b], len(rows)) + np.bincount(b, weights[a], len(rows))
    roots = _smallest_connected(len(rows), a, b)
    some = links > 0
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes[some], "links": links[some].astype(np.int64), "root": nodes[roots[some]]})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Rows with a null label or a vector that is null, empty, all zero or holds a null or non-finite component
    link with nothing. Vectors of different length under one label aren't compared."""
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    # Equal vectors meet by a hash of label and components; their smallest id is the node.
    rows = rows.select("vec_id", "label", "embedding", F.when(F.col("usable"), F.xxhash64(
        "label", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))).alias("same"))
    nodes = (rows.where("same is not null").groupBy("same")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("label").alias("label"),
                  F.first("embedding").alias("embedding"))
             .withColumn("part", F.concat_ws(":", "label", F.size("embedding"))).checkpoint())
    sizes = nodes.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    dealt = nodes.join(sizes, "part").withColumn("block", F.pmod("same", "blocks").cast("int"))
    units = dealt.select(
        "part", "node", "weight", "embedding", F.col("block").alias("side"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "part", "node", "weight", "embedding", "side",
        F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"))
    # A block meets itself in (x, x); in (x, y) only members of different blocks are compared.
    found = units.groupBy("part", "x", "y").applyInPandas(
        compare_blocks, "node bigint, links bigint, root bigint").checkpoint()
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("same", "node", "weight").join(links, "node", "left").join(groups, "node", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    component = F.coalesce("root", "vec_id")
    return rows.join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
