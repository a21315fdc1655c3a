"""Walking parent-pointer trees (user management chains, campaign parents) with joins.

* Depth and root: pointer jumping. Every node keeps its furthest known ancestor and the steps to
  it; each round joins the table with itself so the jump length doubles, which takes about
  log2(depth) rounds. A chain that revisits a node never reaches a root; once its steps exceed
  the number of nodes it is marked cyclic (NULL depth and root).
* Subtree totals (descendant counts, summed measures): rolled up one level at a time from the
  deepest level, each level a grouped sum into the parents, so the work is linear in the
  number of nodes and no ancestor/descendant pair list is built.
* Nodes on looping chains only have looping nodes below them. A node on a cycle has its whole
  component below it; other looping nodes have their hanging subtree, rolled up once the cycles
  are cut.

Each round's result is checkpointed so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_edges(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(node, parent) with the parent kept only when it is itself a node."""
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    edges = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("_raw_parent"))
    return (edges.join(ids, edges["_raw_parent"] == ids["_pid"], "left")
            .select("node", F.col("_pid").alias("parent")))


def depth_and_root(edges: DataFrame) -> DataFrame:
    """(node, parent, depth, root); depth and root are NULL for nodes on looping chains."""
    n_nodes = edges.count()
    state = _cut(edges.select(
        "node", "parent",
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done")))
    while True:
        pending = state.where(~F.col("done") & (F.col("dist") <= n_nodes)).limit(1).count()
        if pending == 0:
            break
        t = state.select(F.col("node").alias("t_node"), F.col("anc").alias("t_anc"),
                         F.col("dist").alias("t_dist"), F.col("done").alias("t_done"))
        joined = state.join(t, state["anc"] == t["t_node"], "left")
        active = ~F.col("done") & (F.col("dist") <= n_nodes)
        # Ancestor is a root: finished. Ancestor already knows its root: finished through it.
        # Otherwise jump to the ancestor's ancestor, doubling the jump length.
        reached_root = active & F.col("t_anc").isNull()
        jump = active & ~reached_root
        state = _cut(joined.select(
            "node", "parent",
            F.when(jump, F.col("t_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(jump, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            (F.col("done") | reached_root | (jump & F.col("t_done"))).alias("done")))
    return state.select(
        "node", "parent",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.coalesce(F.col("anc"), F.col("node"))).alias("root"))


def subtree_totals(tree: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Totals over each node's subtree (itself included) for acyclic nodes.

    ``tree`` has node, parent, depth and the measure columns; ``measures`` maps each measure to
    the output column holding its subtree total. Adds ``subtree_nodes``.
    """
    acyclic = tree.where(F.col("depth").isNotNull())
    max_depth = acyclic.agg(F.max("depth")).first()[0]
    acc = _cut(acyclic.select("node", "parent", "depth", F.lit(1).cast("long").alias("subtree_nodes"),
                              *[F.col(m).alias(out) for m, out in measures.items()]))
    totals = ["subtree_nodes", *measures.values()]
    for level in range(max_depth or 0, 0, -1):
        child_sums = (acc.where(F.col("depth") == level).groupBy(F.col("parent").alias("_p"))
                      .agg(*[F.sum(c).alias(f"_add_{c}") for c in totals]))
        joined = acc.join(child_sums, acc["node"] == child_sums["_p"], "left")
        acc = _cut(joined.select("node", "parent", "depth", *[
            (F.col(c) + F.coalesce(F.col(f"_add_{c}"), F.lit(0))).cast(acc.schema[c].dataType).alias(c)
            for c in totals]))
    return acc.drop("parent", "depth")


def _jump(state: DataFrame, rounds: int, extra: str | None = None) -> DataFrame:
    """``rounds`` doubling steps over (node, ptr[, extra]): ptr becomes the 2**rounds-th ancestor;
    ``extra`` (when given) accumulates the minimum along the way."""
    for _ in range(rounds):
        t = state.select(F.col("node").alias("_t_node"), F.col("ptr").alias("_t_ptr"),
                         *([F.col(extra).alias("_t_extra")] if extra else []))
        j = state.join(t, state["ptr"] == t["_t_node"], "left")
        cols = ["node", F.col("_t_ptr").alias("ptr")]
        if extra:
            cols.append(F.least(F.col(extra), F.col("_t_extra")).alias(extra))
        state = _cut(j.select(*cols))
    return state


def looping_subtree_totals(tree: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Subtree totals for nodes whose chain loops, without listing ancestor pairs.

    Every looping chain ends in a cycle. A node on a cycle has its whole component (the cycle and
    the trees hanging into it) below it; a node of a hanging tree has only its own subtree below
    it. Cycle nodes are found by jumping 2**k >= n steps (which always lands on the cycle), each
    cycle is labelled by its smallest node id through min-pointer-jumping, and the hanging trees
    are rolled up level by level once the cycles are cut.
    """
    looping = tree.where(F.col("depth").isNull()).select("node", "parent", *measures)
    n = looping.count()
    if n == 0:
        schema = tree.select(F.col("node"), F.lit(1).cast("long").alias("subtree_nodes"),
                             *[F.col(m).alias(out) for m, out in measures.items()]).schema
        return tree.sparkSession.createDataFrame([], schema)
    rounds = max(1, (n - 1).bit_length())
    landed = _jump(looping.select("node", F.col("parent").alias("ptr")), rounds)
    on_cycle = landed.select(F.col("ptr").alias("node")).distinct()
    cycle_edges = looping.join(on_cycle, "node", "left_semi").select(
        "node", F.col("parent").alias("ptr"), F.least(F.col("node"), F.col("parent")).alias("cycle_id"))
    cycle_ids = _jump(cycle_edges, rounds, extra="cycle_id").select("node", "cycle_id")
    component = (landed.join(cycle_ids.select(F.col("node").alias("ptr"), "cycle_id"), "ptr")
                 .select("node", "cycle_id"))
    totals = (looping.join(component, "node").groupBy("cycle_id")
              .agg(F.count(F.lit(1)).alias("subtree_nodes"),
                   *[F.sum(m).alias(out) for m, out in measures.items()]))
    cycle_totals = cycle_ids.join(totals, "cycle_id").drop("cycle_id")
    # Cut every cycle: cycle nodes become roots of the trees hanging into them.
    cut = (looping.join(on_cycle.withColumn("_on_cycle", F.lit(True)), "node", "left")
           .select("node", F.when(F.col("_on_cycle"), F.lit(None)).otherwise(F.col("parent")).alias("parent"),
                   *measures))
    forest = depth_and_root(cut.select("node", "parent")).join(cut.drop("parent"), "node")
    hanging = subtree_totals(forest, measures).join(on_cycle, "node", "left_anti")
    return hanging.unionByName(cycle_totals.select(*hanging.columns))


def hierarchy_rollup(nodes: DataFrame, id_col: str, parent_col: str, measures: DataFrame,
                     measure_cols: dict[str, str]) -> DataFrame:
    """Depth, root, descendant count and subtree totals per node.

    ``measures`` holds (node, <measure columns>) per node; nodes without a row contribute 0.
    Returns node, depth, root, descendants and one column per ``measure_cols`` value.
    """
    edges = parent_edges(nodes, id_col, parent_col)
    tree = depth_and_root(edges)
    zero_filled = tree.join(measures, "node", "left").select(
        "node", "parent", "depth", "root",
        *[F.coalesce(F.col(m), F.lit(0).cast(measures.schema[m].dataType)).alias(m) for m in measure_cols])
    totals = subtree_totals(zero_filled, measure_cols).unionByName(looping_subtree_totals(zero_filled, measure_cols))
    return (tree.join(totals, "node", "left")
            .select("node", "depth", "root",
                    (F.col("subtree_nodes") - 1).cast("bigint").alias("descendants"),
                    *measure_cols.values()))
