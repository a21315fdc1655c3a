"""Operators on small hand-made tables: incremental strategies, schema evolution, history,
checks and contracts, hierarchies and bounded top-n, each against the expected rows or a
brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import incremental as inc
from salesgrid.operators import quality as q
from salesgrid.operators.aggregates import listagg, top_n_per_group
from salesgrid.operators.hierarchy import hierarchy_rollup

T = "id string, v string, n int"


def rows(df, *cols):
    return sorted((tuple(r[c] for c in (cols or df.columns)) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


# ----------------------------------------------------------------------------- incremental


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "old", 1), ("b", "keep", 2)], T)
    batch = spark.createDataFrame([("a", None, None), ("c", "new", 3)], T)
    once = inc.upsert(target, batch, "id")
    assert rows(once) == [("a", None, None), ("b", "keep", 2), ("c", "new", 3)]
    assert rows(inc.upsert(once, batch, "id")) == rows(once)


def test_merge_update_to_null_sticks_and_null_key_is_inserted(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], T)
    batch = spark.createDataFrame([("a", "x2", None), (None, "orphan", 9)], T)
    out = inc.merge(target, batch, "id", update_columns=["n"])
    got = {r["id"]: (r["v"], r["n"]) for r in out.collect()}
    assert got["a"] == ("x", None) and got["b"] == ("y", 2) and got[None] == ("orphan", 9)
    with pytest.raises(ValueError):
        inc.merge(target, batch, "id", update_columns=["n"], exclude_columns=["v"])


def test_delete_insert_keeps_rows_with_null_predicate(spark):
    target = spark.createDataFrame([("a", "old", 1), ("b", "old", None), ("c", "old", 5)], T)
    batch = spark.createDataFrame([("a", "new", 1), ("b", "new", 2), ("a", "dup", 1), (None, "nokey", 0)], T)
    out = inc.delete_insert(target, batch, "id", lambda t: t["n"] > 0)
    got = sorted((r["id"] or "", r["v"]) for r in out.collect())
    assert got == [("", "nokey"), ("a", "dup"), ("a", "new"), ("b", "new"), ("b", "old"), ("c", "old")]


def test_insert_overwrite_and_append(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", None)], T)
    batch = spark.createDataFrame([("a", "z", 3)], T)
    assert rows(inc.insert_overwrite(target, batch, lambda t: t["n"] >= 1)) == [("a", "z", 3), ("b", "y", None)]
    assert rows(inc.insert_overwrite(target, batch)) == [("a", "z", 3)]
    assert inc.append(target, batch).count() == 3


def test_schema_evolution_policies(spark):
    target = spark.createDataFrame([("a", "x", 1)], T)
    batch = spark.createDataFrame([("b", 2.5, "r")], "id string, n double, extra string")
    t, b = inc.evolve_schema(target, batch, "ignore")
    assert t.columns == ["id", "v", "n"] and b.columns == ["id", "v", "n"]
    t, b = inc.evolve_schema(target, batch, "append_new_columns")
    assert t.columns == ["id", "v", "n", "extra"] and t.first()["extra"] is None
    t, b = inc.evolve_schema(target, batch, "sync_all_columns")
    assert t.columns == ["id", "n", "extra"] and dict(t.dtypes)["n"] == "double"
    with pytest.raises(inc.SchemaChangeError):
        inc.evolve_schema(target, batch, "fail")
    assert inc.evolve_schema(target, batch, "no_such_policy")[0].columns == ["id", "v", "n"]


# ----------------------------------------------------------------------------- history

H = "id string, v string, ts timestamp_ntz"


def ts(day, hour=0):
    return dt.datetime(2025, 6, day, hour)


# ----------------------------------------------------------------------------- checks and contracts


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([("a", "X"), ("a", None), ("b", "bad"), (None, "X")], "id string, s string")
    assert rows(q.check_unique(df, "id")) == [("a", 2)]
    assert q.check_not_null(df, "id").count() == 1
    assert rows(q.check_accepted_values(df, "s", ["X"])) == [("bad", 1)]
    parents = spark.createDataFrame([("a",)], "pid string")
    assert rows(q.check_relationships(df, "id", parents, "pid")) == [("b",)]
    assert rows(q.check_aggregated_unique(df, ["id", "s"])) == [("id", "a", 2), ("s", "X", 2)]
    assert rows(q.check_aggregated_not_null(df, ["id", "s"])) == [("id",), ("s",)]


def test_business_rules_on_zero_and_null_amounts(spark):
    fct = spark.createDataFrame([("o1", None, True), ("o2", 0, True), ("o3", -5, False), ("o4", 0, None)],
                                "opportunity_id string, amount int, is_won boolean")
    assert rows(q.check_amount_non_negative(fct)) == [("o3", -5)]
    assert [r[0] for r in rows(q.check_won_amount_positive(fct))] == ["o1", "o2"]


def test_verdict_thresholds(spark):
    v = spark.range(7)
    r = q.verdict(v, q.TestConfig(warn_if="> 0", error_if="> 100")).first()
    assert (r["failures"], r["should_warn"], r["should_error"]) == (7, True, False)
    with pytest.raises(ValueError):
        q.threshold("more than 3")


def test_contract_enforcement(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    assert q.enforce_contract(df, "n int, k string", not_null=["k"], unique=["k"]).columns == ["n", "k"]
    with pytest.raises(q.ContractError):
        q.enforce_contract(df, "n bigint, k string")
    with pytest.raises(q.ContractError):
        q.enforce_contract(df, "k string")
    dup = spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int")
    with pytest.raises(q.ContractError):
        q.enforce_contract(dup, "k string, n int", unique=["k"])


def test_compare_expected_tags_each_side(spark):
    a = spark.createDataFrame([("1", None), ("2", "x")], "id string, v string")
    e = spark.createDataFrame([("1", None), ("2", "y"), ("3", "z")], "id string, v string")
    assert rows(q.compare_expected(a, e, ["id", "v"])) == [("actual", "2", "x"), ("expected", "2", "y"),
                                                           ("expected", "3", "z")]


def test_case_colliding_ids(spark):
    df = spark.createDataFrame([("001aB",), ("001Ab",), ("001ab",), ("001zz",)], "id string")
    r = q.case_colliding_ids(df).first()
    assert (r["folded_id"], r["n_ids"], r["ids"]) == ("001ab", 3, ["001Ab", "001aB", "001ab"])


# ----------------------------------------------------------------------------- hierarchy


def brute_force_tree(edges):
    ids = set(edges)
    parent = {k: (p if p in ids else None) for k, p in edges.items()}
    out = {}
    for node in ids:
        seen, cur, depth = {node}, node, 0
        while parent[cur] is not None and parent[cur] not in seen:
            seen.add(parent[cur])
            cur, depth = parent[cur], depth + 1
        looping = parent[cur] is not None
        out[node] = (None, None) if looping else (depth, cur)
    desc = {n: 0 for n in ids}
    for node in ids:
        seen, cur = {node}, parent[node]
        while cur is not None and cur not in seen:
            desc[cur] += 1
            seen.add(cur)
            cur = parent[cur]
    return out, desc


def test_hierarchy_matches_brute_force_with_cycle_and_orphans(spark):
    # Made-up tree: a chain, a wide level, an unknown parent, and a 3-node loop with a hanger.
    edges = {"r": None, "a": "r", "b": "a", "c": "b", "d": "a", "e": "ghost", "x": "y", "y": "z", "z": "x",
             "h": "x"}
    edges.update({f"w{i}": "r" for i in range(5)})
    nodes = spark.createDataFrame(list(edges.items()), "id string, parent_id string")
    measures = spark.createDataFrame([(k, 1) for k in edges], "node string, m int")
    got = {r["node"]: r for r in hierarchy_rollup(nodes, "id", "parent_id", measures, {"m": "m_total"}).collect()}
    tree, desc = brute_force_tree(edges)
    for node in edges:
        assert (got[node]["depth"], got[node]["root"]) == tree[node], node
        assert got[node]["descendants"] == desc[node], node
        assert got[node]["m_total"] == desc[node] + 1, node


# ----------------------------------------------------------------------------- bounded top-n


def test_top_n_per_group_matches_brute_force_on_a_hot_group(spark):
    rnd = random.Random(7)
    data = [("hot" if i % 3 else f"g{i % 11}", f"id{i:05d}", rnd.choice([None, *range(20)])) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, id string, k int")
    got = top_n_per_group(df, ["g"], [F.col("k").asc_nulls_last()], 5, "id", salt_buckets=8)
    got_rows = sorted((r["g"], r["position"], r["id"]) for r in got.collect())
    expected = []
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[2] is None, d[2] or 0, d[1]))[:5]
        expected += [(g, i + 1, d[1]) for i, d in enumerate(members)]
    assert got_rows == sorted(expected)


def test_listagg_null_takes_a_place(spark):
    df = spark.createDataFrame([("a", "1", "x", 1), ("a", "2", None, 2), ("a", "3", "z", 3), ("a", "4", "w", 4)],
                               "g string, id string, name string, k int")
    out = listagg(df, ["g"], "name", [F.col("k").asc()], "id", delimiter=", ", limit=3).first()
    assert out["name"] == "x, z"


def test_merge_predicate_is_part_of_the_match_and_no_key_appends(spark):
    target = spark.createDataFrame([("a", "old", 1), ("b", "old", 5)], T)
    batch = spark.createDataFrame([("a", "new", 1), ("b", "new", 5)], T)
    out = inc.merge(target, batch, "id", predicate=lambda t: t["n"] > 2)
    assert rows(out) == [("a", "new", 1), ("a", "old", 1), ("b", "new", 5)]
    assert inc.merge(target, batch, None).count() == 4


def test_hierarchy_with_two_cycles_and_long_hangers(spark):
    # Made-up parent links: a 4-cycle with a chain of three hanging into it, a self-loop with a
    # child, and an ordinary tree.
    edges = {"c1": "c2", "c2": "c3", "c3": "c4", "c4": "c1", "h1": "c3", "h2": "h1", "h3": "h2",
             "s": "s", "sk": "s", "r": None, "t1": "r", "t2": "t1"}
    nodes = spark.createDataFrame(list(edges.items()), "id string, parent_id string")
    measures = spark.createDataFrame([(k, 2) for k in edges], "node string, m int")
    got = {r["node"]: r for r in hierarchy_rollup(nodes, "id", "parent_id", measures, {"m": "m_total"}).collect()}
    tree, desc = brute_force_tree(edges)
    for node in edges:
        assert (got[node]["depth"], got[node]["root"]) == tree[node], node
        assert got[node]["descendants"] == desc[node], node
        assert got[node]["m_total"] == 2 * (desc[node] + 1), node
