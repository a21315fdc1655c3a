"""Sinks, row constraints, test verdicts with a row filter, SQL functions and CSV seeds."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import quality as q
from salesgrid.plans.records import register_sql_function
from salesgrid.sources.sinks import materialize_table, materialize_view, refresh_materialized_view, stored_result
from salesgrid.sources.store import TableStore


def test_views_tables_and_refreshes(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="salesgrid-sink-test-"))
    assert materialize_view(spark.range(4), "four_rows").count() == 4
    assert spark.sql("SELECT count(*) FROM four_rows").first()[0] == 4
    assert materialize_table(store, "t", spark.range(2)).count() == 2
    counter = {"n": 1}
    refresh_materialized_view(store, "mv", lambda: spark.range(counter["n"]))
    counter["n"] = 9
    assert stored_result(store, "mv").count() == 1
    refresh_materialized_view(store, "mv", lambda: spark.range(counter["n"]))
    assert stored_result(store, "mv").count() == 9


def test_row_constraints_raise_before_writing(spark):
    ok = spark.createDataFrame([("1", "L", None), ("2", None, "C")], "id string, lead string, contact string")
    assert q.enforce_row_constraints(ok, "id", {"one person": q.exactly_one_of("lead", "contact")}) is ok
    bad = spark.createDataFrame([(None, "L", None), ("2", "L", "C")], "id string, lead string, contact string")
    with pytest.raises(q.RowConstraintError) as err:
        q.enforce_row_constraints(bad, "id", {"one person": q.exactly_one_of("lead", "contact")})
    assert "null key: 1" in str(err.value) and "one person: 1" in str(err.value)


def test_run_test_applies_where_before_judging(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="salesgrid-verdict-test-"))
    model = spark.createDataFrame([(i, None if i % 3 == 0 else "x") for i in range(30)], "n int, v string")
    config = q.TestConfig(warn_if="> 0", error_if="> 5", where="n >= 15")
    r = q.run_test(model, lambda m: q.check_not_null(m, "v"), config, store, "v_not_null").first()
    assert (r["failures"], r["should_warn"], r["should_error"]) == (5, True, False)
    assert store.read("failures/v_not_null").count() == 5


def test_registered_sql_function(spark):
    register_sql_function(spark, "half_up_cents", "x DECIMAL(10,3)", "DECIMAL(10,2)", "CAST(ROUND(x, 2) AS DECIMAL(10,2))")
    assert spark.sql("SELECT half_up_cents(1.005)").first()[0] == Decimal("1.01")


def test_verdicts_by_any_measure(spark):
    """Made-up violating rows: two ids are missing in five rows."""
    rows = spark.createDataFrame([("a",)] * 4 + [("b",)], "missing string")
    by_id = q.TestConfig(warn_if="> 1", error_if="> 2", fail_calc="count(distinct missing)")
    assert tuple(q.verdict(rows, by_id).first()) == (2, True, False)
    assert tuple(q.verdict(rows, q.TestConfig(error_if="> 2")).first()) == (5, True, True)
    assert q.verdict(rows.limit(0), q.TestConfig(fail_calc="sum(length(missing))")).first().failures == 0
