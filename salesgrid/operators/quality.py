"""Data-quality checks. Each check returns the violating rows; an empty result passes.

Checks are plain DataFrame plans (filters, anti joins, grouped counts), so they run on the
executors; only verdict rows, one per test, ever reach the driver.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesgrid.schemas import schema_from_columns


def check_unique(model: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, as ``unique_field``, ``n_records``."""
    return (model.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(model: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is NULL."""
    return model.where(F.col(column).isNull())


def check_accepted_values(model: DataFrame, column: str, values: list) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL is not flagged."""
    return (model.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(model: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """One ``from_field`` per row whose non-NULL ``column`` matches no ``to.field``."""
    parents = to.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    children = model.select(F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return children.join(parents, children["from_field"] == parents["_parent_key"], "left_anti")


def check_aggregated_unique(model: DataFrame, columns: list[str]) -> DataFrame:
    """Per column separately (not as a composite key): repeated non-NULL values as text.

    One scan: the columns are unpivoted to (column_name, value) pairs and counted together.
    """
    long = model.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("unique_field"))
        for c in columns])).alias("cell")).select("cell.*")
    return (long.where(F.col("unique_field").isNotNull())
            .groupBy("column_name", "unique_field")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_aggregated_not_null(model: DataFrame, columns: list[str]) -> DataFrame:
    """One ``column_name`` row per NULL cell among ``columns``."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (model.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name")))


# ----------------------------------------------------------------------------- business rules


def check_response_rate_range(dim_campaigns: DataFrame) -> DataFrame:
    return (dim_campaigns.where((F.col("response_rate") < 0) | (F.col("response_rate") > 100))
            .select("campaign_id", "campaign_name", "response_rate"))


def check_opportunity_accounts(fct_opportunities: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Deals whose account is NULL or missing from the account dimension."""
    keys = dim_accounts.select(F.col("account_id").alias("_dim_account_id"))
    f = fct_opportunities.select("opportunity_id", "account_id")
    return f.join(keys, f["account_id"] == keys["_dim_account_id"], "left_anti")


def check_amount_non_negative(fct_opportunities: DataFrame) -> DataFrame:
    return fct_opportunities.where(F.col("amount") < 0).select("opportunity_id", "amount")


def check_won_amount_positive(fct_opportunities: DataFrame) -> DataFrame:
    return (fct_opportunities.where(F.col("is_won") & (F.col("amount").isNull() | (F.col("amount") <= 0)))
            .select("opportunity_id", "amount", "is_won"))


def case_colliding_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Distinct ids equal once ASCII letters are folded to lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.translate(F.col(column), upper, upper.lower())
    return (df.where(F.col(column).isNotNull())
            .groupBy(folded.alias("folded_id"))
            .agg(F.count_distinct(column).alias("n_ids"), F.sort_array(F.collect_set(column)).alias("ids"))
            .where(F.col("n_ids") > 1))


class RowConstraintError(ValueError):
    """A batch breaks a row constraint; nothing of it may be written."""


def enforce_row_constraints(rows: DataFrame, key: str = "id", checks: dict[str, "F.Column"] | None = None) -> DataFrame:
    """Raise before writing when any row has a NULL key or fails a named check; else return ``rows``.

    All checks are counted in one aggregation on the executors.
    """
    conds = {"null key": F.col(key).isNull(), **(checks or {})}
    counts = rows.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conds.values())]).first()
    broken = {name: counts[f"c{i}"] for i, name in enumerate(conds) if counts[f"c{i}"]}
    if broken:
        raise RowConstraintError(", ".join(f"{n}: {k} rows" for n, k in broken.items()))
    return rows


def exactly_one_of(a: str, b: str) -> "F.Column":
    """Row check that fails when both or neither of two columns are set."""
    return F.col(a).isNull() == F.col(b).isNull()


# ----------------------------------------------------------------------------- verdicts

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "=": operator.eq,
        "==": operator.eq, "!=": operator.ne, "<>": operator.ne}
_THRESHOLD = re.compile(r"^\s*(>=|<=|!=|<>|==|=|>|<)\s*(-?\d+)\s*$")


def threshold(condition: str):
    """Parse a threshold such as ``'> 0'`` or ``'!= 0'`` into a Column predicate builder."""
    m = _THRESHOLD.match(condition)
    if not m:
        raise ValueError(f"threshold must look like '> 0', got {condition!r}")
    op, value = _OPS[m.group(1)], int(m.group(2))
    return lambda col: op(col, F.lit(value))


@dataclass(frozen=True)
class TestConfig:
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    where: str | None = None
    fail_calc: str = "count(*)"  # what the thresholds apply to: any aggregate of the violating rows, as SQL


def run_test(model: DataFrame, check, config: TestConfig = TestConfig(), store=None, name: str | None = None):
    """Apply ``config.where`` to the model, run ``check`` (model -> violations) and judge it.

    With a ``store`` and ``name`` the violating rows are kept, none after a clean run, and then the
    verdict, so a stored verdict always has its rows. Returns the verdict row as a one-row DataFrame.
    """
    filtered = model.where(config.where) if config.where else model
    violations = check(filtered)
    if store is None or name is None:
        return verdict(violations, config)
    kept = store.publish(f"failures/{name}", violations)
    return store.publish(f"{name}_verdict", verdict(kept, config))


def verdict(violations: DataFrame, config: TestConfig = TestConfig()) -> DataFrame:
    """One row: ``failures`` (what ``fail_calc`` gives over all violating rows, 0 for NULL), ``should_warn``, ``should_error``."""
    counted = violations.agg(F.coalesce(F.expr(config.fail_calc), F.lit(0)).alias("failures"))
    failures = F.col("failures")
    return counted.select(failures, threshold(config.warn_if)(failures).alias("should_warn"),
                          threshold(config.error_if)(failures).alias("should_error"))


# ----------------------------------------------------------------------------- contracts


class ContractError(ValueError):
    """A model does not match its declared columns, types or constraints."""


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def enforce_contract(model: DataFrame, declared_ddl: str, not_null: list[str] = (),
                     unique: list[str] = ()) -> DataFrame:
    """Check a model against declared columns and types (any order) and constraints.

    Returns the model with columns in declared order. Raises :class:`ContractError` on a count,
    name or type mismatch, or when a not-NULL or unique constraint is broken (checked with one
    aggregation per unique column on the executors).
    """
    declared = schema_from_columns(declared_ddl)
    want, have = _type_map(declared), _type_map(model.schema)
    if len(model.columns) != len(declared.fields):
        raise ContractError(f"expected {len(declared.fields)} columns, model has {len(model.columns)}")
    mismatched = sorted(c for c in set(want) | set(have) if want.get(c) != have.get(c))
    if mismatched:
        details = ", ".join(f"{c}: declared {want.get(c)}, model {have.get(c)}" for c in mismatched)
        raise ContractError(f"schema does not match the contract: {details}")
    checks = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in not_null]
    stats = model.agg(*checks).first() if checks else None
    broken = [c for c in not_null if stats[f"null__{c}"]]
    for c in unique:
        if check_unique(model, c).limit(1).count():
            broken.append(f"unique({c})")
    if broken:
        raise ContractError(f"constraints broken: {', '.join(broken)}")
    return model.select(*[f.name for f in declared.fields])


def compare_expected(actual: DataFrame, expected: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of either side without an equal row on the other (NULL equals NULL), tagged by side."""
    a = actual.select(*columns)
    e = expected.select(*columns)
    return (a.exceptAll(e).select(F.lit("actual").alias("actual_or_expected"), *columns)
            .unionByName(e.exceptAll(a).select(F.lit("expected").alias("actual_or_expected"), *columns)))
