"""Declarative data-quality checks, evaluated together in a single pass over each table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.changes import union_all

PASS, WARN, ERROR = "pass", "warn", "error"


class FailureUnit(Enum):
    """The unit in which failures are counted among the rows that match a check."""

    ROWS = "rows"
    VALUES = "distinct values"
    REPEATED_VALUES = "values that occur more than once"


@dataclass(frozen=True, eq=False)
class Check:
    """A column validation rule. ``selects`` matches the rows that count towards a failure."""

    test: str
    column: str
    selects: Column
    severity: str = ERROR
    counts: FailureUnit = FailureUnit.ROWS


@dataclass(frozen=True, eq=False)
class Suite:
    """A set of checks to run on ``rows``, reported under the name ``model``."""

    model: str
    rows: DataFrame
    checks: Sequence[Check]


def not_null(
    column: str, *, where: Column | None = None, severity: str = ERROR
) -> Check:
    """Check that ``column`` is not null, optionally only in rows matching ``where``."""
    is_null = F.col(column).isNull()
    return Check(
        "not_null", column, is_null if where is None else where & is_null, severity
    )


def unique(column: str, *, severity: str = ERROR) -> Check:
    """Check that ``column`` has no duplicate values. Nulls are ignored."""
    return Check(
        "unique",
        column,
        F.col(column).isNotNull(),
        severity,
        FailureUnit.REPEATED_VALUES,
    )


def accepted_values(
    column: str, accepted: Sequence[str], *, severity: str = ERROR
) -> Check:
    """Check that each value of ``column`` is exactly one of ``accepted``. Nulls are ignored."""
    is_invalid = ~F.col(column).isin(*accepted)
    return Check("accepted_values", column, is_invalid, severity, FailureUnit.VALUES)


def expect_no_rows(test_name: str, column: str, *, severity: str = ERROR) -> Check:
    """Check that a query for violations returns no rows. Each row counts as one failure."""
    return Check(test_name, column, F.lit(True), severity)


def run_checks(suites: Sequence[Suite], groups_df: DataFrame) -> DataFrame:
    """Return one row per group and check, with its ``failures`` count and ``status``.

    Each suite is grouped by the columns of ``groups_df``, which lists the expected groups. Empty
    groups pass. Rows are filtered and partially aggregated before the shuffle.
    """
    by = groups_df.columns
    model_checks = [(suite.model, check) for suite in suites for check in suite.checks]
    match_dfs, start_index = [], 0
    for suite in suites:
        match_dfs.append(_explode_check_matches(suite, by, start_index))
        start_index += len(suite.checks)
    counts_df = union_all(match_dfs).groupBy(*by, "_check", "_value").count()
    failure_unit = F.lit([check.counts.value for _, check in model_checks])[
        F.col("_check")
    ]
    failures = (
        F.when(failure_unit == FailureUnit.ROWS.value, F.col("count"))
        .when((failure_unit == FailureUnit.VALUES.value) | (F.col("count") > 1), 1)
        .otherwise(0)
    )
    check_indices = F.explode(F.sequence(F.lit(0), F.lit(len(model_checks) - 1))).alias(
        "_check"
    )
    totals_df = (
        counts_df.select(*by, "_check", failures.alias("failures"))
        .union(groups_df.distinct().select(*by, check_indices, F.lit(0)))
        .groupBy(*by, "_check")
        .agg(F.sum("failures").alias("failures"))
    )
    metadata = {
        "model": [model for model, _ in model_checks],
        "column_name": [check.column for _, check in model_checks],
        "test": [check.test for _, check in model_checks],
        "severity": [check.severity for _, check in model_checks],
    }
    metadata_cols = (
        F.lit(values)[F.col("_check")].alias(name) for name, values in metadata.items()
    )
    status = F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    return totals_df.select(*by, *metadata_cols, "failures").withColumn(
        "status", status
    )


def worst_status(status: Column) -> Column:
    """Aggregate to the most severe status: error, then warn, then pass."""
    return (
        F.when(F.bool_or(status == ERROR), ERROR)
        .when(F.bool_or(status == WARN), WARN)
        .otherwise(PASS)
    )


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with ``column_name`` and ``severity`` prepended."""
    if any(check.counts is FailureUnit.REPEATED_VALUES for check in checks):
        raise ValueError("uniqueness is no property of a single row; use repeated_keys")
    violations = [
        F.when(
            check.selects,
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.lit(check.severity).alias("severity"),
            ),
        )
        for check in checks
    ]
    exploded_df = df.filter(fails_any(checks)).select(
        F.inline(F.array(*violations)), "*"
    )
    return exploded_df.filter(F.col("column_name").isNotNull())


def fails_any(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true for rows matched by at least one of ``checks``."""
    predicate = F.lit(False)
    for check in checks:
        predicate = predicate | check.selects
    return predicate


def repeated_keys(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return duplicate keys with their row count and summary statistics for ``value_col``.

    Keys containing a null are ignored. A null value counts towards ``distinct_values``.
    """
    value_counts_df = df.dropna(subset=list(keys)).groupBy(*keys, value_col).count()
    return (
        value_counts_df.groupBy(*keys)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("distinct_values"),
            F.min(value_col).alias(f"min_{value_col}"),
            F.max(value_col).alias(f"max_{value_col}"),
        )
        .filter(F.col("copies") > 1)
    )


def _explode_check_matches(
    suite: Suite, by: Sequence[str], start_index: int
) -> DataFrame:
    """Return one row per input row and matching check, with the value for value-based checks."""
    entries = []
    for index, check in enumerate(suite.checks, start_index):
        value = F.lit(None) if check.counts is FailureUnit.ROWS else F.col(check.column)
        entry = F.struct(
            F.lit(index).alias("_check"), value.cast("string").alias("_value")
        )
        entries.append(F.when(check.selects, entry))
    matched_df = suite.rows.filter(fails_any(suite.checks))
    return matched_df.select(*by, F.inline(F.array(*entries))).filter(
        F.col("_check").isNotNull()
    )
