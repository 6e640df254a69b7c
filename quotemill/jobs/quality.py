"""Run data quality checks, persist the failures, and enforce the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import RATE_FEEDS
from quotemill.operators.checks import ERROR, PASS, failing_rows, run_checks
from quotemill.plans import marts, quality
from quotemill.plans.staging import stage_rates
from quotemill.sources.tables import partition_for_parsing
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class CheckFailure(NamedTuple):
    """A failed check, aggregated across the markets where it failed."""

    status: str
    model: str
    column_name: str
    test: str
    markets: int
    failures: int

    def __str__(self) -> str:
        return (
            f"{self.test} of {self.model}.{self.column_name}: "
            f"{self.failures} failures in {self.markets} markets"
        )


class QualityError(RuntimeError):
    """At least one blocking check failed."""


def run_critical_checks(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], markets: DataFrame
) -> DataFrame:
    """Run all but the anomaly check on staged data and stored marts; write and return the report."""
    return warehouse.critical_report.replace(
        _run_critical_checks(warehouse, staged, markets)
    )


def check_loaded_since(
    warehouse: Warehouse, since: datetime, markets: DataFrame
) -> DataFrame:
    """Run the critical checks on the stored marts and on documents loaded from ``since`` onward.

    Older documents are not checked, so the full report is left unchanged. Results are written to
    ``partial_report``, with their scope recorded in ``loaded_since``.
    """
    raw = {feed: warehouse.raw[feed].loaded_between(since) for feed in RATE_FEEDS}
    report = _run_critical_checks(
        warehouse, stage_rates(partition_for_parsing(raw)), markets
    )
    return warehouse.partial_report.replace(
        report.withColumn("loaded_since", F.lit(since))
    )


def run_anomaly_check(warehouse: Warehouse, markets: DataFrame) -> DataFrame:
    """Write the anomalies in the stored spreads, then write and return the anomaly check report."""
    anomalies = flag_anomalies(warehouse, warehouse.daily_spreads.read())
    return warehouse.anomaly_report.replace(
        run_checks([quality.anomaly_suite(anomalies)], markets)
    )


def run_all_checks(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], markets: DataFrame
) -> DataFrame:
    """Run the critical checks, then the anomaly check, even if the critical checks raise."""
    try:
        run_critical_checks(warehouse, staged, markets)
    finally:
        run_anomaly_check(warehouse, markets)
    return read_report(warehouse)


def read_report(warehouse: Warehouse) -> DataFrame:
    """Return the stored result of every check for every market."""
    return warehouse.critical_report.read().union(warehouse.anomaly_report.read())


def flag_anomalies(warehouse: Warehouse, spreads: DataFrame) -> DataFrame:
    """Write and return the anomalous daily spreads. They log a warning but never fail the run."""
    anomalies = warehouse.spread_anomalies.replace(marts.spread_anomalies(spreads))
    if anomaly_count := anomalies.count():
        logger.warning(
            "%d daily spreads lie outside their market's bounds", anomaly_count
        )
    return anomalies


def findings(report: DataFrame) -> list[CheckFailure]:
    """Log and return one entry for each check that failed in at least one market."""
    summary = (
        report.filter(F.col("status") != PASS)
        .groupBy("status", "model", "column_name", "test")
        .agg(F.count("*"), F.sum("failures"))
    )
    failures = sorted(CheckFailure(*row) for row in summary.collect())
    for failure in failures:
        logger.log(
            logging.ERROR if failure.status == ERROR else logging.WARNING, "%s", failure
        )
    return failures


def enforce_quality_gate(failures: Sequence[CheckFailure]) -> None:
    """Raise ``QualityError`` if any failure has error status. Warnings are non-blocking."""
    if errors := [failure for failure in failures if failure.status == ERROR]:
        raise QualityError("; ".join(map(str, errors)))


def quarantine_null_quotes(warehouse: Warehouse, quotes: DataFrame) -> dict[str, int]:
    """Quarantine quotes that fail a not-null check; log and return failure counts per column."""
    checks = quality.quote_null_checks()
    rejected = warehouse.rejected_quotes.replace(failing_rows(quotes, checks))
    rejected_counts = dict(rejected.groupBy("column_name").count().collect())
    failure_counts = {
        check.column: rejected_counts.get(check.column, 0) for check in checks
    }
    for column, count in failure_counts.items():
        logger.log(
            logging.WARNING if count else logging.INFO,
            "%d quotes lack %s",
            count,
            column,
        )
    return failure_counts


def _run_critical_checks(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], markets: DataFrame
) -> DataFrame:
    suites = [
        *quality.staging_suites(staged),
        *quality.mart_suites(
            warehouse.daily_rates.read(), warehouse.daily_spreads.read()
        ),
    ]
    return run_checks(suites, markets)
