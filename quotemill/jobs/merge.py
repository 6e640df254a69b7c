"""Incremental merges into the daily tables. Cost scales with new data rather than total history.

Observations are persisted, so earlier documents are never reparsed. For each market, only the days
that may have changed are recomputed and compared, and only those that differ are written. Merging a
document is idempotent, so an interrupted merge can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import RATE_FEEDS
from quotemill.operators.changes import INSERT, diff_rows
from quotemill.plans import marts, revisions
from quotemill.plans.staging import stage_rates
from quotemill.session import run_concurrently
from quotemill.sources.scratch import ScratchSpace, materialize
from quotemill.sources.stored import Table, create_single_partition_df
from quotemill.sources.warehouse import MergeState, Warehouse


@dataclass(frozen=True)
class RateRevision:
    """Daily ``rates`` recomputed from each market's date in ``starts``, or in full if it is None."""

    rates: DataFrame
    starts: DataFrame | None

    def changes(self, table: Table, revised_rows: DataFrame) -> DataFrame:
        """Diff the revised range of ``table`` against ``revised_rows``, derived from the rates."""
        stored_rows = (
            table.read() if self.starts is None else table.read_since(self.starts)
        )
        return diff_rows(stored_rows, revised_rows, table.key)

    def write(self, table: Table, revised_rows: DataFrame) -> None:
        """Replace the revised range of ``table`` with ``revised_rows``."""
        if self.starts is None:
            table.replace(revised_rows)
        else:
            table.apply(self.changes(table, revised_rows))


@contextmanager
def revising(
    state: MergeState, tables: Sequence[Table], fresh: DataFrame, as_of: date
) -> Iterator[RateRevision]:
    """Store ``fresh`` observations and yield the revision the caller must write to ``tables``.

    The revision covers the full history unless the tables are unchanged since the last merge. This
    restores consistency after an interrupted run or a rebuild by another job.
    """
    spark = fresh.sparkSession
    stored_as_of = _get_last_merge_date(state.bookmark, tables)
    if stored_as_of is None:
        yield _build_full_revision(state, fresh, as_of)
    else:
        with ScratchSpace(spark) as scratch:
            yield _build_incremental_revision(
                state, scratch.keep("fresh", fresh), scratch, stored_as_of, as_of
            )
    state.bookmark.replace(
        create_single_partition_df(
            spark, [{"as_of": as_of, "versions": _get_table_versions(tables)}]
        )
    )


def merge_daily_rates(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: date,
    calculated_at: datetime | None = None,
) -> DataFrame:
    """Merge new ``raw`` documents into the daily rates table and return the changed rows.

    The first merge must include all documents. If ``calculated_at`` is given, the spreads table is
    also updated, and its recomputed rows carry that timestamp.
    """
    rates_table = warehouse.daily_rates
    spreads_table = warehouse.daily_spreads
    tables = [rates_table] if calculated_at is None else [rates_table, spreads_table]
    new_observations = marts.observations(stage_rates(raw))
    with revising(warehouse.merged, tables, new_observations, as_of) as revision:
        if rates_table.exists():
            changes = materialize(revision.changes(rates_table, revision.rates))
            rates_table.apply(changes)
        else:
            changes = rates_table.replace(revision.rates).withColumn(
                "change", F.lit(INSERT)
            )
        if calculated_at is not None:
            spreads = marts.daily_spreads(revision.rates)
            revision.write(
                spreads_table, spreads.withColumn("calculated_at", F.lit(calculated_at))
            )
    return changes


def catch_up_daily_rates(
    warehouse: Warehouse, as_of: date, calculated_at: datetime | None = None
) -> DataFrame:
    """Merge the documents loaded since the last call and return the changed rates."""
    bookmark = warehouse.merged_versions
    merged_versions = (
        bookmark.read().first().asDict()
        if bookmark.exists()
        else dict.fromkeys(RATE_FEEDS, 0)
    )
    current_versions = {feed: warehouse.raw[feed].version() for feed in RATE_FEEDS}
    changes = merge_daily_rates(
        warehouse, warehouse.raw_added_since(merged_versions), as_of, calculated_at
    )
    bookmark.replace(create_single_partition_df(warehouse.spark, [current_versions]))
    return changes


def _build_full_revision(
    state: MergeState, observations: DataFrame, as_of: date
) -> RateRevision:
    if state.observations.exists():
        observations = marts.newest_reports(
            state.observations.read().unionByName(observations)
        )
    stored_observations = state.observations.replace(observations)
    state.first_days.replace(revisions.first_days(stored_observations))
    return RateRevision(marts.daily_rates(stored_observations, as_of), None)


def _build_incremental_revision(
    state: MergeState,
    new_observations: DataFrame,
    scratch: ScratchSpace,
    stored_as_of: date,
    as_of: date,
) -> RateRevision:
    run_concurrently(
        new_observations.sparkSession,
        lambda: _combine_and_upsert(
            state.observations, new_observations, marts.newest_reports
        ),
        lambda: _combine_and_upsert(
            state.first_days, revisions.first_days(new_observations), revisions.earliest
        ),
    )
    first_days = state.first_days.read()
    ranges = scratch.keep(
        "ends",
        revisions.find_recompute_ranges(
            first_days, new_observations, stored_as_of, as_of
        ),
    )
    recent_observations = state.observations.read_since(
        revisions.start_days(ranges, marts.MAX_GAP_DAYS)
    )
    return RateRevision(
        revisions.recompute_rates(recent_observations, ranges, as_of),
        revisions.start_days(ranges),
    )


def _combine_and_upsert(
    table: Table, updates: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> None:
    table.upsert(combine(updates.unionByName(table.read_matching(updates, table.key))))


def _get_last_merge_date(bookmark: Table, tables: Sequence[Table]) -> date | None:
    """Return the as-of date of the last merge, provided ``tables`` have not been written since."""
    last_merge = bookmark.read().first() if bookmark.exists() else None
    return (
        last_merge.as_of
        if last_merge and last_merge.versions == _get_table_versions(tables)
        else None
    )


def _get_table_versions(tables: Sequence[Table]) -> list[int]:
    return [table.version() for table in tables]
