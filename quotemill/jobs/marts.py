"""Full rebuilds and point-in-time replays of the marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.changes import union_labelled
from quotemill.plans import marts
from quotemill.plans.staging import stage_rates
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.tables import partition_for_parsing
from quotemill.sources.warehouse import Warehouse


def rebuild_daily_rates(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Overwrite the daily rates table and return it as stored."""
    return warehouse.daily_rates.replace(
        marts.daily_rates(marts.observations(staged), as_of)
    )


def rebuild_daily_spreads(
    warehouse: Warehouse, calculated_at: datetime, *, strict: bool = False
) -> DataFrame:
    """Rebuild the spreads table from the stored daily rates and return it as stored."""
    spreads = marts.daily_spreads(warehouse.daily_rates.read(), strict=strict)
    timestamped_spreads = spreads.withColumn("calculated_at", F.lit(calculated_at))
    return warehouse.daily_spreads.replace(timestamped_spreads)


def rebuild_marts(
    warehouse: Warehouse, as_of: date, calculated_at: datetime
) -> DataFrame:
    """Rebuild both marts from the stored documents and return a change summary per market.

    This does not load files or run checks. A mart that did not exist is treated as empty.
    """
    tables = {
        "daily_rates_mart": warehouse.daily_rates,
        "daily_spreads_mart": warehouse.daily_spreads,
    }
    before = {name: table.read() for name, table in tables.items() if table.exists()}
    rebuild_daily_rates(
        warehouse, stage_rates(partition_for_parsing(warehouse.rate_documents())), as_of
    )
    rebuild_daily_spreads(warehouse, calculated_at)

    reports = {}
    for name, table in tables.items():
        after = table.read().drop("calculated_at")
        reports[name] = marts.changes_by_market(before.get(name, after.limit(0)), after)
    return union_labelled(reports, "mart")


def replay_spreads(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], cutoff: datetime, as_of: date
) -> DataFrame:
    """Write the spreads as of just before ``cutoff`` to a table separate from the current marts.

    The historical and current states are computed in a single pass over the documents.
    """
    last_day = (cutoff.astimezone(UTC) - timedelta.resolution).date()
    with ScratchSpace(warehouse.spark) as scratch:
        split_observations = scratch.keep(
            "divided", marts.split_observations_at(stage_rates(raw), cutoff)
        )
        return warehouse.replayed_spreads.replace(
            marts.replayed_spreads(split_observations, last_day, as_of)
        )
