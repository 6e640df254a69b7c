"""The output tables of all jobs, stored under a single root directory."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import FEEDS, RATE_FEEDS
from quotemill.session import map_concurrently
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.raw import RawTable
from quotemill.sources.scratch import create_scratch_directory
from quotemill.sources.stored import Table
from quotemill.sources.tables import SCHEMAS

WAREHOUSE_CONFIG_KEY = "spark.quotemill.warehouse"

# Raw table versions after the initial write by ``import_raw``.
IMPORTED = dict.fromkeys(FEEDS, 1)

_SEEN_FILES_SCHEMA = (
    "folder string, file_name string, file_bytes long, modified_ns long, refusal string"
)
_BAR_ENDPOINT_TYPE = (
    "struct<fecha_utc:timestamp, ingested_at:timestamp, venta:decimal(12,4)>"
)

# Explicit schemas let streaming sink tables be read as empty before their first micro-batch.
_LIVE_SCHEMAS = {
    "latest_quotes": (
        "market_id bigint, casa string, fecha_local date, compra decimal(12,4), "
        "venta decimal(12,4), fecha_utc timestamp, ingested_at timestamp, source_file string"
    ),
    "spreads": (
        "market_id bigint, fecha date, bcra_oficial decimal(12,4), dolar_blue decimal(12,4), "
        "spread_arg_pct decimal(20,2), mxn_fix decimal(12,4), bcra_is_filled boolean, "
        "dolar_blue_is_filled boolean, mxn_is_filled boolean"
    ),
    "feed_sessions": (
        "feed string, market_id bigint, session_start timestamp, session_end timestamp, "
        "documents bigint"
    ),
    "ticks": (
        "market_id bigint, casa string, fecha_utc timestamp, compra decimal(12,4), "
        "venta decimal(12,4), first_seen timestamp"
    ),
    "bars": (
        "market_id bigint, casa string, window_start timestamp, quotes bigint, "
        f"opening {_BAR_ENDPOINT_TYPE}, closing {_BAR_ENDPOINT_TYPE}, "
        "low_venta decimal(12,4), high_venta decimal(12,4)"
    ),
    "check_counts": (
        "window_start timestamp, quotes bigint, null_casa bigint, null_fecha_utc bigint, "
        "null_venta bigint, unknown_casa bigint, failed bigint, status string"
    ),
    "failing_quotes": SCHEMAS["quote_history"],
    "spread_alerts": (
        "market_id bigint, raw_id bigint, ingested_at timestamp, spread_pct decimal(20,2), "
        "history_pulls bigint, media double, sigma double"
    ),
}


class MergeState(NamedTuple):
    """State persisted between incremental merges of the daily tables.

    ``observations`` holds all observations so far, ``first_days`` each market's calendar start
    date, and ``bookmark`` the as-of date and the versions of the tables that were written.
    """

    observations: Table
    first_days: Table
    bookmark: Table


class Warehouse:
    """Registry of all output tables. Nothing is read or created until a table is used."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

        def table(name: str, *key: str, **options: str) -> Table:
            return Table(spark, f"{root}/{name}", key=key, **options)

        def live_table(name: str, *key: str, **options: str) -> Table:
            return table(f"live/{name}", *key, schema=_LIVE_SCHEMAS[name], **options)

        def merge_state(prefix: str) -> MergeState:
            return MergeState(
                table(f"{prefix}/observations", "market_id", "fecha", time="fecha"),
                table(f"{prefix}/first_days", "market_id"),
                table(f"{prefix}/last_merge"),
            )

        self.landed_pulls = table("logs/landed_pulls")
        self.failed_pulls = table("logs/failed_pulls")
        self.load_log = table("logs/loads")
        self.failed_loads = table("logs/failed_loads")
        self.run_log = table("logs/runs")

        self.raw = {feed: RawTable(spark, f"{root}/raw/{feed}") for feed in FEEDS}

        self.merged = merge_state("marts")
        self.merged_versions = table("marts/merged_versions")
        self.daily_rates = table(
            "marts/daily_rates", "market_id", "fecha", time="fecha"
        )
        self.daily_spreads = table(
            "marts/daily_spreads", "market_id", "fecha", time="fecha"
        )
        self.replayed_spreads = table("marts/replayed_spreads")
        self.catalog = table("marts/catalog")
        self.recovered_values = table("marts/recovered_values")
        self.value_versions = table("marts/value_versions")

        self.critical_report = table("quality/critical_report")
        self.partial_report = table("quality/partial_report")
        self.anomaly_report = table("quality/anomaly_report")
        self.spread_anomalies = table("quality/spread_anomalies")
        self.file_audit = table("quality/file_audit")
        self.malformed_files = table("quarantine/malformed_files")
        self.rejected_values = table("quarantine/rejected_values")
        self.rejected_quotes = table("quarantine/rejected_quotes")

        self.forecast_model = table("models/spread_forecast")
        self.forecast_accuracy = table("models/spread_forecast_accuracy")
        self.suspicion_model = table("models/quote_suspicion")

        series_key = ("market_id", "casa")
        self.latest_quotes = live_table(
            "latest_quotes", *series_key, "fecha_local", time="fecha_local"
        )
        self.live_merged = merge_state("live")
        self.live_spreads = live_table("spreads", "market_id", "fecha", time="fecha")
        session_key = ("feed", "market_id", "session_start")
        self.feed_sessions = live_table(
            "feed_sessions", *session_key, time="session_start"
        )
        self.ticks = live_table("ticks", time="fecha_utc")
        self.bars = live_table("bars", *series_key, "window_start", time="window_start")
        self.check_counts = live_table(
            "check_counts", "window_start", time="window_start"
        )
        self.failing_quotes = live_table("failing_quotes")
        self.spread_alerts = live_table("spread_alerts")
        self.spread_history = table("live/spread_history", "market_id")

    @classmethod
    def of_session(cls, spark: SparkSession) -> Warehouse:
        """Return the session's configured warehouse, or a new application-scoped temporary one."""
        return cls(
            spark,
            spark.conf.get(WAREHOUSE_CONFIG_KEY, None)
            or create_scratch_directory(spark).location,
        )

    def import_raw(self, raw_dfs: Mapping[str, DataFrame]) -> Warehouse:
        """Seed the raw tables from ``raw_dfs``, skipping any that already exist."""
        new_feeds = [feed for feed in raw_dfs if not self.raw[feed].exists()]
        map_concurrently(
            self.spark, lambda feed: self.raw[feed].append(raw_dfs[feed]), new_feeds
        )
        return self

    def read_raw(self) -> dict[str, DataFrame]:
        """Read the current snapshots of the four raw tables, keyed by feed."""
        return {feed: table.read() for feed, table in self.raw.items()}

    def rate_documents(self) -> dict[str, DataFrame]:
        """Read the three raw tables that the marts are built from."""
        return {feed: self.raw[feed].read() for feed in RATE_FEEDS}

    def raw_versions(self) -> dict[str, int]:
        """Return the current version of each raw table, for use with ``raw_added_since``."""
        return {feed: table.version() for feed, table in self.raw.items()}

    def raw_added_since(self, versions: Mapping[str, int]) -> dict[str, DataFrame]:
        """For each feed in ``versions``, read the documents appended after that version."""
        return {
            feed: self.raw[feed].appended_after(version)
            for feed, version in versions.items()
        }

    def seen_files(self, landing_zone: str, feed: str) -> Table:
        """Return a feed's file manifest and outcomes as of the last load from ``landing_zone``."""
        zone_id = hashlib.sha256(
            qualify_path(self.spark, landing_zone).encode()
        ).hexdigest()[:16]
        return Table(
            self.spark,
            self.progress_folder(f"zone-{zone_id}/{feed}"),
            schema=_SEEN_FILES_SCHEMA,
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for ``stream_name``."""
        return f"{self.root}/progress/{stream_name}"
