"""The command line: one subcommand for each job that a scheduler or an operator starts."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import FEEDS, RATE_FEEDS
from quotemill.jobs import folders, land, marts, merge, quality, views
from quotemill.jobs.refresh import RunReport, bootstrap, refresh
from quotemill.plans import staging
from quotemill.plans.quality import markets_with_documents
from quotemill.queries.listing import Query, all_queries
from quotemill.session import session_builder
from quotemill.sources.tables import SCHEMAS, partition_for_parsing
from quotemill.sources.warehouse import WAREHOUSE_CONFIG_KEY, Warehouse
from quotemill.streaming import documents, quotes
from quotemill.streaming.batches import await_queries

logger = logging.getLogger(__name__)

OK, CHECKS_FAILED, FEED_DOWN = 0, 1, 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_QUOTE_STREAMS = {
    "new-ticks": quotes.append_new_ticks,
    "bars": quotes.keep_bars,
    "checks": quotes.check_quotes,
    "spread-alerts": quotes.raise_spread_alerts,
}
_STREAMS = ("files", "latest-quotes", "daily-spreads", "feed-sessions", *_QUOTE_STREAMS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return options.run(spark, options) or OK
    except quality.QualityError as error:
        logger.error("critical checks failed: %s", error)
        return CHECKS_FAILED


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store each successful feed response as a time-stamped JSON file."""
    pulls = spark.read.schema(SCHEMAS["feed_pulls"]).parquet(options.pulls)
    land.land_pulls(Warehouse(spark, options.warehouse), pulls, options.landing_zone)


def _bootstrap(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fill a warehouse from feed responses alone: land, load, build both marts and check them."""
    warehouse = Warehouse(spark, options.warehouse)
    pulls = spark.read.schema(SCHEMAS["feed_pulls"]).parquet(options.pulls)
    return _get_exit_code(
        bootstrap(warehouse, pulls, options.landing_zone, options.as_of, options.now)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files of one feed into its raw table, each name once."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.market is None:
        folders.load_zone(warehouse, options.folder, [options.feed], options.now)
    else:
        folders.load_folder(
            warehouse, options.feed, options.folder, options.market, options.now
        )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load all feeds, rebuild both marts, run the critical checks and flag anomalies."""
    warehouse = Warehouse(spark, options.warehouse)
    load = partial(folders.load_zone, warehouse, options.landing_zone, now=options.now)
    return _get_exit_code(
        refresh(warehouse, load, options.as_of, options.now, strict=options.strict)
    )


def _get_exit_code(report: RunReport) -> int:
    quality.enforce_quality_gate(report.findings)
    return FEED_DOWN if report.failed_feeds else OK


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild both marts in full, without loading or checking, and show what that changed."""
    changes = marts.rebuild_marts(
        Warehouse(spark, options.warehouse), options.as_of, options.now
    )
    _show_or_write(changes, options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring both marts up to date from the documents loaded since the last merge."""
    warehouse = Warehouse(spark, options.warehouse)
    changes = merge.catch_up_daily_rates(warehouse, options.as_of, options.now)
    logger.info("%d days of the daily rates changed", changes.count())


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the staged rows and the stored marts; fail on errors and only report warnings."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = warehouse.rate_documents()
    markets = markets_with_documents(raw)
    if options.only == "anomalies":
        report = quality.run_anomaly_check(warehouse, markets)
    elif options.loaded_since is None:
        run = quality.run_critical_checks if options.only else quality.run_all_checks
        report = run(
            warehouse, staging.stage_rates(partition_for_parsing(raw)), markets
        )
    else:
        if options.only is None:
            quality.findings(quality.run_anomaly_check(warehouse, markets))
        report = quality.check_loaded_since(warehouse, options.loaded_since, markets)
    quality.enforce_quality_gate(quality.findings(report))


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the spreads as they stood before a past instant, apart from the current marts."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = partition_for_parsing(warehouse.rate_documents())
    replayed = marts.replay_spreads(warehouse, raw, options.cutoff, options.as_of)
    logger.info("%d spreads have changed since", replayed.filter("changed").count())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Point the catalog views that dashboards read at the current marts."""
    views.publish_marts(Warehouse(spark, options.warehouse), options.database)


def _views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the three staging models as catalog views that follow the raw tables."""
    views.publish_staging_views(Warehouse(spark, options.warehouse), options.namespace)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the landing zone or the raw tables, and keep one live table current."""
    warehouse = Warehouse(spark, options.warehouse)
    every = options.every
    raw = {feed: warehouse.raw[feed].stream() for feed in RATE_FEEDS}
    match options.name:
        case "files" if options.landing_zone is None:
            raise SystemExit("the stream of files needs --landing-zone")
        case "files" if every is None:
            folders.load_zone(warehouse, options.landing_zone)
        case "files":
            await_queries(
                documents.watch_landing_zone(warehouse, options.landing_zone, every)
            )
        case "latest-quotes":
            await_queries(
                documents.maintain_latest_quotes(warehouse, raw["parallel"], every)
            )
        case "daily-spreads":
            await_queries(
                documents.maintain_daily_spreads(warehouse, raw, options.as_of, every)
            )
        case "feed-sessions":
            await_queries(documents.maintain_feed_sessions(warehouse, raw, every))
        case name:
            await_queries(
                _QUOTE_STREAMS[name](
                    warehouse, staging.to_quote_history(raw["parallel"]), every
                )
            )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables, and show or write its result."""
    if options.warehouse is not None:
        spark.conf.set(WAREHOUSE_CONFIG_KEY, options.warehouse)
    query = all_queries()[options.name]
    _show_or_write(
        query(spark, options.data_dir, **_parse_query_arguments(query, options.set)),
        options.output,
    )


def _parse_query_arguments(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Days and instants are written in ISO form, all other values as JSON."""
    optional = dict(list(inspect.signature(query).parameters.items())[2:])
    readers = {"date": date.fromisoformat, "datetime": _instant}
    arguments = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in optional:
            raise SystemExit(f"{query.__name__} takes {list(optional)}, not {name!r}")
        kind = optional[name].annotation.removesuffix(" | None")
        arguments[name] = readers.get(kind, json.loads)(text)
    return arguments


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the raw tables, the staging views and every other written table."""
    views.register_temp_views(Warehouse(spark, options.warehouse))
    _show_or_write(spark.sql(options.statement), options.output)


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Daily rates and spreads."
    )
    parser.set_defaults(now=now)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *positionals: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.strip("_"), help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        if dated:
            added.add_argument("--as-of", type=date.fromisoformat, default=now.date())
        return added

    command(_land, "warehouse", "pulls", "landing_zone")
    command(_bootstrap, "warehouse", "pulls", "landing_zone", dated=True)

    loading = command(_load, "warehouse")
    loading.add_argument("feed", choices=FEEDS)
    loading.add_argument(
        "folder", help="the landing zone, or with --market a folder of files"
    )
    loading.add_argument(
        "--market", type=int, help="the market that all the files belong to"
    )

    refreshing = command(_refresh, "warehouse", "landing_zone", dated=True)
    refreshing.add_argument(
        "--strict", action="store_true", help="stop on an unusable rate"
    )

    checking = command(_check, "warehouse")
    checking.add_argument("--only", choices=("critical", "anomalies"))
    checking.add_argument(
        "--loaded-since", type=_instant, help="pass over older documents"
    )

    command(_merge, "warehouse", dated=True)
    command(_replay, "warehouse", dated=True).add_argument("cutoff", type=_instant)
    command(_publish, "warehouse", "database")
    command(_views, "warehouse").add_argument("--namespace", default="staging")

    streaming = command(_stream, "warehouse")
    streaming.add_argument("name", choices=_STREAMS)
    streaming.add_argument("--landing-zone")
    streaming.add_argument(
        "--as-of", type=date.fromisoformat, help="default: each batch's day"
    )
    streaming.add_argument(
        "--every", help="such as '2 hours'; default: end when caught up"
    )

    querying = command(_query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    querying.add_argument("data_dir")
    querying.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    querying.add_argument(
        "--warehouse", help="where to keep the tables that the query writes"
    )

    rebuilding = command(_rebuild, "warehouse", dated=True)
    for asking in (querying, rebuilding, command(_sql, "warehouse", "statement")):
        asking.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
    return parser


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
