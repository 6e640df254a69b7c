"""Write feed responses to the landing zone as timestamped files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quotemill.plans import ingest
from quotemill.session import run_concurrently
from quotemill.sources.landing import write_documents
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def land_pulls(warehouse: Warehouse, pulls: DataFrame, landing_zone: str) -> DataFrame:
    """Write a file for each successful pull and return the list of files.

    Failed pulls are written to ``failed_pulls`` and their counts are logged. File names and
    contents depend only on the pulls, so the job is idempotent. Each response body is validated
    once and shuffled once.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        pull_results = scratch.keep(
            "pulls", write_documents(ingest.deduplicate_pulls(pulls), landing_zone)
        )
        landed, failed = run_concurrently(
            warehouse.spark,
            lambda: warehouse.landed_pulls.replace(ingest.landed_files(pull_results)),
            lambda: warehouse.failed_pulls.replace(ingest.failed_pulls(pull_results)),
        )
    for reason, count in sorted(failed.groupBy("reason").count().collect()):
        logger.warning("%d pulls did not land: %s", count, reason)
    return landed
