"""Market reference data used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.clock import valid_timezone_or_null


def market_zones(markets: DataFrame) -> DataFrame:
    """Return each market's IANA time ``zone``, or null if invalid. This also bounds row size."""
    return markets.select(
        "market_id", valid_timezone_or_null("zone_name").alias("zone")
    )
