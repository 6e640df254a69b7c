"""Definitions of each market's four JSON feeds and their known values."""

from __future__ import annotations

from datetime import timedelta

# File name stem per feed. Landed files are named <stem>_YYYYMMDD_HHMMSS.json.
FILE_STEMS = {
    "official": "tipo_cambio",
    "parallel": "cotizaciones",
    "series": "tipo_cambio",
    "catalog": "variables",
}
FEEDS = tuple(FILE_STEMS)
RATE_FEEDS = ("official", "parallel", "series")

# All feeds are pulled once per run. The lookback feeds return the current day plus the prior week.
RUN_PERIOD = timedelta(hours=2)
LOOKBACK_FEEDS = ("official", "series")
LOOKBACK_DAYS = 7

# The quote types ("casa") that the parallel feed publishes.
QUOTE_TYPES = (
    "oficial",
    "blue",
    "bolsa",
    "contadoconliqui",
    "mayorista",
    "cripto",
    "tarjeta",
)

# Series ids for the second currency: the daily fix and the interbank rate.
FIX_SERIES = "SF60653"
INTERBANK_SERIES = "SF46410"

# Source label for official rates, and the time settings used to convert dates to timestamps.
OFFICIAL_SOURCE = "bcra_oficial_minorista"
OFFICIAL_ZONE = "America/Argentina/Buenos_Aires"
OFFICIAL_CLOSE_MINUTE = 18 * 60
SERIES_ZONE = "America/Mexico_City"


def validate_feed_name(name: str) -> str:
    """Return ``name`` if it exactly matches a known feed; otherwise raise ``ValueError``."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {', '.join(FEEDS)}")
    return name
