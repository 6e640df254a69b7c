"""Date, time bucket and time zone helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)

# Fixed-offset IANA zone names, which Spark accepts although the JVM does not list them.
_FIXED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert a non-negative duration in microseconds to seconds, rounding down."""
    return F.call_function("div", microseconds, F.lit(to_micros(SECOND)))


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, with ``width`` in whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket of size ``width``."""
    return F.timestamp_seconds(time_bucket_index(timestamp, width) * (width // SECOND))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_day_sql(timestamp: str) -> str:
    """Return the Spark SQL equivalent of ``utc_day`` for a SQL expression."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY // SECOND})))"
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")


def local_day(timestamp: Column, timezone: Column | str) -> Column:
    """Return the local date of ``timestamp`` in ``timezone``."""
    return utc_day(F.from_utc_timestamp(timestamp, timezone))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as YYYYMMDD_HHMMSS in UTC, truncating fractional seconds."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return F.format_string(
        "%04d%02d%02d_%02d%02d%02d", *(extract(utc_ntz) for extract in extractors)
    )


def wall_clock_to_utc(day: str, minute_of_day: str | int, timezone: str) -> str:
    """Build Spark SQL that converts ``minute_of_day`` on ``day`` in ``timezone`` to UTC.

    A nonexistent local time (DST gap) uses the offset before the transition. An ambiguous time
    (DST overlap) resolves to the later timestamp. Spark defaults to the earlier one, so the next
    day's offset is also tried and is used if it maps back to the same local time.
    """
    local_micros = f"(bigint(unix_date({day})) * {DAY // MINUTE} + {minute_of_day}) * {to_micros(MINUTE)}"
    default_utc = f"to_utc_timestamp(timestamp_micros({local_micros}), {timezone})"
    next_day_utc = f"to_utc_timestamp(timestamp_micros({local_micros} + {to_micros(DAY)}), {timezone})"
    candidate_utc = f"timestamp_micros(unix_micros({next_day_utc}) - {to_micros(DAY)})"
    matches_local_time = (
        f"unix_micros(from_utc_timestamp({candidate_utc}, {timezone})) = {local_micros}"
    )
    return f"if({candidate_utc} != {default_utc} AND {matches_local_time}, {candidate_utc}, {default_utc})"


def valid_timezone_or_null(column: str) -> Column:
    """Return the value of ``column`` if it is an exact IANA zone name (not an offset), or null."""
    jvm_zone_ids = getattr(
        SparkSession.active()._jvm, "java.time.ZoneId"
    ).getAvailableZoneIds()
    zones = [*jvm_zone_ids.toString().strip("[]").split(", "), *_FIXED_ZONES]
    zone_literals = ", ".join(
        f"'{zone}'" for zone in zones if not zone.startswith("SystemV/")
    )
    return F.expr(f"CASE WHEN `{column}` IN ({zone_literals}) THEN `{column}` END")
