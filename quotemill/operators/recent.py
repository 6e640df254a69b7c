"""Filter a large history table when most of the requested rows are recent.

A time predicate lets the scan skip old data, but a single late-arriving row can widen the range
to years, and a join would shuffle all of it. Instead, the oldest lookup keys (up to the broadcast
limit) are broadcast to prefilter the old part of the history, and only what remains is shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.partitioning import max_broadcast_rows

_TimePredicate = Callable[[Column, Column], Column]

# Collect times as epoch values, since a feed can send a year outside Python's date range.
_EPOCH_CONVERTERS = {
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}


class _TimeRange(NamedTuple):
    """Min and max times, plus a predicate for the oldest rows that fit the broadcast limit."""

    first: Column
    last: Column
    is_old: Column


def rows_at(history: DataFrame, keys: DataFrame, time_col: str) -> DataFrame:
    """Return the rows of ``history`` that match a row of ``keys`` on all of its columns."""
    if (time_range := _compute_time_range(keys, time_col)) is None:
        return history.limit(0)
    return _filter_matching(
        history.filter(F.col(time_col) <= time_range.last),
        keys,
        time_col,
        time_range,
        operator.eq,
    )


def rows_since(history: DataFrame, start_times: DataFrame, time_col: str) -> DataFrame:
    """Return the rows of ``history`` at or after each key's time in ``start_times``."""
    if (time_range := _compute_time_range(start_times, time_col)) is None:
        return history.limit(0)
    return _filter_matching(history, start_times, time_col, time_range, operator.ge)


def rows_except(history: DataFrame, keys: DataFrame, time_col: str) -> DataFrame:
    """Return the rows of ``history`` that ``rows_at`` excludes. ``time_col`` must be non-null."""
    if (time_range := _compute_time_range(keys, time_col)) is None:
        return history
    old_rows = history.filter(time_range.is_old)
    old_keys = keys.filter(time_range.is_old)
    unmatched, hash_matches = (
        _join_on_key_hash(old_rows, old_keys, time_col, operator.eq, how)
        for how in ("anti", "semi")
    )
    candidates = hash_matches.union(history.filter(~time_range.is_old))
    return unmatched.union(
        _join_on_keys(candidates, keys, time_col, operator.eq, "anti")
    )


def _compute_time_range(df: DataFrame, time_col: str) -> _TimeRange | None:
    """Compute the time range and broadcast cutoff, collecting only one row per day."""
    to_epoch, from_epoch = _EPOCH_CONVERTERS[dict(df.dtypes)[time_col]]
    ts = F.col(time_col)
    by_day = df.filter(ts.isNotNull()).groupBy(ts.cast("date").alias("day"))
    daily_stats = by_day.agg(
        F.min(to_epoch(ts)), F.max(to_epoch(ts)), F.count("*")
    ).drop("day")
    if not (days := sorted(daily_stats.collect())):
        return None
    min_times, max_times, counts = zip(*days)
    limit = max_broadcast_rows(df.sparkSession)
    over_limit = [
        min_time
        for min_time, total in zip(min_times, accumulate(counts))
        if total > limit
    ]
    is_old = ts < from_epoch(F.lit(over_limit[0])) if over_limit else F.lit(True)
    return _TimeRange(
        from_epoch(F.lit(min_times[0])), from_epoch(F.lit(max(max_times))), is_old
    )


def _filter_matching(
    history: DataFrame,
    keys: DataFrame,
    time_col: str,
    time_range: _TimeRange,
    time_predicate: _TimePredicate,
) -> DataFrame:
    old_rows = history.filter((F.col(time_col) >= time_range.first) & time_range.is_old)
    prefiltered = _join_on_key_hash(
        old_rows, keys.filter(time_range.is_old), time_col, time_predicate, "semi"
    )
    return _join_on_keys(
        prefiltered.union(history.filter(~time_range.is_old)),
        keys,
        time_col,
        time_predicate,
        "semi",
    )


def _join_on_key_hash(
    df: DataFrame,
    keys: DataFrame,
    time_col: str,
    time_predicate: _TimePredicate,
    how: str,
) -> DataFrame:
    """Broadcast join on key hashes, which have a fixed size but may collide."""
    key_hash = F.xxhash64(F.lit(0), *keys.drop(time_col).columns)
    hashed_keys = keys.select(key_hash.alias("_hash"), F.col(time_col).alias("_time"))
    join_conditions = [
        key_hash == F.col("_hash"),
        time_predicate(F.col(time_col), F.col("_time")),
    ]
    return df.join(F.broadcast(hashed_keys), join_conditions, how)


def _join_on_keys(
    df: DataFrame,
    keys: DataFrame,
    time_col: str,
    time_predicate: _TimePredicate,
    how: str,
) -> DataFrame:
    key_struct = F.col("_other")
    key_conditions = [
        F.col(name) == key_struct[name] for name in keys.columns if name != time_col
    ]
    nested_keys = keys.select(F.struct("*").alias("_other"))
    return df.join(
        nested_keys,
        [*key_conditions, time_predicate(F.col(time_col), key_struct[time_col])],
        how,
    )
