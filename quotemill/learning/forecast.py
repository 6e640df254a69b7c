"""Forecast each market's next spread from its history.

Spreads are mean-reverting, with occasional level shifts and outliers caused by mistyped prices.
The forecast starts from the last spread, or the recent median if that spread is an outlier, and
adds a learned fraction of the *drift* back to the current level. The fraction grows with the days
since the last spread and with the market's historical mean-reversion strength.

A single linear model is shared by all markets, so it also covers those with no training history.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.medians import median_of
from quotemill.plans.marts import DAY_KEY
from quotemill.session import register_module_by_value
from quotemill.sources.stored import Table, create_single_partition_df

register_module_by_value(__name__)

DRIFT_FEATURES = ("drift", "drift_after_gap", "drift_as_before")

_RECENT_DAYS, _LEVEL_DAYS = 5, 60

# In percentage points: the minimum typical step (daily change), the residual below which the loss
# is quadratic rather than linear, and the distance from the recent median that marks an outlier.
_LEAST_STEP, _SMALL_ERROR, _TYPO = 0.25, 0.5, 50.0

# In typical steps: clipping bounds for the drift and for changes used to estimate mean reversion.
_LONGEST_DRIFT, _LONGEST_CHANGE = 3, 4

# The variance of the mean of n spreads is about _LEVEL_NOISE / n, in squared typical steps.
# _SHIFT_PENALTY is the prior log-odds against a level shift on any given day.
_LEVEL_NOISE, _SHIFT_PENALTY = 4.0, 6.0

_IRLS_ITERATIONS = 4

# Shrinks weights and reversion strength towards zero (a last-value forecast) when data is scarce.
_RIDGE_PENALTY = 10.0


class ForecastMetrics(NamedTuple):
    """Mean absolute errors of the model and the last-value baseline over the evaluated ``days``."""

    days: int
    model_error: float | None
    repeat_error: float | None


def build_examples(spreads: DataFrame) -> DataFrame:
    """Build an example for each spread that has a predecessor, with features from prior days."""
    market_window = Window.partitionBy("market_id").orderBy("fecha")
    spread = F.col("spread_pct").cast("double")

    def collect_preceding(value: Column, num_rows: int) -> Column:
        return F.collect_list(value).over(market_window.rowsBetween(-num_rows, -1))

    histories = spreads.withColumn(
        "step", F.abs(spread - F.lag(spread).over(market_window))
    ).select(
        *DAY_KEY,
        F.col("spread_pct").alias("actual_pct"),
        F.lag("spread_pct").over(market_window).alias("previous_pct"),
        collect_preceding(spread, _RECENT_DAYS).alias("recent"),
        collect_preceding(spread, _LEVEL_DAYS).alias("level"),
        collect_preceding(F.col("step"), _LEVEL_DAYS).alias("usual_step"),
        F.datediff("fecha", F.lag("fecha").over(market_window)).alias("gap"),
    )
    with_medians = histories.withColumns(
        {name: median_of(F.col(name)) for name in ("recent", "usual_step")}
    )
    previous = F.col("previous_pct").cast("double")
    recent_median = F.col("recent")
    step = F.col("usual_step")
    level_offset = F.arrow_udf(_estimate_level_shift, "double")("level", "start", step)

    def sum_preceding(value: Column) -> Column:
        return F.zeroifnull(
            F.sum(value).over(market_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    scaled_drift = F.col("pull")
    scaled_change = (F.col("actual_pct") - F.col("start")) / step
    clipped_change = F.greatest(
        F.lit(-_LONGEST_CHANGE), F.least(scaled_change, F.lit(_LONGEST_CHANGE))
    )
    reversion_strength = sum_preceding(scaled_drift * clipped_change) / (
        sum_preceding(scaled_drift * scaled_drift) + _RIDGE_PENALTY
    )
    drift_factors = (F.lit(1), 1 - 1 / F.col("gap"), reversion_strength)
    return (
        with_medians.filter(previous.isNotNull())
        .withColumn("usual_step", F.zeroifnull(step) + _LEAST_STEP)
        .withColumn(
            "start",
            F.when(F.abs(previous - recent_median) < _TYPO, previous).otherwise(
                recent_median
            ),
        )
        .withColumn("pull", level_offset)
        .withColumns(
            {
                name: factor * scaled_drift * step
                for name, factor in zip(DRIFT_FEATURES, drift_factors)
            }
        )
        .select(*DAY_KEY, "actual_pct", "previous_pct", "start", *DRIFT_FEATURES)
    )


@dataclass(frozen=True)
class SpreadModel:
    """A linear model of the next spread, with one weight per feature in ``DRIFT_FEATURES``."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> SpreadModel:
        """Minimize absolute error on ``examples`` by iteratively reweighted least squares (IRLS).

        Expects ``build_examples`` output. Spark sums the normal equations in one pass per iteration.
        """
        actual = F.col("actual_pct").cast("double")
        terms = [*map(F.col, DRIFT_FEATURES), actual - F.col("start")]
        model = cls(dict.fromkeys(DRIFT_FEATURES, 0.0))
        for _ in range(_IRLS_ITERATIONS):
            residual = F.greatest(
                F.abs(actual - model._next_spread()), F.lit(_SMALL_ERROR)
            )
            cross_products = (
                F.zeroifnull(F.sum(a * b / residual)) for a in terms[:-1] for b in terms
            )
            sums = np.reshape(
                examples.agg(*cross_products).first(), (len(DRIFT_FEATURES), -1)
            )
            weights = np.linalg.solve(
                sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(DRIFT_FEATURES)), sums[:, -1]
            )
            model = cls(dict(zip(DRIFT_FEATURES, weights.tolist())))
        return model

    @classmethod
    def load(cls, table: Table) -> SpreadModel:
        """Load a model written by ``save``."""
        return cls(table.read().first().asDict())

    def save(self, table: Table) -> None:
        """Write the weights as one row."""
        table.replace(create_single_partition_df(table.spark, [self.weights]))

    def forecast(self, examples: DataFrame) -> DataFrame:
        """Return ``forecast_pct`` for each example, alongside the actual and previous spreads."""
        prediction = self._next_spread().alias("forecast_pct")
        return examples.select(*DAY_KEY, "actual_pct", "previous_pct", prediction)

    def _next_spread(self) -> Column:
        return sum(
            (F.col(name) * self.weights[name] for name in DRIFT_FEATURES),
            F.col("start"),
        )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastMetrics:
    """Compute the mean absolute error of the forecasts and of the naive last-value baseline."""
    actual = F.col("actual_pct").cast("double")
    mae_exprs = (
        F.avg(F.abs(actual - F.col(name))) for name in ("forecast_pct", "previous_pct")
    )
    return ForecastMetrics(*forecasts.agg(F.count("*"), *mae_exprs).first())


def _estimate_level_shift(
    earlier: pa.Array, start: pa.Array, usual_step: pa.Array
) -> pa.Array:
    """Estimate the offset from ``start`` to the mean since the last level shift, in typical steps.

    The change point is unknown, so each day in ``earlier`` is weighted by how well it splits the
    spreads into two levels, relative to the no-shift hypothesis. Outliers are excluded.
    """
    lengths = earlier.value_lengths().to_numpy()
    has_value = np.arange(_LEVEL_DAYS, 0, -1) <= lengths[:, None]
    spreads = np.full(has_value.shape, np.inf)
    spreads[has_value] = earlier.flatten().to_numpy()
    offsets = spreads[:, ::-1] - start.to_numpy()[:, None]
    is_valid = np.abs(offsets) < _TYPO

    n_after = is_valid.cumsum(axis=1)
    sums = (
        np.where(is_valid, offsets, 0).cumsum(axis=1) / usual_step.to_numpy()[:, None]
    )
    n_before = n_after[:, -1:] - n_after
    means = sums / n_after.clip(min=1)
    mean_diffs = means - (sums[:, -1:] - sums) / n_before.clip(min=1)
    log_odds = (
        mean_diffs**2
        * n_after
        * n_before
        / (n_after + n_before).clip(min=1)
        / (2 * _LEVEL_NOISE)
    )
    log_odds = np.where(is_valid & (n_before > 0), log_odds - _SHIFT_PENALTY, -np.inf)
    log_odds[:, -1] = 0
    weights = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    return pa.array(np.average(means, 1, weights).clip(-_LONGEST_DRIFT, _LONGEST_DRIFT))
