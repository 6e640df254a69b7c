"""Fit a GARCH(1,1) model per series to forecast next-day variance.

    variance[t + 1] = omega + alpha * return[t] ** 2 + beta * variance[t]

The same estimator handles series of any length and uses their full history. Returns are modelled
with Student's t to limit the influence of outliers, and a weak prior regularises short series.
During optimisation, the effect of an extreme return on later variances is damped (Muler and Yohai,
"Robust estimates for GARCH models"). The forecast uses undamped returns.

Spark collects each series' returns into one row, whose size is bounded by the number of days. Each
task then fits a whole batch of series at once, using compass search to find the MAP estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import TRADING_DAYS
from quotemill.plans.series import SERIES_KEY
from quotemill.plans.volatility import returns
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

_FIT_SCHEMA = (
    "series_id bigint, last_day date, returns bigint, omega double, alpha double, beta double, "
    "degrees_of_freedom double, log_likelihood double, long_run_variance double, "
    "next_variance double"
)

# The search space is logit(alpha + beta), logit(alpha / (alpha + beta)), log(long-run variance /
# robust initial estimate) and log(degrees of freedom - 2). The prior is normal in this space,
# centred on the untransformed values 0.9, 0.1, 1 and 6.
_PRIOR_MEAN = np.log([9, 1 / 9, 1, 4])
_PRIOR_SCALE = np.array([1.5, 1.0, 1.0, 1.0])
_SEARCH_DIRECTIONS = np.vstack([np.zeros(4), np.eye(4), -np.eye(4)])
_SEARCH_STEPS = 24
# During the search, an eight-sigma return gets half its weight in the variance update.
_DAMPING = 1 / 64
_CHI2_MEDIAN = 0.455


def fit_garch(daily_df: DataFrame) -> DataFrame:
    """Return GARCH parameters and annualised volatilities for each series with at least one return.

    ``forecast_volatility`` is for the day after ``last_day``. A constant series has zero
    volatilities and a null log-likelihood.
    """
    dated_return = F.struct("fecha", "log_return")
    histories_df = (
        returns(daily_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("fecha").alias("last_day"),
            F.sort_array(F.collect_list(dated_return))["log_return"].alias("history"),
        )
    )
    fitted_df = histories_df.mapInArrow(_fit_batches, _FIT_SCHEMA)
    return fitted_df.withColumns(
        {
            "long_run_volatility": F.sqrt(TRADING_DAYS * F.col("long_run_variance")),
            "forecast_volatility": F.sqrt(TRADING_DAYS * F.col("next_variance")),
        }
    ).drop("long_run_variance", "next_variance")


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unsorted in filter(len, batches):
        batch = unsorted.take(
            np.argsort(-unsorted["history"].value_lengths().to_numpy())
        )
        lengths = batch["history"].value_lengths().to_numpy().astype(np.int64)
        sq_returns = batch["history"].flatten().to_numpy() ** 2
        initial_var = np.array(
            [_robust_variance(x) for x in np.split(sq_returns, lengths.cumsum()[:-1])]
        )
        scale = np.where(initial_var > 0, initial_var, 1.0)
        scaled = sq_returns / np.repeat(scale, lengths)

        best = _pattern_search(scaled, lengths)
        alpha, beta, long_run_var, dof = (
            values[:, 0] for values in _to_garch_parameters(best)
        )
        log_likelihood, next_var = (
            values[:, 0] for values in _run_garch_recursion(scaled, lengths, best)
        )
        log_likelihood -= lengths * np.log(scale) / 2
        yield pa.record_batch(
            {
                "series_id": batch["series_id"],
                "last_day": batch["last_day"],
                "returns": lengths,
                "omega": (1 - alpha - beta) * long_run_var * initial_var,
                "alpha": alpha,
                "beta": beta,
                "degrees_of_freedom": dof,
                "log_likelihood": pa.array(log_likelihood, mask=initial_var == 0),
                "long_run_variance": long_run_var * initial_var,
                "next_variance": next_var * initial_var,
            }
        )


def _robust_variance(sq_returns: np.ndarray) -> float:
    nonzero = sq_returns[sq_returns > 0]
    nonzero_fraction = len(nonzero) / len(sq_returns)
    return (
        nonzero_fraction * np.median(nonzero) / _CHI2_MEDIAN
        if nonzero_fraction
        else 0.0
    )


def _to_garch_parameters(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Map any point to a stationary model's alpha, beta, long-run variance and degrees of freedom."""
    odds, alpha_odds, long_run_var, excess_dof = np.moveaxis(np.exp(points), -1, 0)
    persistence = odds / (1 + odds)
    alpha_share = alpha_odds / (1 + alpha_odds)
    return (
        persistence * alpha_share,
        persistence * (1 - alpha_share),
        long_run_var,
        2 + excess_dof,
    )


def _pattern_search(sq_returns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Find each series' MAP estimate within four standard deviations of the prior mean.

    Each iteration tries both directions along every axis, plus a pattern move that combines the
    previous iteration's improving moves. An axis' step size grows on improvement and shrinks otherwise.
    """
    series_indices = np.arange(len(lengths))
    best = np.tile(_PRIOR_MEAN, (len(lengths), 1, 1))
    step_sizes = np.ones_like(best)
    pattern_point = best
    for _ in range(_SEARCH_STEPS):
        candidates = np.concatenate(
            [best + step_sizes * _SEARCH_DIRECTIONS, pattern_point], axis=1
        )
        z_scores = ((candidates - _PRIOR_MEAN) / _PRIOR_SCALE).clip(-4, 4)
        candidates = _PRIOR_MEAN + z_scores * _PRIOR_SCALE
        log_posterior = (
            _run_garch_recursion(sq_returns, lengths, candidates, _DAMPING)[0]
            - (z_scores**2).sum(axis=-1) / 2
        )
        up_improves, down_improves = np.split(
            log_posterior[:, None, 1:-1] > log_posterior[:, None, :1], 2, axis=-1
        )
        pattern_point = best + step_sizes * up_improves - step_sizes * down_improves
        best = candidates[series_indices, None, log_posterior.argmax(axis=1)]
        step_sizes = step_sizes * np.where(up_improves | down_improves, 1.3, 0.6)
    return best


def _run_garch_recursion(
    sq_returns: np.ndarray,
    lengths: np.ndarray,
    points: np.ndarray,
    damping: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and next variance at ``points``, for series sorted longest first."""
    alpha, beta, long_run_var, dof = _to_garch_parameters(points)
    starts = np.cumsum(lengths) - lengths
    omega = (1 - alpha - beta) * long_run_var
    excess_dof = dof - 2
    variance = long_run_var.copy()
    log_scale_sum = np.zeros_like(alpha)
    log_kernel_sum = np.zeros_like(alpha)
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    for day, count in enumerate(active_counts):
        sq_return = sq_returns[starts[:count] + day, None]
        current_var = variance[:count]
        scale = excess_dof[:count] * current_var
        log_scale_sum[:count] += np.log(scale)
        log_kernel_sum[:count] += np.log(scale + sq_return)
        shock = sq_return / (1 + damping * sq_return / current_var)
        variance[:count] = (
            omega[:count] + alpha[:count] * shock + beta[:count] * current_var
        )
    log_gamma = np.vectorize(lgamma)
    log_normalizer = log_gamma((dof + 1) / 2) - log_gamma(dof / 2) - np.log(np.pi) / 2
    data_term = (dof * log_scale_sum - (dof + 1) * log_kernel_sum) / 2
    return lengths[:, None] * log_normalizer + data_term, variance
