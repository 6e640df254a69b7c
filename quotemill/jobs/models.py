"""Train models, save them to the warehouse, and run inference."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.learning import forecast, suspicion
from quotemill.sources.scratch import ScratchSpace, materialize
from quotemill.sources.stored import create_single_partition_df
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def backtest_forecast(
    warehouse: Warehouse, spreads: DataFrame, holdout_start: date
) -> DataFrame:
    """Train and save a model on the days before ``holdout_start``, then forecast the holdout set.

    The mean absolute errors of the model and of a naive last-value baseline are logged and stored.
    """
    examples = materialize(forecast.build_examples(spreads))
    is_holdout = F.col("fecha") >= holdout_start
    model = forecast.SpreadModel.fit(examples.filter(~is_holdout))
    model.save(warehouse.forecast_model)

    forecasts = model.forecast(examples.filter(is_holdout))
    metrics = forecast.evaluate_forecasts(forecasts)
    logger.info(
        "mean absolute error on %d held-out days: model %s, last spread %s", *metrics
    )
    warehouse.forecast_accuracy.replace(
        create_single_partition_df(warehouse.spark, [metrics._asdict()])
    )
    return forecasts


def score_ticks(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Train and save an anomaly detection model on ``quotes``, then score every tick."""
    with ScratchSpace(warehouse.spark) as scratch:
        features = materialize(suspicion.tick_features(quotes, scratch))
    model = warehouse.suspicion_model.replace(suspicion.train(features))
    return suspicion.score(features, model)
