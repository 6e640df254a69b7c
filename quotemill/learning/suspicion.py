"""Unsupervised anomaly detection for ticks.

The model is the empirical distribution of three features for each quote type, and a tick's score
is the sum of -ln(tail probability) over them (Li et al., "ECOD: Unsupervised Outlier Detection
Using Empirical Cumulative Distribution Functions", 2022). Training builds one histogram over all
ticks, and scoring is a lookup. Null features contribute zero to the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import QUOTE_TYPES
from quotemill.functions.prices import to_ten_thousandths
from quotemill.operators.medians import median_of
from quotemill.operators.ordering import Ordering, lead, lag
from quotemill.operators.partitioning import join_dimension
from quotemill.plans.marts import DAY_KEY
from quotemill.plans.quotes import QUOTE_SERIES, ticks, with_day
from quotemill.sources.scratch import ScratchSpace

FEATURES = ("jump", "margin", "distance")

# With three independent features, about one tick in 3,000 exceeds this score.
ANOMALY_THRESHOLD = 12.5

# Bins are narrow near zero and widen towards the tails. Bin indices are clamped and unknown quote
# types share one category, so a model has exactly 8 * 3 * 321 rows and can be broadcast.
_FINEST_BIN = 1e-3
_BINS_PER_E_FOLD = 12
_LAST_BIN = 160
_OTHER_TYPES = "other"
_MIN_PRICE = 1e-4


def tick_features(quotes_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute three log ratios of the sell price for each tick that has one.

    ``jump`` compares it with the previous or next tick, whichever is closer in price, so that an
    outlier's neighbours are not flagged. ``margin`` compares it with the buy price, and ``distance``
    with the median of the market's daily means per quote type. Prices are floored at ``_MIN_PRICE``.

    The quotes are scanned once: ticks are materialised in ``scratch`` and reused from there.
    """
    price = F.col("venta")
    ticks_df = scratch.keep("ticks", ticks(quotes_df).filter(price.isNotNull()))
    by_time = Ordering(ticks_df, QUOTE_SERIES, ["fecha_utc"])
    lag_lead_df = by_time.scan(ticks_df, before=lag(price), after=lead(price))
    consensus_df = scratch.keep("consensus", _consensus_prices(ticks_df))
    joined_df = join_dimension(
        with_day(lag_lead_df), consensus_df, DAY_KEY, keys_from=with_day(ticks_df)
    )
    lag_jump = _log_ratio(price, F.col("before"))
    lead_jump = _log_ratio(price, F.col("after"))
    jump = F.when(F.abs(lead_jump) < F.abs(lag_jump), lead_jump).otherwise(
        F.coalesce(lag_jump, lead_jump)
    )
    return joined_df.select(
        *ticks_df.columns,
        jump.alias("jump"),
        _log_ratio(price, F.col("compra")).alias("margin"),
        _log_ratio(price, F.col("consensus")).alias("distance"),
    )


def train(features_df: DataFrame) -> DataFrame:
    """Build a lookup table of anomaly scores (``surprise``) by quote type, feature and bin.

    Each histogram is smoothed with a heavy-tailed prior with the total weight of one tick. Values
    outside the training range therefore still get a score, which increases with their distance.
    """
    binned_df = features_df.select(
        _quote_type().alias("kind"),
        *(_bin_index(name).alias(name) for name in FEATURES),
    )
    observed_df = binned_df.unpivot("kind", list(FEATURES), "feature", "bin").filter(
        F.col("bin").isNotNull()
    )
    prior_df = (
        features_df.sparkSession.range(-_LAST_BIN, _LAST_BIN + 1, numPartitions=1)
        .select(F.col("id").cast("int").alias("bin"))
        .withColumn("kind", F.explode(F.lit([*QUOTE_TYPES, _OTHER_TYPES])))
        .withColumn("feature", F.explode(F.lit(list(FEATURES))))
        .withColumn(
            "weight", F.exp(-F.abs("bin") / _BINS_PER_E_FOLD) / (2 * _BINS_PER_E_FOLD)
        )
    )
    histogram_df = (
        prior_df.unionByName(observed_df.withColumn("weight", F.lit(1.0)))
        .groupBy("kind", "feature", "bin")
        .agg(F.sum("weight").alias("weight"))
    )
    window = Window.partitionBy("kind", "feature")
    tails = (
        F.sum("weight").over(window.orderBy(order("bin"))) for order in (F.asc, F.desc)
    )
    surprisal = F.greatest(
        F.log(F.sum("weight").over(window) / (2 * F.least(*tails))), F.lit(0.0)
    )
    return histogram_df.select("kind", "feature", "bin", surprisal.alias("surprise"))


def score(
    features_df: DataFrame, model_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add each tick's ``score``, its top contributor ``main_feature``, and ``is_suspicious``."""
    scored_df = features_df.withColumn("kind", _quote_type())
    feature_scores = {}
    for name in FEATURES:
        bin_scores_df = model_df.filter(F.col("feature") == name).select(
            "kind", "bin", "surprise"
        )
        lookup_df = F.broadcast(
            bin_scores_df.withColumnRenamed("surprise", f"{name}_surprise")
        )
        scored_df = scored_df.withColumn("bin", _bin_index(name)).join(
            lookup_df, ["kind", "bin"], "left"
        )
        feature_scores[name] = F.coalesce(f"{name}_surprise", F.lit(0.0))
    total_score = sum(feature_scores.values())
    score_structs = (
        F.struct(s.alias("surprise"), F.lit(n).alias("name"))
        for n, s in feature_scores.items()
    )
    return scored_df.select(
        *features_df.columns,
        total_score.alias("score"),
        F.greatest(*score_structs)["name"].alias("main_feature"),
        (total_score >= threshold).alias("is_suspicious"),
    )


def _consensus_prices(quotes_df: DataFrame) -> DataFrame:
    price, units = F.col("venta"), F.col("units")
    means = (
        F.avg(F.when(F.col("casa") == quote_type, units)) / 10_000
        for quote_type in QUOTE_TYPES
    )
    valid_df = (
        with_day(quotes_df)
        .filter(price > 0)
        .withColumn("units", to_ten_thousandths(price))
    )
    daily_means_df = valid_df.groupBy(*DAY_KEY).agg(F.array(*means).alias("prices"))
    return daily_means_df.select(
        *DAY_KEY, median_of(F.array_compact("prices")).alias("consensus")
    )


def _log_ratio(price: Column, reference: Column) -> Column:
    numerator, denominator = (
        F.greatest(c.cast("double"), F.lit(_MIN_PRICE)) for c in (price, reference)
    )
    return F.when(reference.isNotNull(), F.log(numerator / denominator))


def _quote_type() -> Column:
    return F.when(F.col("casa").isin(*QUOTE_TYPES), F.col("casa")).otherwise(
        _OTHER_TYPES
    )


def _bin_index(feature: str) -> Column:
    index = F.rint(F.asinh(F.col(feature) / _FINEST_BIN) * _BINS_PER_E_FOLD).cast("int")
    clamped = F.greatest(F.least(index, F.lit(_LAST_BIN)), F.lit(-_LAST_BIN))
    return F.when(F.col(feature).isNotNull(), clamped)
