"""Predict the countries where each game will pay out, using logistic regression on past activity."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    date_diff,
    explode,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS
from prizeledger.functions.periods import Period
from prizeledger.models.features import feature_vector
from prizeledger.operators.views import aggregate_daily_totals, filter_known_countries
from prizeledger.sources.tables import checkpoint_to_storage

_GAME_COUNTRY_KEY = ["game_id", "country_code"]

METHOD_DESCRIPTION = (
    "logistic regression on the period before, with smoothed pay rates as its prior"
)

# Total weight of the smoothed-rate prior across all pairs, as a number of pseudo-observations.
_PRIOR_PAIRS = 2.0


def forecast_activation(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Predict the payout ``probability`` per game and country for the ``days`` before ``as_of``.

    Only payouts before the target period are used: the model is trained on the previous period's
    outcomes, with features as of the start of that period. ``paid_next`` holds the actual outcome
    for backtesting. To forecast the future instead, set ``as_of`` to ``days`` days from now.

    Each pair's smoothed payout rate is added to the training set as a low-weight example. The
    shorter the history, the more the fit relies on this prior, so it works for any history length.
    """
    target_period = Period.before(as_of, days)
    payouts = (
        filter_known_countries(fact)
        .filter(col("prize_usd") > 0)
        .dropna(subset=["game_id", "end_date"])
    )
    daily_totals = checkpoint_to_storage(aggregate_daily_totals(payouts))
    scoring_df = checkpoint_to_storage(
        _build_features_and_labels(daily_totals, target_period)
    )
    num_pairs = scoring_df.count()
    output_columns = [*_GAME_COUNTRY_KEY, "paid_before", "paid_next"]
    if not num_pairs:
        return scoring_df.select(*output_columns, col("by_rate").alias("probability"))

    labeled_df = _build_features_and_labels(
        daily_totals, target_period.previous()
    ).select(
        "features",
        col("paid_next").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    train_df = labeled_df.union(
        scoring_df.select("features", "by_rate", lit(_PRIOR_PAIRS / num_pairs))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.001, tol=1e-3
    )
    predictions = estimator.fit(checkpoint_to_storage(train_df)).transform(scoring_df)
    return predictions.select(*output_columns, col("prediction").alias("probability"))


def backtest_score(forecast: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the forecast and of a ``paid_before`` baseline."""
    scores = forecast.select(
        "paid_next",
        col("probability").alias("auc"),
        col("paid_before").cast("double").alias("baseline_auc"),
    )
    negatives = col("misses")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
        - negatives / 2
    )
    return (
        scores.unpivot("paid_next", ["auc", "baseline_auc"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("paid_next").alias("hits"),
            count_if(~col("paid_next")).alias("misses"),
        )
        .withColumn("wins", col("hits") * negatives_below)
        .groupBy()
        .pivot("scorer", ["auc", "baseline_auc"])
        .agg(try_divide(F.sum("wins"), F.sum("hits") * F.sum(negatives)))
    )


def _build_features_and_labels(
    daily_totals: DataFrame, target_period: Period
) -> DataFrame:
    """Build point-in-time features and labels for all games and countries seen before the period."""
    is_before_target = col("end_date") < target_period.first
    pair_stats = daily_totals.groupBy(_GAME_COUNTRY_KEY).agg(
        count_if(is_before_target).alias("pay_days"),
        count_if(target_period.previous().holds()).alias("recent_pay_days"),
        F.max(when(is_before_target, col("end_date"))).alias("last_paid"),
        bool_or(target_period.holds()).alias("paid_next"),
    )
    history_df = daily_totals.filter(is_before_target)
    # The country list is small, so attach it to each game as a scalar subquery.
    countries = history_df.agg(collect_set("country_code")).scalar()
    # Span at least the forecast horizon, so a short history doesn't push every probability to 1.
    history_start = least(F.min("end_date"), lit(target_period.previous().first))
    history_days = date_diff(lit(target_period.first), history_start)
    history_stats = struct(F.count("*").alias("pay_days"), history_days.alias("days"))
    all_pairs = (
        history_df.select("game_id")
        .distinct()
        .withColumn("countries", countries)
        .select("game_id", explode("countries").alias("country_code"))
    )
    return (
        all_pairs.join(pair_stats, _GAME_COUNTRY_KEY, "left")
        .fillna({"pay_days": 0, "recent_pay_days": 0, "paid_next": False})
        .withColumn("paid_before", col("pay_days") > 0)
        .withColumn("history", history_df.agg(history_stats).scalar())
        .withColumns(
            {
                "features": _build_features(target_period),
                "by_rate": _smoothed_payout_probability(target_period),
            }
        )
        .select(*_GAME_COUNTRY_KEY, "paid_before", "paid_next", "features", "by_rate")
    )


def _smoothed_payout_probability(target_period: Period) -> Column:
    """Estimate payout probability from the pair's past rate, smoothed by game and country rates."""
    game_total, country_total = (
        F.sum("pay_days").over(Window.partitionBy(key)) for key in _GAME_COUNTRY_KEY
    )
    smoothed_count = (
        col("pay_days") + game_total * country_total / col("history.pay_days")
    ) / 2
    history_days = col("history.days")
    horizon_days = (target_period.last - target_period.first).days + 1
    return 1 - F.pow(history_days / (history_days + horizon_days), smoothed_count)


def _build_features(target_period: Period) -> Column:
    game_window = Window.partitionBy("game_id")
    country_window = Window.partitionBy("country_code")
    counts = [col("pay_days"), col("recent_pay_days")]
    counts += [
        F.sum(count).over(window)
        for count in counts
        for window in (game_window, country_window)
    ]
    days_since_payout = [
        date_diff(lit(target_period.first), last_paid)
        for last_paid in (col("last_paid"), F.max("last_paid").over(game_window))
    ]
    return feature_vector([col("paid_before"), *map(log1p, counts + days_since_payout)])
