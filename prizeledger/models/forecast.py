"""Forecast monthly prize money from a recent level, a damped trend and multiplicative seasonality.

A single game's monthly totals are noisy, so its growth and seasonality estimates are shrunk when
the data gives them little support. All estimates are closed-form aggregates over game months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    month,
    months_between,
    try_divide,
    when,
)

from prizeledger.defaults import AS_OF
from prizeledger.operators.monthly import build_monthly_series
from prizeledger.operators.skew import join_on
from prizeledger.schemas import MONEY_SUM
from prizeledger.sources.tables import checkpoint_to_storage

# Half-life of the exponential weights used to estimate the level.
_HALF_LIFE_MONTHS = 6

# Fraction of the growth rate retained with each additional forecast month.
_DAMPING = 0.8

# Prior standard deviation of a game's true yearly log growth around the market's.
_GROWTH_PRIOR_STDDEV = 0.15

# Variance of a growth estimate based on one pair of months. A few months may agree by chance, so
# this is added to the residual variance as a penalty that decays with the sample size.
_SINGLE_MONTH_VARIANCE = 1.0

_GAME_MONTH_KEY = ["game_id", "month_number"]


def forecast_monthly_prize(
    fact: DataFrame, as_of: date = AS_OF, horizon_months: int = 6
) -> DataFrame:
    """Forecast each game's monthly prize money, starting with the month of ``as_of``.

    Only months that are complete by ``as_of`` are used. ``forecast_usd`` is ``trend_usd`` times
    ``seasonal_index``, and never negative.
    """
    first_month = as_of.replace(day=1)
    last_complete_month = add_months(lit(first_month), -1)
    history = checkpoint_to_storage(
        _build_monthly_history(
            fact.filter(col("end_date") < first_month), last_complete_month
        )
    )
    market_growth, autocorrelation = history.agg(
        _yoy_log_growth(), _seasonal_autocorrelation()
    ).first()
    seasonality = _estimate_seasonality(history, max(autocorrelation or 0.0, 0.0))
    trends = _estimate_trends(
        history, _estimate_growth(history, market_growth or 0.0), seasonality
    )

    damped_steps = _DAMPING * (1 - F.pow(_DAMPING, "months_ahead")) / (1 - _DAMPING)
    trend = col("level") * exp(col("growth") * damped_steps)
    seasonal_index = coalesce("seasonal_index", lit(1.0))
    return (
        trends.withColumn(
            "months_ahead", explode(lit(list(range(1, horizon_months + 1))))
        )
        .withColumn("month_start", add_months(last_complete_month, "months_ahead"))
        .withColumn("month_number", month("month_start"))
        .transform(join_on, seasonality, _GAME_MONTH_KEY, "left")
        .select(
            "game_id",
            "month_start",
            "months_ahead",
            trend.cast(MONEY_SUM).alias("trend_usd"),
            seasonal_index.alias("seasonal_index"),
            (trend * seasonal_index).cast(MONEY_SUM).alias("forecast_usd"),
        )
    )


def _build_monthly_history(fact: DataFrame, last_complete_month: Column) -> DataFrame:
    """Return each game month's ``prize`` and ``swing``, along with their 12-month lags.

    ``swing`` is the relative deviation from the centred 12-month moving average.
    """
    game_window = Window.partitionBy("game_id").orderBy("time")
    centred_window = game_window.rowsBetween(-6, 5)
    deviation = try_divide("prize", avg("prize").over(centred_window)) - 1
    return (
        build_monthly_series(fact, through=last_complete_month)
        .select(
            "game_id",
            month("month_start").alias("month_number"),
            months_between("month_start", last_complete_month).alias("time"),
            greatest(col("prize_usd").cast("double"), lit(0.0)).alias("prize"),
        )
        .withColumn("swing", when(count("*").over(centred_window) == 12, deviation))
        .withColumn("prize_before", lag("prize", 12).over(game_window))
        .withColumn("swing_before", lag("swing", 12).over(game_window))
    )


def _sum_paired_months(value: Column) -> Column:
    """Sum ``value`` over the last 12 months, skipping those without a prior-year observation."""
    return F.sum(when((col("time") > -12) & isnotnull("prize_before"), value))


def _yoy_log_growth() -> Column:
    """Aggregate year-over-year log growth over matching months, which cancels out seasonality."""
    return log(
        try_divide(
            _sum_paired_months(col("prize")), _sum_paired_months(col("prize_before"))
        )
    )


def _seasonal_autocorrelation() -> Column:
    """Aggregate the lag-12 autocorrelation of the seasonal deviations (at most 1)."""
    current = col("swing")
    lagged = col("swing_before")
    return try_divide(
        2 * F.sum(current * lagged), F.sum(current * current + lagged * lagged)
    )


def _estimate_seasonality(history: DataFrame, autocorrelation: float) -> DataFrame:
    """Estimate each game's seasonal index per calendar month. More years mean less shrinkage."""
    num_years = greatest(count("swing"), lit(1))
    shrunk_deviation = (
        F.sum("swing") * autocorrelation / (1 + (num_years - 1) * autocorrelation)
    )
    seasonal_index = coalesce(1 + shrunk_deviation, lit(1.0)).alias("seasonal_index")
    return history.groupBy(_GAME_MONTH_KEY).agg(seasonal_index)


def _estimate_growth(history: DataFrame, market_growth: float) -> DataFrame:
    """Estimate each game's monthly log ``growth``, shrinking noisy estimates to the market rate."""
    current = col("prize")
    lagged = col("prize_before")
    yoy_ratio = exp(_yoy_log_growth())
    squared_error = (
        _sum_paired_months(current**2)
        - 2 * yoy_ratio * _sum_paired_months(current * lagged)
        + yoy_ratio**2 * _sum_paired_months(lagged**2)
    )
    num_pairs = _sum_paired_months((current * lagged > 0).cast("int"))
    small_sample_penalty = try_divide(lit(_SINGLE_MONTH_VARIANCE), num_pairs**2)
    variance = (
        try_divide(squared_error, _sum_paired_months(current) ** 2)
        + small_sample_penalty
    )
    game_weight = _GROWTH_PRIOR_STDDEV**2 / (_GROWTH_PRIOR_STDDEV**2 + variance)
    excess_growth = coalesce(
        game_weight * (_yoy_log_growth() - market_growth), lit(0.0)
    )
    return history.groupBy("game_id").agg(
        ((market_growth + excess_growth) / 12).alias("growth")
    )


def _estimate_trends(
    history: DataFrame, growth: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Return each game's ``growth`` and seasonally adjusted ``level`` in the last complete month."""
    weight = F.pow(2.0, col("time") / _HALF_LIFE_MONTHS)
    level_multiplier = col("seasonal_index") * exp(col("growth") * col("time"))
    level = try_divide(F.sum(weight * col("prize")), F.sum(weight * level_multiplier))
    return (
        history.transform(join_on, growth, ["game_id"])
        .transform(join_on, seasonality, _GAME_MONTH_KEY)
        .groupBy("game_id", "growth")
        .agg(coalesce(level, lit(0.0)).alias("level"))
    )
