"""Momentum, monthly trend and seasonality queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, PERIOD_DAYS
from prizeledger.operators import momentum, monthly, views
from prizeledger.plans.model import read_fact


def momentum_ranking(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Rank all games by period-over-period change in prize money, with both periods' metrics."""
    return momentum.momentum_ranking(
        views.game_velocity(read_fact(spark, data_dir), as_of, days)
    )


def momentum_class(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Label each game as emerging, consolidating, accelerating, cooling or flat."""
    return momentum.momentum_class(
        views.game_velocity(read_fact(spark, data_dir), as_of, days)
    )


def investment_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_hhi: float = 0.10,
    max_top5: float = 0.60,
) -> DataFrame:
    """Flag games that have momentum, are diversified, or are budget targets for sponsors."""
    return momentum.investment_screen(
        read_fact(spark, data_dir), as_of, max_hhi, max_top5
    )


def rising_countries(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Find countries with a rising prize share in games whose prize money is growing."""
    return momentum.find_rising_countries(read_fact(spark, data_dir), as_of, days)


def country_turnover(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Break down each game's net country change into retained, new, returning and churned."""
    return momentum.country_turnover(read_fact(spark, data_dir), as_of, days)


def region_momentum(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute period-over-period metrics for each region of the league circuit."""
    circuit_payouts_df = read_fact(spark, data_dir).dropna(subset="region_tag")
    return views.velocity(circuit_payouts_df, "region_tag", as_of, days)


def momentum_windows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute 90-day and year-over-year momentum for each game and country."""
    return momentum.momentum_windows(read_fact(spark, data_dir), as_of)


def momentum_measures_daily(
    spark: SparkSession, data_dir: str, *, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the momentum measures per game and calendar day, for trend charts."""
    return momentum.momentum_measures_daily(read_fact(spark, data_dir), days)


def monthly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly top-five share and country count, to show how concentrated growth is."""
    return monthly.monthly_concentration(read_fact(spark, data_dir))


def monthly_rolling_prize(
    spark: SparkSession, data_dir: str, *, months: int = 3
) -> DataFrame:
    """Compute monthly prize per game with a rolling mean, to tell stable from volatile games."""
    return monthly.monthly_rolling_prize(read_fact(spark, data_dir), months)


def title_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's seasonal profile, to separate calendar effects from real momentum."""
    return monthly.title_seasonality(read_fact(spark, data_dir))
