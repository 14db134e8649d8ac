"""Monthly time series computed from the clean payout fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    month,
    sequence,
    trunc,
    when,
)

from prizeledger.functions.money import zero_if_null, money_ratio, total
from prizeledger.functions.periods import month_start
from prizeledger.operators import measures


def build_monthly_series(fact: DataFrame, through: Column | None = None) -> DataFrame:
    """Return each game's monthly prize total, filling missing months with 0.

    Each series runs from the game's first month to its last, or to ``through`` if given.
    """
    monthly_totals = (
        fact.filter(isnotnull("end_date"))
        .groupBy("game_id", trunc("end_date", "month").alias("active_month"))
        .agg(total().alias("active_usd"))
    )
    next_active_month = lead("active_month").over(
        Window.partitionBy("game_id").orderBy("active_month")
    )
    series_end = col("active_month") if through is None else through
    gap_end = coalesce(add_months(next_active_month, -1), series_end)
    months = sequence("active_month", "gap_end", expr("INTERVAL 1 MONTH"))
    prize = when(col("month_start") == col("active_month"), col("active_usd"))
    return (
        monthly_totals.withColumn("gap_end", gap_end)
        .withColumn("month_start", explode(months))
        .select("game_id", "month_start", zero_if_null(prize).alias("prize_usd"))
    )


def monthly_rolling_prize(fact: DataFrame, months: int = 3) -> DataFrame:
    """Return the monthly series with a trailing mean. A game's first months use partial windows."""
    trailing_window = (
        Window.partitionBy("game_id").orderBy("month_start").rowsBetween(1 - months, 0)
    )
    rolling_mean = F.sum("prize_usd").over(trailing_window).cast("double") / count(
        "*"
    ).over(trailing_window)
    return build_monthly_series(fact).withColumn("rolling_mean", rolling_mean)


def title_seasonality(fact: DataFrame) -> DataFrame:
    """Compute each game's seasonal index: calendar-month mean prize divided by the series mean."""
    game_window = Window.partitionBy("game_id")
    game_usd = F.sum("prize_usd").over(game_window)
    game_months = F.sum("months_seen").over(game_window)
    seasonal_index = (
        money_ratio("prize_usd", game_usd) * game_months / col("months_seen")
    )
    return (
        build_monthly_series(fact)
        .groupBy("game_id", month("month_start").alias("month_number"))
        .agg(count("*").alias("months_seen"), total().alias("prize_usd"))
        .withColumn("seasonal_index", when(game_usd > 0, seasonal_index))
    )


def monthly_concentration(fact: DataFrame) -> DataFrame:
    """Compute the monthly known-country count, prize and top-five share across all games.

    The top five include ties.
    """
    measure_aliases = {
        "country_count": "countries",
        "known_prize": "known_prize",
        "top_country_share": "top5_share",
    }
    dated_payouts = fact.filter(isnotnull("end_date")).select("*", month_start())
    return measures.compute_measures(
        dated_payouts, ["month_start"], list(measure_aliases)
    ).withColumnsRenamed(measure_aliases)
