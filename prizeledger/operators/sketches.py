"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are too costly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    month,
    percentile_approx,
    year,
)

from prizeledger.functions.codes import normalize_country_code
from prizeledger.functions.periods import month_start
from prizeledger.operators.measures import expand_grouping_sets

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The rank error of a quantile is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_player_reach(payouts: DataFrame) -> DataFrame:
    """Estimate distinct players and tournaments by game, by country, by both and overall.

    Only the finest grain scans the payouts; coarser grains merge its sketches.
    """
    base_sketches = (
        payouts.filter(isnotnull("game_id"))
        .groupBy("game_id", normalize_country_code().alias("country_code"))
        .agg(
            _hll_sketch("player_id").alias("players"),
            _hll_sketch("tournament_id").alias("tournaments"),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(col_name)).alias(col_name)
        for col_name in ("players", "tournaments")
    ]
    expanded_sketches = expand_grouping_sets(
        base_sketches, "grain", {"game": "game_id", "country": "country_code"}
    )
    return expanded_sketches.groupBy("grain", "game_id", "country_code").agg(*estimates)


def monthly_player_sketches(payouts: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of paid players per game and month."""
    positive_payouts = payouts.filter(col("prize_usd") > 0).dropna(
        subset=["game_id", "player_id", "end_date"]
    )
    return positive_payouts.groupBy("game_id", month_start()).agg(
        _hll_sketch("player_id").alias("players")
    )


def estimate_rolling_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate each game's distinct players per month and over a trailing ``months``-month window."""
    month_index = year("month_start") * 12 + month("month_start")
    rolling_window = (
        Window.partitionBy("game_id").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "game_id",
        "month_start",
        hll_sketch_estimate("players").alias("players_month"),
        hll_sketch_estimate(hll_union_agg("players").over(rolling_window)).alias(
            f"players_{months}m"
        ),
    )


def estimate_payout_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive payouts per game and year."""
    quantiles = percentile_approx(
        "prize_usd", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        fact.filter(isnotnull("end_date") & (col("prize_usd") > 0))
        .groupBy("game_id", year("end_date").alias("end_year"))
        .agg(
            count("*").alias("payouts"),
            *[
                quantiles[index].alias(col_name)
                for index, col_name in enumerate(_QUANTILES)
            ],
        )
    )


def _hll_sketch(name: str) -> Column:
    return hll_sketch_agg(name, _HLL_LG_CONFIG_K)
