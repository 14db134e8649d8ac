"""Report measures, computed at any grain.

Each function takes the clean payout fact table, optionally filtered, and the grouping columns
``group_cols``; with no grouping columns it returns the grand total. Most measures are
non-additive, so every grain is computed from the fact table.

These measures intentionally differ from the analysis views: the top five include ties, momentum
excludes unknown countries, and the last period includes the as-of date.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    regexp_replace,
    row_number,
    when,
    year,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES
from prizeledger.functions.codes import is_in_countries, is_known_country
from prizeledger.functions.concentration import (
    country_place,
    herfindahl_index,
    known_country_prize,
    top_countries_prize,
    top_countries_share,
)
from prizeledger.functions.money import money_difference, money_ratio, total
from prizeledger.functions.periods import Period
from prizeledger.operators.skew import join_on
from prizeledger.operators.views import filter_known_countries
from prizeledger.schemas import MONEY_SUM

BASE_MEASURE_COLUMNS = ("prize_usd", "last_usd", "prev_usd", "last_rows", "prev_rows")


def compute_measures(
    fact: DataFrame,
    group_cols: Sequence[str],
    measure_names: Sequence[str],
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute the requested measures, one column each, in a single pass over the fact table.

    ======================  ==========================================================
    ``total_prize``         total prize money
    ``known_prize``         prize money of known countries
    ``country_count``       number of known countries, regardless of prize
    ``paid_country_count``  number of known countries with a positive prize
    ``top_country_prize``   prize of the ``top`` known countries, including ties
    ``top_country_share``   ``top_country_prize`` as a share of ``known_prize``
    ``hhi``                 sum of the known countries' squared shares
    ``prize_last``          known prize in the ``days`` days ending on ``as_of``
    ``prize_prev``          known prize in the preceding ``days`` days
    ``prize_delta``         last minus previous; null only if both are null
    ``countries_last``      number of known countries in the last period
    ``countries_prev``      number of known countries in the previous period
    ``countries_delta``     net change in that count, not the number of new countries
    ``prize_by_country``    the prize, if the group has one country and it is known
    ======================  ==========================================================

    The fact table is pre-aggregated by group and country, so each ranking window has at most one
    row per country. Spark prunes any columns the requested measures don't need.
    """
    return rollup_measures(
        aggregate_by_country(fact, group_cols, as_of, days),
        group_cols,
        measure_names,
        top,
    )


def aggregate_by_country(
    fact: DataFrame,
    group_cols: Sequence[str],
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Aggregate the additive ``BASE_MEASURE_COLUMNS`` by group and country.

    This is the first stage of ``compute_measures``.
    """
    last_period = Period.through(as_of, days)
    in_last = is_known_country() & last_period.holds()
    in_prev = is_known_country() & last_period.previous().holds()
    return fact.groupBy(*dict.fromkeys([*group_cols, "country_code"])).agg(
        total().alias("prize_usd"),
        total(where=in_last).alias("last_usd"),
        total(where=in_prev).alias("prev_usd"),
        count_if(in_last).alias("last_rows"),
        count_if(in_prev).alias("prev_rows"),
    )


def rollup_measures(
    country_totals: DataFrame,
    group_cols: Sequence[str],
    measure_names: Sequence[str],
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Roll up one row per group and country into the requested measures.

    This is the second stage of ``compute_measures``.
    """
    measure_exprs = _build_measure_expressions(top)
    ranked = country_totals.select("*", country_place(group_cols, keep_ties=True))
    return ranked.groupBy(*group_cols).agg(
        *[measure_exprs[name].alias(name) for name in measure_names]
    )


def _build_measure_expressions(top: int) -> dict[str, Column]:
    countries_last = count_if(col("last_rows") > 0)
    countries_prev = count_if(col("prev_rows") > 0)
    return {
        "total_prize": total(),
        "known_prize": total(known_country_prize()),
        "country_count": count_if(is_known_country()),
        "paid_country_count": count_if(known_country_prize() > 0),
        "top_country_prize": top_countries_prize(top),
        "top_country_share": top_countries_share(top),
        "hhi": herfindahl_index(),
        "prize_last": total("last_usd"),
        "prize_prev": total("prev_usd"),
        "prize_delta": prize_change(total("last_usd"), total("prev_usd")),
        "countries_last": countries_last,
        "countries_prev": countries_prev,
        "countries_delta": countries_last - countries_prev,
        "prize_by_country": when(count("*") == 1, total(known_country_prize())),
    }


def prize_change(last: Column, previous: Column) -> Column:
    """Return ``last - previous``, treating a null operand as 0, or null if both are null."""
    return coalesce(money_difference(last, previous), last, -previous)


def tournament_count(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the distinct tournaments that have payouts."""
    return fact.groupBy(*group_cols).agg(
        count_distinct("tournament_id").alias("tournament_count")
    )


def country_pareto(
    fact: DataFrame, group_cols: Sequence[str] = (), selected: Sequence[str] = ()
) -> DataFrame:
    """Rank known countries with a positive prize and add cumulative totals within each group.

    ``prize_rank`` is a dense rank and ``running_prize`` is a standard running total.
    ``cumulative_prize`` follows the report's definition: for rank r, the sum of the top r
    countries, including ties. It lags the running total after a tie. ``selected`` restricts the
    countries in that sum, while the rank and the denominator of ``cumulative_share`` still cover
    all known countries.
    """
    group_window = Window.partitionBy(*group_cols)
    prize_window = group_window.orderBy(desc("prize_usd"))
    running_total = F.sum("prize_usd").over(prize_window).cast(MONEY_SUM)
    is_selected = is_in_countries(selected)
    paid_countries = (
        filter_known_countries(fact)
        .groupBy(*group_cols, "country_code")
        .agg(total().alias("prize_usd"))
        .withColumn("known_usd", F.sum("prize_usd").over(group_window))
        .filter(col("prize_usd") > 0)
    )
    ranked = paid_countries.withColumns(
        {
            "prize_rank": dense_rank().over(prize_window),
            "running_prize": running_total,
            "depth": least(
                dense_rank().over(prize_window),
                count_if(is_selected).over(group_window),
            ),
        }
    )
    cumulative_totals = paid_countries.filter(is_selected).select(
        *group_cols,
        row_number().over(prize_window).alias("depth"),
        running_total.alias("cumulative_prize"),
    )
    return join_on(ranked, cumulative_totals, [*group_cols, "depth"], "left").select(
        *group_cols,
        "country_code",
        "prize_usd",
        "prize_rank",
        "cumulative_prize",
        "running_prize",
        money_ratio("cumulative_prize", "known_usd").alias("cumulative_share"),
    )


def expand_grouping_sets(
    df: DataFrame, label_col: str, dimensions: Mapping[str, str]
) -> DataFrame:
    """Replicate each row for every subset of ``dimensions``, nulling the excluded dimensions.

    ``dimensions`` maps short names to columns. ``label_col`` identifies the grouping set: its
    short names joined by '_', or 'all' for the empty set. Unlike a cube, this preserves the input
    partitioning and distinguishes a null value from an excluded dimension.
    """
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grains = {"_".join(subset) or "all": subset for subset in subsets}

    def null_if_excluded(dimension: str) -> Column:
        matching_grains = [
            grain for grain, subset in grains.items() if dimension in subset
        ]
        return when(col(label_col).isin(matching_grains), col(dimensions[dimension]))

    expanded = df.withColumn(label_col, explode(lit(list(grains))))
    return expanded.withColumns(
        {name: null_if_excluded(dimension) for dimension, name in dimensions.items()}
    )


def core_measures_cube(fact: DataFrame) -> DataFrame:
    """Compute the core measures for every combination of the game, year and country dimensions."""
    dimensions = {"game": "game_id", "year": "end_year", "country": "country_code"}
    base_totals = (
        fact.withColumn("end_year", year("end_date"))
        .groupBy("tournament_id", *dimensions.values())
        .agg(total().alias("prize_usd"))
    )
    cube = (
        expand_grouping_sets(base_totals, "grain", dimensions)
        .groupBy("grain", *dimensions.values())
        .agg(
            total().alias("prize_usd"),
            count_distinct("tournament_id").alias("tournaments"),
        )
    )
    # Rows not grouped by country derive their country measures from the matching per-country rows.
    parent_grain = regexp_replace("grain", "all|_?country", "")
    parent_window = Window.partitionBy(parent_grain, "game_id", "end_year")
    is_country_grain = col("grain").endswith("country")
    known_prize = when(is_country_grain, known_country_prize()).otherwise(
        F.sum(known_country_prize()).over(parent_window)
    )
    country_count = when(is_country_grain, is_known_country().cast("long")).otherwise(
        count_if(is_known_country()).over(parent_window)
    )
    is_single_country = is_country_grain | (
        count("country_code").over(parent_window) == 1
    )
    return cube.select(
        "grain",
        *dimensions.values(),
        col("prize_usd").alias("total_prize"),
        known_prize.cast(MONEY_SUM).alias("known_prize"),
        "tournaments",
        country_count.alias("countries"),
        when(is_single_country, known_prize).cast(MONEY_SUM).alias("prize_by_country"),
    )
