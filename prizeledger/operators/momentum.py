"""Period-over-period growth of games and countries, computed from the clean payout fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS
from prizeledger.functions.codes import is_known_country
from prizeledger.functions.money import (
    money_difference,
    zero_if_null,
    money_ratio,
    total,
)
from prizeledger.functions.periods import Period
from prizeledger.operators import views
from prizeledger.operators.measures import prize_change
from prizeledger.operators.skew import join_on
from prizeledger.schemas import MONEY_SUM
from prizeledger.sources.tables import checkpoint_to_storage


def momentum_ranking(velocity: DataFrame) -> DataFrame:
    """Rank all games in ``game_velocity`` by prize increase, prepending the rank as ``place``."""
    rank_window = Window.orderBy(*views.game_ranking_order(col("d_prize")))
    return velocity.select(row_number().over(rank_window).alias("place"), "*")


def momentum_class(velocity: DataFrame) -> DataFrame:
    """Rank the games in ``game_velocity`` and assign each a ``momentum`` category."""
    prize_delta = col("d_prize")
    category = (
        when(col("t_p0") == 0, "emerging")
        .when((prize_delta > 0) & (col("d_tourneys") < 0), "consolidating")
        .when(prize_delta > 0, "accelerating")
        .when(prize_delta < 0, "cooling")
        .otherwise("flat")
    )
    return momentum_ranking(velocity).select(
        "game_id",
        "place",
        "d_prize",
        "d_tourneys",
        "d_countries",
        category.alias("momentum"),
    )


def investment_screen(
    fact: DataFrame,
    as_of: date = AS_OF,
    max_hhi: float = 0.10,
    max_top5_share: float = 0.60,
) -> DataFrame:
    """Flag games that have momentum, are diversified across countries, or are budget targets."""
    daily_totals = checkpoint_to_storage(
        views.aggregate_daily_totals(views.filter_trailing_window(fact, as_of))
    )
    # Tournament counts are not needed here, so velocity can reuse the daily totals.
    velocity = views.game_velocity(
        daily_totals.withColumn("tournament_id", lit(0)), as_of
    )
    games = join_on(
        velocity, views.game_concentration(daily_totals, as_of), ["game_id"], "left"
    )
    is_growing = col("d_prize") > 0
    has_low_hhi = col("hhi") < max_hhi
    flags = {
        "has_momentum": is_growing & (col("d_countries") > 0),
        "diversified": has_low_hhi | (col("top5_country_share") < max_top5_share),
        "budget_target": is_growing & has_low_hhi,
    }
    game_measures = games.select(
        "game_id", "d_prize", "d_countries", "hhi", "top5_country_share"
    )
    return game_measures.withColumns(flags).fillna(False, list(flags))


def find_rising_countries(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Return countries whose share of known-country prizes rose in games whose total prize grew."""
    game_window = Window.partitionBy("game_id")
    periods = ("p1", "p0")
    country_totals = (
        views.assign_periods(fact, as_of, days)
        .groupBy("game_id", "country_code")
        .agg(
            *[
                zero_if_null(total(where=col("period") == period.upper())).alias(
                    f"prize_{period}"
                )
                for period in periods
            ]
        )
    )

    def prize_share(period: str) -> Column:
        prize = col(f"prize_{period}")
        known_prize = F.sum(when(is_known_country(), prize)).over(game_window)
        return when(known_prize > 0, money_ratio(prize, known_prize)).otherwise(0.0)

    return (
        country_totals.withColumns(
            {f"share_{period}": prize_share(period) for period in periods}
        )
        .withColumn(
            "growing",
            F.sum("prize_p1").over(game_window) > F.sum("prize_p0").over(game_window),
        )
        .filter(
            col("growing") & is_known_country() & (col("share_p1") > col("share_p0"))
        )
        .drop("growing")
    )


def country_turnover(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Break down each game's change in country count between the previous and current periods.

    A country active in the previous period is either ``kept`` or ``lost``. One active only in the
    current period is ``new`` if it has no earlier payouts in that game, and ``returned`` otherwise.
    """
    current_period = Period.before(as_of, days)
    in_current = col("now")
    in_previous = col("before")
    in_earlier = col("long_ago")
    return (
        views.filter_known_countries(fact)
        .groupBy("game_id", "country_code")
        .agg(
            bool_or(current_period.holds()).alias("now"),
            bool_or(current_period.previous().holds()).alias("before"),
            bool_or(col("end_date") < current_period.previous().first).alias(
                "long_ago"
            ),
        )
        .filter(in_current | in_previous)
        .groupBy("game_id")
        .agg(
            count_if(in_current & in_previous).alias("kept"),
            count_if(~in_previous & ~in_earlier).alias("new"),
            count_if(~in_previous & in_earlier).alias("returned"),
            count_if(~in_current).alias("lost"),
        )
    )


def momentum_windows(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute 90-day, annual and 90-day year-over-year growth per game and known country."""
    quarter = Period.before(as_of, 90)
    year = Period.before(as_of, 365)
    comparisons = {
        "90d": (quarter, quarter.previous()),
        "yoy": (year, year.previous()),
        "90d_yoy": (quarter, quarter.earlier_by(365)),
    }
    comparison_structs = [
        struct(
            lit(name).alias("comparison"),
            bool_or(current.holds() | baseline.holds()).alias("active"),
            zero_if_null(total(where=current.holds())).alias("prize_now"),
            zero_if_null(total(where=baseline.holds())).alias("prize_before"),
        )
        for name, (current, baseline) in comparisons.items()
    ]
    prize_delta = money_difference("prize_now", "prize_before")
    return (
        views.filter_known_countries(fact)
        .transform(views.ending_within, year.previous().first, year.last)
        .groupBy("game_id", "country_code")
        .agg(array(*comparison_structs).alias("figures"))
        .select("game_id", "country_code", inline("figures"))
        .filter("active")
        .select("comparison", "game_id", "country_code", "prize_now", "prize_before")
        .withColumn("d_prize", prize_delta)
        .withColumn(
            "growth",
            when(col("prize_before") > 0, money_ratio(prize_delta, "prize_before")),
        )
    )


def momentum_measures_daily(fact: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Compute each game's momentum measures using every calendar day as the as-of date.

    The sliding window is computed incrementally to avoid replicating payouts for every window
    that contains them. Each daily total is added to a running sum once and subtracted once, and
    the previous period is that sum lagged by ``days`` days.
    """
    daily_totals = checkpoint_to_storage(
        views.aggregate_daily_totals(fact.filter(isnotnull("end_date")))
    )
    max_anchor_date = daily_totals.agg(F.max("end_date")).scalar()
    date_window = Window.partitionBy("game_id").orderBy("anchor_date")
    rolling_prize = when(
        F.sum("priced").over(date_window) > 0, F.sum("prize").over(date_window)
    )
    # Cap the forward fill at ``days`` rows: only an empty window stays unchanged for longer, and
    # the lag needs no more than ``days`` empty rows.
    next_change_date = least(
        lead("anchor_date").over(date_window), date_add("anchor_date", days)
    )
    rolling_totals = _compute_window_deltas(
        views.filter_known_countries(daily_totals), days
    ).select(
        "game_id",
        rolling_prize.cast(MONEY_SUM).alias("prize_last"),
        F.sum("countries").over(date_window).alias("countries_last"),
        sequence("anchor_date", date_sub(next_change_date, 1)).alias("anchors"),
    )
    return (
        rolling_totals.withColumn("anchor_date", explode("anchors"))
        .filter(col("anchor_date") <= max_anchor_date)
        .withColumn("prize_prev", lag("prize_last", days).over(date_window))
        .withColumn("countries_prev", lag("countries_last", days, 0).over(date_window))
        .filter(col("countries_last") + col("countries_prev") > 0)
        .select(
            "game_id",
            "anchor_date",
            "prize_last",
            "prize_prev",
            prize_change(col("prize_last"), col("prize_prev")).alias("d_prize"),
            "countries_last",
            "countries_prev",
            (col("countries_last") - col("countries_prev")).alias("d_countries"),
        )
    )


def _compute_window_deltas(daily_totals: DataFrame, days: int) -> DataFrame:
    """Compute the sliding window's net changes per game and day.

    Tracks the prize sum, the number of non-null daily totals and the number of countries.
    """
    country_window = Window.partitionBy("game_id", "country_code").orderBy("end_date")
    end_date = col("end_date")
    prize = col("prize_usd")
    flagged = daily_totals.withColumns(
        {
            "was_in": date_diff(end_date, lag(end_date).over(country_window)) < days,
            "stays_in": date_diff(lead(end_date).over(country_window), end_date) < days,
        }
    )

    def build_delta(
        anchor_date: Column, sign: int, country_unchanged_col: str
    ) -> Column:
        return struct(
            anchor_date.alias("anchor_date"),
            (prize * sign).alias("prize"),
            when(prize.isNotNull(), sign).alias("priced"),
            when(col(country_unchanged_col), 0).otherwise(sign).alias("countries"),
        )

    deltas = array(
        build_delta(end_date, 1, "was_in"),
        build_delta(date_add(end_date, days), -1, "stays_in"),
    )
    return (
        flagged.select("game_id", inline(deltas))
        .groupBy("game_id", "anchor_date")
        .agg(*[F.sum(name).alias(name) for name in ("prize", "priced", "countries")])
    )
