"""KPIs for a slicer selection, overall and by each calendar attribute."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES
from prizeledger.functions.money import total
from prizeledger.operators import measures, star
from prizeledger.sources.tables import checkpoint_to_storage

GRAINS = ("all", "calendar_year", "month_number", "year_month")

_GROUP_COLS = ["grain", "period"]


def compute_selection_kpis(
    fact: DataFrame,
    games: DataFrame,
    calendar: DataFrame,
    selection: star.Selection,
    grains: Sequence[str] = GRAINS,
    days: int = PERIOD_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute KPIs per ``grain`` and ``period`` of the selected dates, including empty periods.

    A period's ``anchor_date`` is its last selected date. The deltas compare the ``days`` days up to
    it with the preceding window, so they are the only metrics that read outside the date filters.
    """
    filtered_payouts = star.filter_payouts(
        fact, games, star.Selection(selection.games, selection.countries)
    )
    daily_totals = checkpoint_to_storage(
        filtered_payouts.groupBy("end_date", "country_code").agg(
            total().alias("prize_usd")
        )
    )
    selected_dates = star.filter_by_date(
        calendar.withColumnRenamed("calendar_date", "end_date"), selection
    )
    period_dates = selected_dates.withColumn("all", lit(0)).unpivot(
        "end_date", list(grains), *_GROUP_COLS
    )
    periods = period_dates.groupBy(_GROUP_COLS).agg(
        F.max("end_date").alias("anchor_date")
    )

    measure_names = ["total_prize", "country_count", "hhi", "top_country_share"]
    period_kpis = measures.compute_measures(
        daily_totals.join(period_dates, "end_date"), _GROUP_COLS, measure_names, top=top
    )
    tournament_dates = (
        star.filter_by_date(filtered_payouts, selection)
        .select("end_date", "tournament_id")
        .distinct()
    )
    tournament_counts = measures.tournament_count(
        tournament_dates.join(period_dates, "end_date"), _GROUP_COLS
    )

    # Shift each period's two comparison windows to end on AS_OF so one as-of date serves them all.
    aligned_totals = (
        periods.withColumn("age", explode(sequence(lit(0), lit(2 * days - 1))))
        .withColumn("end_date", date_sub("anchor_date", "age"))
        .join(daily_totals, "end_date")
        .withColumn("end_date", date_sub(lit(AS_OF), "age"))
    )
    deltas = measures.compute_measures(
        aligned_totals, _GROUP_COLS, ["prize_delta", "countries_delta"], AS_OF, days
    )
    return (
        periods.join(period_kpis, _GROUP_COLS, "left")
        .join(tournament_counts, _GROUP_COLS, "left")
        .join(deltas, _GROUP_COLS, "left")
        .fillna(0, ["tournament_count", "country_count", "countries_delta"])
        .select(
            *periods.columns,
            "total_prize",
            col("tournament_count").alias("tournaments"),
            col("country_count").alias("countries"),
            "hhi",
            col("top_country_share").alias("top5_share"),
            col("prize_delta").alias("d_prize"),
            col("countries_delta").alias("d_countries"),
        )
    )


def selection_pareto(
    fact: DataFrame, games: DataFrame, selection: star.Selection
) -> DataFrame:
    """Compute the Pareto curve for the selected games and dates.

    All countries are ranked, but only the selected ones count toward the cumulative total.
    """
    filtered_payouts = star.filter_payouts(
        fact, games, replace(selection, countries=())
    )
    return measures.country_pareto(filtered_payouts, selected=selection.countries)
