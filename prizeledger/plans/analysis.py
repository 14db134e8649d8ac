"""Per-game analysis views: market size, reach, concentration and velocity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TRAILING_DAYS
from prizeledger.operators import quality, views
from prizeledger.plans.model import Model, open_model, read_fact, read_staged
from prizeledger.schemas import END_MONTH
from prizeledger.sources.tables import register_views

ANALYSIS_VIEWS = {
    "v_game_country": views.game_country,
    "v_game_total": views.game_total,
    "v_game_concentration": views.game_concentration,
    "v_game_breadth": views.game_breadth,
    "v_game_velocity": views.game_velocity,
}


def game_country(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS
) -> DataFrame:
    """Return recent prize money per game and known country."""
    return _add_game_name(
        views.game_country(read_fact(spark, data_dir), as_of, days), data_dir
    )


def game_total(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS
) -> DataFrame:
    """Return each game's recent prize total and tournament count."""
    return _add_game_name(
        views.game_total(read_fact(spark, data_dir), as_of, days), data_dir
    )


def game_breadth(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the number of known countries with recent payouts per game."""
    return _add_game_name(
        views.game_breadth(read_fact(spark, data_dir), as_of, days), data_dir
    )


def game_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS
) -> DataFrame:
    """Return each game's country concentration: top-five share and Herfindahl index (HHI)."""
    return _add_game_name(
        views.game_concentration(read_fact(spark, data_dir), as_of, days), data_dir
    )


def game_velocity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare each game's prize money, tournaments and countries period over period."""
    return _add_game_name(
        views.game_velocity(read_fact(spark, data_dir), as_of, days), data_dir
    )


def game_velocity_matched(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the period-over-period comparison only for games active in both periods."""
    return views.game_velocity_matched(read_fact(spark, data_dir), as_of, days)


def period_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the aggregates used by the velocity view, one row per period and game."""
    return views.aggregate_period_totals(read_fact(spark, data_dir), as_of, days)


def assign_periods(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the payouts used by the velocity view, each labeled with its period."""
    return views.assign_periods(_read_payouts(spark, data_dir), as_of, days)


def trailing_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the payouts in the trailing window, as used by the market size view."""
    return views.filter_trailing_window(_read_payouts(spark, data_dir), as_of, days)


def known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payouts with a known country, as used by the country measures."""
    return views.filter_known_countries(_read_payouts(spark, data_dir))


def top_games_by_prize(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 10
) -> DataFrame:
    """Return the top ``n`` games by recent prize money."""
    return views.top_games_by_prize(game_total(spark, data_dir, as_of=as_of), n)


def top_games_by_hhi(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 10
) -> DataFrame:
    """Return the top ``n`` games by country concentration (HHI)."""
    return views.top_games_by_hhi(game_concentration(spark, data_dir, as_of=as_of), n)


def top_games_by_breadth(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 10
) -> DataFrame:
    """Return the top ``n`` games by country count."""
    return views.top_games_by_breadth(game_breadth(spark, data_dir, as_of=as_of), n)


def top_games_by_velocity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 10
) -> DataFrame:
    """Return the top ``n`` games by growth in country count, then in prize money."""
    return views.top_games_by_velocity(game_velocity(spark, data_dir, as_of=as_of), n)


def publish_analysis_views(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None, n: int = 10
) -> DataFrame:
    """Register the five ``v_game_*`` SQL views and return four leaderboards queried from them."""
    publish_views(open_model(spark, data_dir), as_of)
    leaderboard_specs = {
        "prize": (views.top_games_by_prize, "v_game_total", "prize_usd"),
        "hhi": (views.top_games_by_hhi, "v_game_concentration", "hhi"),
        "breadth": (views.top_games_by_breadth, "v_game_breadth", "countries"),
        "velocity": (views.top_games_by_velocity, "v_game_velocity", "d_countries"),
    }
    leaderboards = {
        label: rank_games(spark.table(view_name), n).select(
            "place",
            "game_id",
            "game_name",
            col(score_col).cast("double").alias("score"),
        )
        for label, (rank_games, view_name, score_col) in leaderboard_specs.items()
    }
    return quality.union_with_labels("board", leaderboards)


def published_view_sizes(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Register the five ``v_game_*`` SQL views and return the row count of each."""
    publish_views(open_model(spark, data_dir), as_of)
    return quality.row_counts({name: spark.table(name) for name in ANALYSIS_VIEWS})


def publish_views(model: Model, as_of: date | None = None) -> None:
    """Register the analysis views in the model's session. ``as_of`` defaults to the model's setting."""
    as_of = as_of or model.settings.as_of
    fact = model.for_many_reports().fact()
    games = model.staged("games")
    view_dfs = {
        name: build_view(fact, as_of) for name, build_view in ANALYSIS_VIEWS.items()
    }
    register_views(
        {name: views.add_game_name(df, games) for name, df in view_dfs.items()}
    )


def _add_game_name(df: DataFrame, data_dir: str) -> DataFrame:
    return views.add_game_name(df, read_staged(df.sparkSession, data_dir, "games"))


def _read_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact(spark, data_dir).drop("game_name", "tournament_name", END_MONTH)
