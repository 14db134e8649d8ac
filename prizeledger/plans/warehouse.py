"""Build the star schema, the prize reconciliation and the clean payout fact table."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from prizeledger.functions.money import zero_if_null, total
from prizeledger.operators import quality, star
from prizeledger.plans.model import (
    CLEAN_FACT,
    PAYOUT_FACT,
    RECON_TABLE,
    RECON_VIEW,
    open_model,
    read_staged,
)
from prizeledger.schemas import END_MONTH, MONEY_SUM
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import (
    run_concurrently,
    materialize,
    materialize_all,
    materialize_by_month,
    register_views,
)

_PRIMARY_KEYS = {
    "dim_game": "game_id",
    "dim_country": "country_code",
    "fact_tournament": "tournament_id",
}
_AMOUNTS = {"fact_tournament": "total_usd_prize", "fact_player_result": "prize_usd"}


def build_star_schema(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite both dimension tables and both fact tables.

    Returns each table's row count, prize total and number of orphan rows (no matching game).
    """
    model = open_model(spark, data_dir, derive=True)
    payouts = model.payouts()
    out_dir = resolve_output_folder(spark, out_dir, "star")
    games = model.staged("games")
    staged = model.staged("player_results")
    tables, violations = write_star(
        model.tournaments(), games, payouts, out_dir, staged
    )

    def summarize_table(name: str) -> DataFrame:
        orphan_count = violations.filter(col("check_name") == f"{name}_game_fk").agg(
            F.sum("row_count")
        )
        prize_total = (
            total(_AMOUNTS[name]) if name in _AMOUNTS else lit(None).cast(MONEY_SUM)
        )
        summary = tables[name].agg(
            count("*").alias("row_count"), prize_total.alias("prize_usd")
        )
        return summary.withColumn("orphan_rows", zero_if_null(orphan_count.scalar()))

    return quality.union_with_labels(
        "table_name", {name: summarize_table(name) for name in tables}
    )


def prize_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tournament's published prize pool with its payouts, as view ``v_prize_recon``."""
    register_views({RECON_VIEW: open_model(spark, data_dir).recon()})
    return spark.table(RECON_VIEW)


def store_reconciliation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Materialize the reconciliation as a table so that it is not recomputed on every query."""
    recon = open_model(spark, data_dir, derive=True).recon()
    return materialize(
        recon, resolve_output_folder(spark, out_dir, "star"), RECON_TABLE
    )


def clean_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal | None = None,
    keep_unnamed: bool | None = None,
) -> DataFrame:
    """Return deduplicated, cleaned and reconciled payouts as view ``fact_player_result_clean``."""
    model = open_model(spark, data_dir, tolerance=tolerance, keep_unnamed=keep_unnamed)
    register_views({CLEAN_FACT: model.fact().drop(END_MONTH)})
    return spark.table(CLEAN_FACT)


def dim_date(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, with one row per day in the date range of the staged payouts."""
    calendar = star.dim_date(read_staged(spark, data_dir, "player_results"))
    return materialize(
        calendar, resolve_output_folder(spark, out_dir, "star"), "dim_date"
    )


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game dimension: all games with at least one tournament."""
    model = open_model(spark, data_dir)
    return star.dim_game(model.staged("games"), model.tournaments())


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension: the distinct country codes in the deduplicated payouts."""
    return star.dim_country(open_model(spark, data_dir).payouts())


def fact_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament fact table, with one cleaned row per tournament ID."""
    return open_model(spark, data_dir).tournaments()


def fact_player_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout fact table before reconciliation."""
    return star.fact_player_result(open_model(spark, data_dir).payouts())


def write_star(
    tournaments: DataFrame,
    games: DataFrame,
    payouts: DataFrame,
    out_dir: str,
    staged: DataFrame | None = None,
    weight: str | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite the star schema from cleaned tournaments, staged games and deduplicated payouts.

    A primary key violation raises ``ConstraintError``. Foreign key violations are written to a
    review table and the offending rows are kept. Returns the written tables and the violations.

    If ``payouts`` is not yet materialized, also pass the ``staged`` payouts so that sizing the
    write does not run the deduplication twice. ``staged`` may instead hold their row counts by
    ``end_date``, in which case ``weight`` names the count column.
    """
    player_results = star.fact_player_result(payouts)
    tournament_fact, payout_fact = run_concurrently(
        games.sparkSession,
        partial(materialize, tournaments, out_dir, "fact_tournament"),
        partial(
            materialize_by_month, player_results, out_dir, PAYOUT_FACT, staged, weight
        ),
    )
    facts = {"fact_tournament": tournament_fact, PAYOUT_FACT: payout_fact}
    payout_key_counts = quality.tally(payout_fact, ["game_id", "country_code"])
    # The fact table excludes the few payouts with a null tournament_id, so add their countries.
    countries = payout_key_counts.select("country_code")
    countries = countries.union(
        payouts.filter(isnull("tournament_id")).select("country_code")
    )
    dimensions = {
        "dim_game": star.dim_game(games, tournament_fact),
        "dim_country": star.dim_country(countries),
    }
    tables = materialize_all(dimensions, out_dir) | facts

    def find_fk_violations(
        fact: DataFrame, dimension: str, weight: str | None = None
    ) -> DataFrame:
        return quality.check_foreign_key(
            fact, tables[dimension], _PRIMARY_KEYS[dimension], weight
        )

    def require_primary_key(name: str) -> None:
        pk_violations = quality.check_primary_key(tables[name], _PRIMARY_KEYS[name])
        quality.require_no_violations(pk_violations, f"The primary key of {name}")

    checks = {
        "fact_tournament_game_fk": find_fk_violations(tournament_fact, "dim_game"),
        "fact_player_result_game_fk": find_fk_violations(
            payout_key_counts, "dim_game", "row_count"
        ),
        "fact_player_result_country_fk": find_fk_violations(
            payout_key_counts, "dim_country", "row_count"
        ),
    }
    violations, *_ = run_concurrently(
        games.sparkSession,
        partial(
            materialize,
            quality.union_with_labels("check_name", checks),
            out_dir,
            "review/star_keys",
        ),
        *[partial(require_primary_key, name) for name in _PRIMARY_KEYS],
    )
    return tables, violations
