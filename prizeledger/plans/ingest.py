"""Ingestion jobs that convert stored responses from the results API into three CSV files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from prizeledger.defaults import AS_OF, TRAILING_DAYS
from prizeledger.operators import allocation, listings
from prizeledger.operators.skew import join_on
from prizeledger.schemas import TOURNAMENT_SCHEMA
from prizeledger.sources import payloads
from prizeledger.sources.csv_files import write_csv
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.progress import report_metrics
from prizeledger.sources.tables import (
    checkpoint_to_storage,
    run_concurrently,
    materialize,
    read_table,
)


def ingest_player_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
    games: str = "",
    prefix: str = "",
) -> DataFrame:
    """Run the full ingestion: export tournaments, games and player payouts; return the payouts.

    ``games`` is a comma-separated allowlist, and ``prefix`` is prepended to each file name. Failed
    responses are quarantined and do not affect other requests.
    """
    out_dir = resolve_output_folder(spark, out_dir, "ingest")
    (tournaments_df, games_df), results_df, _ = run_concurrently(
        spark,
        partial(_select_tournaments_and_games, spark, data_dir, as_of, days, games),
        partial(_parse_latest_results, spark, data_dir),
        partial(quarantine_payloads, spark, data_dir, out_dir=out_dir),
    )
    payouts_df = checkpoint_to_storage(_allocate_payouts(tournaments_df, results_df))
    run_concurrently(
        spark,
        partial(
            _export_csv,
            _sort_by_listing_order(tournaments_df),
            out_dir,
            "tournaments",
            prefix,
        ),
        partial(_export_csv, games_df, out_dir, "games", prefix),
        partial(_export_csv, payouts_df, out_dir, "player_results", prefix),
    )
    return payouts_df


def ingest_tournaments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
    games: str = "",
    prefix: str = "",
) -> DataFrame:
    """Export the recent listings for the allowlisted games, with game names and parsed dates."""
    tournaments_df, _ = _select_tournaments_and_games(
        spark, data_dir, as_of, days, games
    )
    out_dir = resolve_output_folder(spark, out_dir, "ingest")
    _export_csv(_sort_by_listing_order(tournaments_df), out_dir, "tournaments", prefix)
    return tournaments_df


def ingest_games(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Export one name per listed game, and write games without a valid lookup to a review table."""
    out_dir = resolve_output_folder(spark, out_dir, "ingest")
    game_ids_df = checkpoint_to_storage(
        _read_listings(spark, data_dir).select("game_id").dropna().distinct()
    )
    game_responses_df = read_table(spark, data_dir, "game_responses")
    games_df = checkpoint_to_storage(
        listings.build_game_lookup(game_ids_df, game_responses_df)
    )
    unmatched_df = materialize(
        game_ids_df.join(games_df, "game_id", "left_anti"),
        out_dir,
        "failed_game_lookups",
    )
    report_metrics(spark, out_dir, "failed_game_lookups", games=unmatched_df.count())
    _export_csv(games_df, out_dir, "games", prefix)
    return games_df


def ingest_resume_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Write the pending result requests for the next pull, with the reason each is pending."""
    recent_df = listings.filter_recent(_read_listings(spark, data_dir), as_of, days)
    pending_df = listings.find_pending_requests(
        recent_df, read_table(spark, data_dir, "api_responses")
    )
    return materialize(
        pending_df, resolve_output_folder(spark, out_dir, "ingest"), "worklist"
    )


def quarantine_payloads(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write API errors and malformed responses, with their bodies, to the quarantine table."""
    invalid_df = payloads.quarantine_payloads(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "game_responses"),
    )
    out_dir = resolve_output_folder(spark, out_dir, "ingest")
    return materialize(invalid_df, out_dir, "quarantine/responses").drop("body")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid solo, team and roster responses into records, including superseded ones."""
    valid_df = payloads.filter_valid_responses(_read_result_responses(spark, data_dir))
    return payloads.parse_payloads(valid_df, payloads.RESULT_FIELDS).select(
        "response_id", "record_no", "endpoint", "tournament_id", *payloads.RESULT_FIELDS
    )


def tag_region_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the league region and stage from each listed tournament name."""
    names_df = (
        _read_listings(spark, data_dir)
        .select("tournament_id", "tournament_name")
        .distinct()
    )
    return listings.tag_region_stage(names_df)


def game_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game name lookup for the staged tournaments from the stored game responses."""
    staged_df = read_table(spark, data_dir, "tournaments")
    return listings.build_game_lookup(
        staged_df, read_table(spark, data_dir, "game_responses")
    )


def attach_game_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing record with its game name joined from the lookup."""
    listings_df = _read_listings(spark, data_dir).select(
        "response_id", "record_no", "game_id"
    )
    games_df = listings.build_game_lookup(
        listings_df, read_table(spark, data_dir, "game_responses")
    )
    return listings.attach_game_name(listings_df, games_df)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing record with parsed dates and a derived event year."""
    return listings.normalize_dates(_read_listings(spark, data_dir))


def filter_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Return the raw listing records that pass the ingestion date filter."""
    return listings.filter_recent(_read_listings(spark, data_dir), as_of, days)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.extract_listing_records(
        read_table(spark, data_dir, "api_responses")
    )


def _read_result_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "api_responses")
    result_responses_df = responses_df.filter(
        col("endpoint").isin(*payloads.RESULT_ENDPOINTS)
    )
    return result_responses_df.withColumnRenamed("request_key", "tournament_id")


def _select_tournaments_and_games(
    spark: SparkSession, data_dir: str, as_of: date, days: int, allowed: str
) -> tuple[DataFrame, DataFrame]:
    """Return the filtered listings and a game lookup built from the unfiltered listings."""
    listings_df = checkpoint_to_storage(_read_listings(spark, data_dir))
    game_responses_df = read_table(spark, data_dir, "game_responses")
    games_df = checkpoint_to_storage(
        listings.build_game_lookup(listings_df, game_responses_df)
    )
    tournaments_df = (
        listings.filter_recent(listings_df, as_of, days)
        .transform(listings.attach_game_name, games_df)
        .transform(listings.filter_games, allowed)
        .transform(listings.normalize_dates)
    )
    return tournaments_df, games_df


def _parse_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest valid response per request, checkpointing so joins do not reparse it."""
    responses_df = _read_result_responses(spark, data_dir)
    latest_df = payloads.current_responses(responses_df, "endpoint", "tournament_id")
    return checkpoint_to_storage(
        payloads.parse_payloads(latest_df, payloads.RESULT_FIELDS, keep_empty=True)
    )


def _allocate_payouts(tournaments: DataFrame, results_df: DataFrame) -> DataFrame:
    def get_records(endpoint: str) -> DataFrame:
        return results_df.filter((col("endpoint") == endpoint) & isnotnull("record_no"))

    # Team sizes are unknown without a roster response; an empty roster still counts as a response.
    roster_tournament_ids_df = results_df.filter(
        col("endpoint") == payloads.ROSTERS
    ).select("tournament_id")
    team_results_df = join_on(
        get_records(payloads.TEAM_RESULTS),
        roster_tournament_ids_df.distinct(),
        ["tournament_id"],
        "left_semi",
    )
    return allocation.build_player_payouts(
        tournaments,
        get_records(payloads.SOLO_RESULTS),
        team_results_df,
        get_records(payloads.ROSTERS),
    )


def _sort_by_listing_order(tournaments: DataFrame) -> DataFrame:
    """Sort listings for export. File order sets the load order, which breaks deduplication ties."""
    return tournaments.orderBy("response_id", "record_no").select(
        TOURNAMENT_SCHEMA.names
    )


def _export_csv(rows: DataFrame, out_dir: str, name: str, prefix: str) -> None:
    write_csv(rows, out_dir, name, prefix)
    report_metrics(
        rows.sparkSession, out_dir, f"{prefix}{name}", rows_written=rows.count()
    )
