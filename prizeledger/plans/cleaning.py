"""Deduplication and cleaning jobs for the staging tables.

The first three jobs write their output. The others apply a single rule so that its effect can be
inspected in isolation.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from prizeledger.operators import cleaning, dedup, quality
from prizeledger.plans.model import DEDUP_TABLE, Model, open_model, read_staged
from prizeledger.schemas import PAYOUT_KEY
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import materialize


def dedup_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    keep_unnamed: bool | None = None,
) -> DataFrame:
    """Drop exact duplicates from the staged payouts and write the top-ranked row per key."""
    model = open_model(spark, data_dir, keep_unnamed=keep_unnamed)
    return write_deduplicated(model, resolve_output_folder(spark, out_dir, "cleaning"))


def clean_tournaments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one row per tournament, with normalized text, flags, years and game names."""
    cleaned_df = open_model(spark, data_dir).tournaments()
    return materialize(
        cleaned_df,
        resolve_output_folder(spark, out_dir, "cleaning"),
        "clean_tournaments",
    )


def normalize_payouts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all staged payouts with names trimmed, codes normalized and zero prizes set to null."""
    cleaned_df = cleaning.normalize_payouts(
        read_staged(spark, data_dir, "player_results")
    )
    return materialize(
        cleaned_df,
        resolve_output_folder(spark, out_dir, "cleaning"),
        "normalized_payouts",
    )


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged payout's content hash and its row number within that hash."""
    return dedup.number_duplicates(row_fingerprint(spark, data_dir))


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged payout's content hash without numbering duplicates, avoiding a shuffle."""
    return dedup.row_fingerprint(read_staged(spark, data_dir, "player_results"))


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every game name variant in the staging tables to its canonical spelling."""
    payouts_df, tournaments_df = (
        read_staged(spark, data_dir, table_name).select("game_id", "game_name")
        for table_name in ("player_results", "tournaments")
    )
    return cleaning.build_canonical_name_map(
        payouts_df.unionByName(tournaments_df), "game_id", "game_name"
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged payouts, keeping conflicting rows for the same key."""
    return dedup.dedup_exact(read_staged(spark, data_dir, "player_results"))


def dedup_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked staged payout per key.

    When run on its own, this pass keeps the last of any exact duplicates.
    """
    return dedup.deduplicate_by_rank(read_staged(spark, data_dir, "player_results"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tournaments with names and locations trimmed."""
    return cleaning.trim_text(read_staged(spark, data_dir, "tournaments"))


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payouts with normalized country codes."""
    return cleaning.normalize_country(read_staged(spark, data_dir, "player_results"))


def normalize_teamplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tournaments with the team flag normalized to 1, 0 or null."""
    return cleaning.normalize_teamplay(read_staged(spark, data_dir, "tournaments"))


def nullify_zero_prize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payouts with zero prizes set to null."""
    return cleaning.nullify_zero_prize(read_staged(spark, data_dir, "player_results"))


def repair_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tournaments with the year derived from the end date."""
    return cleaning.repair_year(read_staged(spark, data_dir, "tournaments"))


def standardize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tournaments with variants of the location 'Online' standardized."""
    return cleaning.standardize_location(read_staged(spark, data_dir, "tournaments"))


def backfill_game_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tournaments with missing game names backfilled from the games table."""
    model = open_model(spark, data_dir)
    return cleaning.backfill_game_name(
        model.staged("tournaments"), model.staged("games")
    )


def write_deduplicated(model: Model, out_dir: str) -> DataFrame:
    """Overwrite the deduplicated staging table and validate that its keys are unique.

    Uniqueness is checked with an observation during the write. The table is rescanned only to
    report the duplicate keys.
    """
    staged_df = model.staged("player_results")
    keep_unnamed = model.settings.keep_unnamed
    observation = Observation()
    duplicate_count = count_if(col("key_rows") > 1).alias("repeated")
    observed_df = dedup.deduplicate_and_count(staged_df, keep_unnamed).observe(
        observation, duplicate_count
    )
    deduplicated_df = materialize(observed_df.drop("key_rows"), out_dir, DEDUP_TABLE)
    if observation.get["repeated"]:
        df_to_check = (
            deduplicated_df.dropna(subset="player_id")
            if keep_unnamed
            else deduplicated_df
        )
        quality.require_no_violations(
            quality.find_duplicate_keys(df_to_check, PAYOUT_KEY),
            "The unique payout key",
        )
    return deduplicated_df
