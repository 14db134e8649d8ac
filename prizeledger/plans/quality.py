"""Data quality: constraint checks, the reconciliation queue, audits and duplicate listings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF
from prizeledger.operators import audits, duplicates, quality, reconcile
from prizeledger.plans.model import open_model, read_staged, resolve_tolerance
from prizeledger.sources.tables import read_table


def bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournaments whose end date is null or earlier than their start date."""
    return quality.bad_dates(read_staged(spark, data_dir, "tournaments"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys and orphaned foreign keys in the staged tables."""
    get_staged = open_model(spark, data_dir).staged
    return quality.key_violations(
        get_staged("tournaments"), get_staged("games"), get_staged("player_results")
    )


def duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "tournaments",
    keys: tuple[str, ...] = ("tournament_id",),
) -> DataFrame:
    """Find keys that occur more than once in a staged table."""
    return quality.find_duplicate_keys(read_staged(spark, data_dir, table), keys)


def check_primary_key(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "tournaments",
    key: str = "tournament_id",
) -> DataFrame:
    """Find null and duplicate values in a primary key column."""
    return quality.check_primary_key(read_staged(spark, data_dir, table), key)


def check_foreign_key(
    spark: SparkSession,
    data_dir: str,
    *,
    child: str = "player_results",
    parent: str = "games",
    key: str = "game_id",
) -> DataFrame:
    """Find foreign key values with no match in the parent table."""
    get_staged = open_model(spark, data_dir).staged
    return quality.check_foreign_key(get_staged(child), get_staged(parent), key)


def negative_prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative payouts for finance review, with each tournament's positive payout total."""
    return quality.negative_prizes(read_staged(spark, data_dir, "player_results"))


def recon_triage(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal | None = None
) -> DataFrame:
    """Build the review queue of unreconciled tournaments, largest relative mismatch first."""
    model = open_model(spark, data_dir)
    return reconcile.recon_triage(model.recon(), resolve_tolerance(model, tolerance))


def recon_summary(
    spark: SparkSession, data_dir: str, *, percents: tuple[int, ...] = (5, 10, 20)
) -> DataFrame:
    """Summarize the tournament count and prize money that fail reconciliation at each tolerance."""
    model = open_model(spark, data_dir)
    recon = reconcile.prize_recon(model.listings(), model.payouts())
    return reconcile.recon_summary(recon, percents)


def unresolved_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal | None = None,
    target: float = 0.01,
) -> DataFrame:
    """Compute the monthly share of tournaments with a mismatch not yet explained by a review."""
    model = open_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "recon_reviews")
    tolerance = resolve_tolerance(model, tolerance)
    statuses = audits.reconcile_listings_by_month(
        model.listings(), model.payouts(), tolerance
    )
    return audits.unresolved_mismatches(statuses, reviews, target)


def unknown_slot_loss(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal | None = None
) -> DataFrame:
    """Report prize money lost by deduplicating unnamed players, and the effect on reconciliation."""
    model = open_model(spark, data_dir)
    payouts = model.staged("player_results")
    tournaments = model.staged("tournaments")
    return audits.unknown_slot_loss(
        payouts, tournaments, resolve_tolerance(model, tolerance)
    )


def cleaning_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    tolerance: Decimal | None = None,
) -> DataFrame:
    """Report the payout count, tournament count and prize total after each cleaning step."""
    model = open_model(spark, data_dir, tolerance=tolerance)
    payouts = model.staged("player_results")
    tournaments = model.staged("tournaments")
    cleaning_args = model.settings.tolerance, model.settings.keep_unnamed
    return audits.cleaning_waterfall(payouts, tournaments, as_of, *cleaning_args)


def payout_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournaments whose payouts differ from the listing in end date, game or name."""
    get_staged = open_model(spark, data_dir).staged
    return audits.find_listing_mismatches(
        get_staged("player_results"), get_staged("tournaments")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 5, seed: str = "audit"
) -> DataFrame:
    """Draw a deterministic review sample, stratified by month and reconciliation status."""
    model = open_model(spark, data_dir)
    statuses = audits.reconcile_listings_by_month(
        model.listings(), model.payouts(), resolve_tolerance(model)
    )
    return audits.audit_sample(statuses, per_stratum, seed)


def duplicate_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = duplicates.MIN_SIMILARITY,
) -> DataFrame:
    """Find pairs of tournament IDs for the same event, matching on game, date and paid players."""
    return duplicates.duplicate_listings(
        read_staged(spark, data_dir, "player_results"), threshold
    )


def duplicate_listing_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = duplicates.MIN_SIMILARITY,
) -> DataFrame:
    """Group duplicate listings into connected components and assign each a canonical ID."""
    return duplicates.find_duplicate_groups(
        read_staged(spark, data_dir, "player_results"), threshold
    )
