"""Idempotent cleaning rules for the staged tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    trim,
    when,
    year,
)

from prizeledger.functions.codes import (
    UNKNOWN_COUNTRY_ALIASES,
    is_online,
    normalize_country_code,
    parse_team_flag,
)
from prizeledger.functions.money import null_if_zero
from prizeledger.functions.text import fold_case_and_accents, null_if_empty
from prizeledger.operators.skew import get_first_row_per_key, join_on
from prizeledger.schemas import TOURNAMENT_SCHEMA

FREE_TEXT_COLUMNS = ("game_name", "tournament_name", "event_location")


def trim_text(rows: DataFrame, columns: Sequence[str] = FREE_TEXT_COLUMNS) -> DataFrame:
    """Trim leading and trailing spaces (not tabs) from ``columns``, skipping any that are absent."""
    return rows.withColumns(
        {name: trim(name) for name in columns if name in rows.columns}
    )


def normalize_country(
    rows: DataFrame, unknown: Sequence[str] = UNKNOWN_COUNTRY_ALIASES
) -> DataFrame:
    """Trim and upper-case ``country_code``; null and the ``unknown`` aliases become 'ZZ'."""
    return rows.withColumn("country_code", normalize_country_code(unknown=unknown))


def normalize_teamplay(rows: DataFrame) -> DataFrame:
    """Normalize ``teamplay`` to 1, 0 or null."""
    return rows.withColumn("teamplay", parse_team_flag())


def nullify_zero_prize(payouts: DataFrame) -> DataFrame:
    """Replace zero prizes with null. Negative prizes are kept and included in every sum."""
    return payouts.withColumn("prize_usd", null_if_zero("prize_usd"))


def repair_year(tournaments: DataFrame) -> DataFrame:
    """Derive ``event_year`` from ``end_date`` where that is not null."""
    return tournaments.withColumn(
        "event_year", coalesce(year("end_date"), "event_year")
    )


def standardize_location(tournaments: DataFrame) -> DataFrame:
    """Standardize plain 'online' locations to 'Online'."""
    location = when(is_online(), "Online").otherwise(col("event_location"))
    return tournaments.withColumn("event_location", location)


def backfill_game_name(tournaments: DataFrame, games: DataFrame) -> DataFrame:
    """Fill a null or empty ``game_name`` from ``games`` where the ``game_id`` matches."""
    game_lookup = games.select("game_id", struct("game_name").alias("listed"))
    should_backfill = null_if_empty("game_name").isNull() & isnotnull("listed")
    name = when(should_backfill, col("listed.game_name")).otherwise(col("game_name"))
    joined = tournaments.join(game_lookup, "game_id", "left")
    return joined.withColumn("game_name", name).select(tournaments.columns)


def deduplicate_listings(tournaments: DataFrame) -> DataFrame:
    """Keep the first row loaded for each non-null tournament id."""
    rows_with_id = tournaments.filter(isnotnull("tournament_id"))
    return get_first_row_per_key(rows_with_id, ["tournament_id"], ["row_seq"])


def clean_tournaments(tournaments: DataFrame, games: DataFrame) -> DataFrame:
    """Return one cleaned row per tournament id."""
    return (
        deduplicate_listings(tournaments)
        .select(TOURNAMENT_SCHEMA.names)
        .transform(trim_text)
        .transform(normalize_teamplay)
        .transform(repair_year)
        .transform(standardize_location)
        .transform(backfill_game_name, trim_text(games))
    )


def normalize_payouts(payouts: DataFrame) -> DataFrame:
    """Apply all value normalization rules to the payouts without dropping any rows."""
    return (
        payouts.transform(trim_text)
        .transform(normalize_country)
        .transform(normalize_teamplay)
        .transform(nullify_zero_prize)
    )


def build_canonical_name_map(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Map each trimmed spelling of a key's name to its ``canonical_name`` and ``row_count``.

    Among spellings that differ only in case or accents, the lexicographically smallest is canonical.
    """
    spellings = (
        rows.groupBy(key, trim(name).alias(name))
        .agg(count("*").alias("row_count"))
        .filter(isnotnull(key) & (col(name) != ""))
        .withColumn("folded", fold_case_and_accents(name))
    )
    canonical = F.min(name).over(Window.partitionBy(key, "folded"))
    return spellings.select(key, name, canonical.alias("canonical_name"), "row_count")


def canonicalize_names(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Trim the name and replace it with its canonical spelling, for grouping by name."""
    trimmed = trim_text(rows, [name])
    mapped = join_on(
        trimmed, build_canonical_name_map(rows, key, name), [key, name], "left"
    )
    return mapped.withColumn(name, coalesce("canonical_name", name)).select(
        rows.columns
    )
