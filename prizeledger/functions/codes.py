"""Normalisation of coded fields: country, team flag and venue."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, lit, lower, trim, upper, when

from prizeledger.functions.columns import ColumnOrName, column

UNKNOWN_COUNTRY = "ZZ"

# Source values for an unknown country. 'NA' is also Namibia's code; pass a custom list to keep it.
UNKNOWN_COUNTRY_ALIASES = ("", "NA", "UNK", "XX")

# Source values for the team flag.
TEAM_FLAG_VALUES = ("1", "true", "yes", "y")
SOLO_FLAG_VALUES = ("0", "false", "no", "n")


def normalize_country_code(
    code: ColumnOrName = "country_code",
    unknown: Sequence[str] = UNKNOWN_COUNTRY_ALIASES,
) -> Column:
    """Trim and upper-case a country code, mapping null and the ``unknown`` aliases to 'ZZ'."""
    normalized = upper(trim(code))
    return when(~normalized.isin(*unknown), normalized).otherwise(UNKNOWN_COUNTRY)


def is_known_country(code: ColumnOrName = "country_code") -> Column:
    """Return whether a normalised code refers to a known country."""
    return column(code) != UNKNOWN_COUNTRY


def is_in_countries(countries: Sequence[str]) -> Column:
    """Match ``country_code`` against the normalised ``countries``. An empty list matches all."""
    codes = [normalize_country_code(lit(code)) for code in countries]
    return col("country_code").isin(codes) if codes else lit(True)


def count_known_countries() -> Column:
    """Aggregate: return the exact count of distinct known countries."""
    return count_distinct(when(is_known_country(), col("country_code")))


def parse_team_flag(flag: ColumnOrName = "teamplay") -> Column:
    """Return 1 for a team event, 0 for a solo event, or null for an unrecognised value."""
    normalized = lower(trim(column(flag).cast("string")))
    return when(normalized.isin(*TEAM_FLAG_VALUES), 1).when(
        normalized.isin(*SOLO_FLAG_VALUES), 0
    )


def is_online(location: ColumnOrName = "event_location") -> Column:
    """Return whether the location equals 'online', ignoring case and surrounding spaces."""
    return lower(trim(location)) == "online"


def venue_kind(location: ColumnOrName = "event_location") -> Column:
    """Classify a location as 'online', 'unknown' if null or blank, or 'lan' otherwise."""
    return (
        when(is_online(location), "online")
        .when(trim(location) != "", "lan")
        .otherwise("unknown")
    )
