"""Parse, enrich, filter and tag raw listing records to select the tournaments to fetch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    year,
)

from prizeledger.defaults import AS_OF, TRAILING_DAYS
from prizeledger.functions.parsing import parse_date
from prizeledger.functions.periods import is_recent
from prizeledger.functions.text import (
    first_matching_token,
    normalize_name,
    null_if_empty,
)
from prizeledger.schemas import DATE
from prizeledger.sources import payloads

# Keywords in a tournament's name that identify the league circuit, its regions and its stages.
# Listed in order of precedence.
CIRCUIT_KEYWORDS = ("VALORANT", "VCT")
REGIONS = ("EMEA", "Americas", "Pacific", "China")
STAGES = (
    "Kickoff",
    "Masters",
    "Champions",
    "Challengers",
    "Ascension",
    "Game Changers",
)


def extract_listing_records(api_responses: DataFrame) -> DataFrame:
    """Extract the records from all valid listing pages, leaving dates as strings."""
    pages = api_responses.filter(col("endpoint") == payloads.LISTINGS)
    valid_pages = payloads.filter_valid_responses(pages).select("response_id", "body")
    return payloads.parse_payloads(valid_pages, payloads.LISTING_FIELDS)


def build_game_lookup(listings: DataFrame, game_responses: DataFrame) -> DataFrame:
    """Return one name per listed game, from the first record of its latest valid response."""
    latest_responses = payloads.current_responses(game_responses, "game_id")
    first_records = payloads.parse_payloads(
        latest_responses, payloads.GAME_FIELDS
    ).filter(col("record_no") == 1)
    game_name = coalesce(null_if_empty("game_name"), "name", lit(""))
    listed_game_ids = listings.select("game_id").distinct()
    return first_records.select("game_id", game_name.alias("game_name")).join(
        listed_game_ids, "game_id"
    )


def attach_game_name(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Set ``game_name`` from the ``games`` lookup, using an empty string for unmatched games."""
    other_columns = [name for name in listings.columns if name != "game_name"]
    joined = listings.select(other_columns).join(games, "game_id", "left")
    return joined.select(
        *other_columns, coalesce("game_name", lit("")).alias("game_name")
    )


def event_date(listings: DataFrame) -> Column:
    """Return the end date, or the start date if it is missing. An unparseable end date gives null."""
    if listings.schema["end_date"].dataType == DATE:
        return coalesce("end_date", "start_date")
    return parse_date(coalesce(null_if_empty("end_date"), "start_date"))


def filter_recent(
    listings: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    """Keep listings whose ``event_date`` is at most ``days`` before ``as_of``, or after it."""
    return listings.filter(is_recent(event_date(listings), as_of, days))


def filter_games(listings: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Keep the games on an allowlist, given as a sequence or a comma-separated string.

    An empty allowlist keeps all games. Matching ignores case and surrounding whitespace, but is
    accent-sensitive.
    """
    entries = names.split(",") if isinstance(names, str) else names
    allowed_names = [normalize_name(lit(entry)) for entry in entries if entry.strip()]
    return (
        listings.filter(normalize_name("game_name").isin(allowed_names))
        if allowed_names
        else listings
    )


def normalize_dates(listings: DataFrame) -> DataFrame:
    """Parse the start and end dates, setting unparseable ones to null, and add ``event_year``."""
    parsed = listings.withColumns(
        {name: parse_date(name) for name in ("start_date", "end_date")}
    )
    return parsed.withColumn("event_year", year("end_date"))


def tag_region_stage(
    listings: DataFrame,
    circuit_keywords: Sequence[str] = CIRCUIT_KEYWORDS,
    regions: Sequence[str] = REGIONS,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Add ``region_tag`` and ``stage_tag`` for tournaments whose name contains a circuit keyword."""
    is_circuit_event = first_matching_token(
        "tournament_name", circuit_keywords
    ).isNotNull()
    return listings.withColumns(
        {
            "region_tag": when(
                is_circuit_event, first_matching_token("tournament_name", regions)
            ),
            "stage_tag": when(
                is_circuit_event, first_matching_token("tournament_name", stages)
            ),
        }
    )


def find_pending_requests(
    tournaments: DataFrame, api_responses: DataFrame
) -> DataFrame:
    """Return the tournaments' required result requests that have no valid response yet."""
    endpoints = when(
        col("teamplay") != 0, lit([payloads.TEAM_RESULTS, payloads.ROSTERS])
    ).otherwise(lit([payloads.SOLO_RESULTS]))
    required_requests = (
        tournaments.filter(isnotnull("tournament_id"))
        .select(explode(endpoints).alias("endpoint"), "tournament_id")
        .distinct()
    )
    request_history = (
        api_responses.filter(col("endpoint").isin(*payloads.RESULT_ENDPOINTS))
        .withColumn("failure", payloads.get_failure_reason())
        .groupBy("endpoint", col("request_key").alias("tournament_id"))
        .agg(
            count("*").alias("attempts"),
            bool_or(isnull("failure")).alias("answered"),
            max_by("failure", "response_id").alias("state"),
        )
    )
    return (
        required_requests.join(request_history, ["endpoint", "tournament_id"], "left")
        .fillna({"attempts": 0, "answered": False, "state": "never_fetched"})
        .filter(~col("answered"))
        .drop("answered")
    )
