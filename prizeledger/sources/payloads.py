"""Validate and flatten stored responses from the results API.

A valid body is a complete JSON array of records or a single record. An invalid body affects only
its own request.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from prizeledger.schemas import ID, INT, MONEY, TEXT

LISTINGS = "tournaments"
SOLO_RESULTS = "solo_results"
TEAM_RESULTS = "team_results"
ROSTERS = "team_players"
RESULT_ENDPOINTS = (SOLO_RESULTS, TEAM_RESULTS, ROSTERS)


class Field(NamedTuple):
    """An API record field: its JSON key and target Spark data type."""

    json_name: str
    kind: DataType


# Field mappings for each API record type, keyed by output column name.
LISTING_FIELDS = {
    "tournament_id": Field("TournamentId", ID),
    "game_id": Field("GameId", ID),
    "tournament_name": Field("TournamentName", TEXT),
    "start_date": Field("StartDate", TEXT),
    "end_date": Field("EndDate", TEXT),
    "event_location": Field("Location", TEXT),
    "teamplay": Field("Teamplay", INT),
    "total_usd_prize": Field("TotalUSDPrize", MONEY),
}
GAME_FIELDS = {
    "game_name": Field("GameName", TEXT),
    "name": Field("Name", TEXT),
}
RESULT_FIELDS = {
    "team_id": Field("TournamentTeamId", ID),
    "player_id": Field("PlayerId", ID),
    "country_code": Field("CountryCode", TEXT),
    "prize_usd": Field("PrizeUSD", MONEY),
    "prize": Field("Prize", MONEY),
    "unknown_player_count": Field("UnknownPlayerCount", INT),
}
ERROR_FIELDS = {
    "error_code": Field("ErrorCode", INT),
    "error_message": Field("Error", TEXT),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_failure_reason() -> Column:
    """Return why ``body`` is invalid ('api_error' or 'unreadable'), or null if it is valid."""
    # Spark's JSON parser stops after the first value and ignores trailing content. The body is
    # exactly one complete value only if a sentinel field after it can be parsed and wrapping it in
    # an array yields a single element.
    wrapped_body = concat(lit('{"body":'), "body", lit(',"complete":true}'))
    sentinel = from_json(wrapped_body, "complete boolean", _STRICT_JSON)["complete"]
    value_count = json_array_length(concat(lit("["), "body", lit("]")))
    is_unreadable = (
        ~_body_starts_with("[{") | sentinel.isNull() | ~value_count.eqNullSafe(1)
    )
    has_error = array_contains(
        json_object_keys("body"), ERROR_FIELDS["error_code"].json_name
    )
    return when(is_unreadable, "unreadable").when(has_error, "api_error")


def record_count() -> Column:
    """Return the number of records in a valid ``body``."""
    return size(_parse_records(_build_record_schema(ERROR_FIELDS)))


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that have a valid body."""
    return responses.filter(get_failure_reason().isNull())


def current_responses(responses: DataFrame, *request_keys: str) -> DataFrame:
    """Return the latest valid body for each request, even if a later response failed."""
    latest_body = max_by("body", "response_id").alias("body")
    return filter_valid_responses(responses).groupBy(*request_keys).agg(latest_body)


def parse_payloads(
    valid_responses: DataFrame, fields: Mapping[str, Field], keep_empty: bool = False
) -> DataFrame:
    """Explode each valid body into one row per record, numbered from 1 in ``record_no``.

    Elements that are not JSON objects are skipped. With ``keep_empty``, a body with no records
    yields one row with a null ``record_no``.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [name for name in valid_responses.columns if name != "body"]
    records = _parse_records(_build_record_schema(fields))
    return valid_responses.select(
        *passthrough_cols, explode_fn(records).alias("position", "record")
    ).select(
        *passthrough_cols,
        (col("position") + 1).alias("record_no"),
        *_extract_fields("record", fields),
    )


def quarantine_payloads(
    api_responses: DataFrame, game_responses: DataFrame
) -> DataFrame:
    """Return the invalid responses from both tables, with failure reason, API error and body."""
    aligned_game_responses = game_responses.withColumnRenamed(
        "game_id", "request_key"
    ).withColumns({"source_table": lit("game_responses"), "endpoint": lit("game")})
    all_responses = api_responses.withColumn(
        "source_table", lit("api_responses")
    ).unionByName(aligned_game_responses)
    error = from_json("body", _build_record_schema(ERROR_FIELDS))
    return (
        all_responses.withColumn("reason", get_failure_reason())
        .filter(col("reason").isNotNull())
        .withColumn("error", when(col("reason") == "api_error", error))
        .select(
            "source_table",
            "response_id",
            "endpoint",
            "request_key",
            "reason",
            *_extract_fields("error", ERROR_FIELDS),
            "body",
        )
    )


def _body_starts_with(brackets: str) -> Column:
    return regexp_extract("body", r"\A\s*(\S)", 1).isin(*brackets)


def _parse_records(schema: StructType) -> Column:
    """Parse the objects in a valid ``body``, element by element if it also contains non-objects."""
    elements = transform(
        from_json("body", "array<variant>"), lambda value: to_json(value)
    )
    objects = F.filter(elements, lambda text: text.startswith("{"))
    parsed_elements = transform(
        objects, lambda text: from_json(text, schema, _STRICT_JSON)
    )
    parsed_array = from_json("body", ArrayType(schema), _STRICT_JSON)
    return array_compact(coalesce(parsed_array, parsed_elements))


def _build_record_schema(fields: Mapping[str, Field]) -> StructType:
    # Read integer fields as decimals, because Spark's integer parsers reject values like 123.0.
    return StructType(
        [
            StructField(
                json_name,
                (
                    DecimalType(38, 18)
                    if isinstance(data_type, IntegralType)
                    else data_type
                ),
            )
            for json_name, data_type in fields.values()
        ]
    )


def _extract_fields(struct_col: str, fields: Mapping[str, Field]) -> list[Column]:
    def safe_cast(value: Column, data_type: DataType) -> Column:
        cast_value = value.try_cast(data_type)
        return (
            when(cast_value == value, cast_value)
            if isinstance(data_type, IntegralType)
            else cast_value
        )

    return [
        safe_cast(col(struct_col)[json_name], data_type).alias(name)
        for name, (json_name, data_type) in fields.items()
    ]
