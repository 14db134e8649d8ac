"""Explicit table schemas. CSV fields are mapped to columns by position."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(24, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _prepend_fields(schema: StructType, **columns: DataType) -> StructType:
    return StructType(_build_schema(**columns).fields + schema.fields)


GAME = _build_schema(game_id=ID, game_name=TEXT)

TOURNAMENT_SCHEMA = _build_schema(
    tournament_id=ID,
    game_id=ID,
    tournament_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    event_location=TEXT,
    teamplay=TEXT,
    total_usd_prize=MONEY,
    game_name=TEXT,
    event_year=INT,
)

PAYOUT_SCHEMA = _build_schema(
    tournament_id=ID,
    game_id=ID,
    game_name=TEXT,
    tournament_name=TEXT,
    end_date=DATE,
    player_id=ID,
    country_code=TEXT,
    prize_usd=MONEY,
    teamplay=TEXT,
    region_tag=TEXT,
    stage_tag=TEXT,
)

PULL_ROW_SCHEMA = _prepend_fields(PAYOUT_SCHEMA, row_seq=ID, pulled_at=TIMESTAMP)

# Stored payout fact tables are cleaned and partitioned by end_date truncated to the month.
END_MONTH = "end_month"
STORED_FACT_SCHEMA = _build_schema(
    **{field.name: field.dataType for field in PAYOUT_SCHEMA}
    | {"teamplay": INT, END_MONTH: DATE}
)

PAYOUT_KEY = ("tournament_id", "player_id", "game_id", "stage_tag")
TEAM_KEY = ("tournament_id", "team_id")

TABLE_SCHEMAS = {
    "games": GAME,
    "tournaments": _prepend_fields(TOURNAMENT_SCHEMA, row_seq=ID),
    "player_results": _prepend_fields(PAYOUT_SCHEMA, row_seq=ID),
    "result_updates": _prepend_fields(PAYOUT_SCHEMA, update_id=ID, pulled_at=TIMESTAMP),
    "api_responses": _build_schema(
        response_id=ID, endpoint=TEXT, request_key=ID, fetched_at=TIMESTAMP, body=TEXT
    ),
    "game_responses": _build_schema(
        response_id=ID, game_id=ID, fetched_at=TIMESTAMP, body=TEXT
    ),
    "csv_lines": _build_schema(line_id=ID, file_name=TEXT, line_no=ID, line_text=TEXT),
    "solo_results": _build_schema(
        tournament_id=ID, player_id=ID, country_code=TEXT, prize_usd=MONEY, prize=MONEY
    ),
    "team_results": _build_schema(
        tournament_id=ID,
        team_id=ID,
        prize_usd=MONEY,
        prize=MONEY,
        unknown_player_count=INT,
    ),
    "team_rosters": _build_schema(
        tournament_id=ID, team_id=ID, player_id=ID, country_code=TEXT
    ),
    "recon_reviews": _build_schema(
        review_id=ID, tournament_id=ID, reviewed_at=TIMESTAMP, cause=TEXT
    ),
    "country_regions": _build_schema(
        row_seq=ID, country_code=TEXT, continent=TEXT, publisher_region=TEXT
    ),
    "roster_shares": _build_schema(
        share_id=ID, tournament_id=ID, team_id=ID, player_id=ID, share_weight=MONEY
    ),
}
