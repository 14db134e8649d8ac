"""DuckDB SQL equivalents of the CSV load and export."""

from pyspark.sql.types import StructType

from prizeledger.schemas import (
    GAME,
    PAYOUT_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TOURNAMENT_SCHEMA,
)

_IS_DATA_LINE = "line_no <> 1 AND line_text <> ''"
_HAS_ODD_QUOTES = """len(string_split(line_text, '"')) % 2 = 0"""

_TYPE_PATTERNS = {
    "bigint": r"^([+-]?\d+)(\.0*)?$",
    "int": r"^([+-]?\d+)(\.0*)?$",
    "decimal(14,2)": r"^([+-]?(\d+\.?\d*|\.\d+))$",
    "date": r"^(\d{4}-\d\d-\d\d)",
    "string": r"(?s)^(.*)$",
}


def _parse_csv_sql(file_suffix: str, schema: StructType) -> str:
    data_types = [field.dataType.simpleString() for field in schema]
    column_exprs = ", ".join(
        f"TRY_CAST(nullif(regexp_extract(fields[{position}], '{_TYPE_PATTERNS[data_type]}', 1), '') AS {data_type})"
        f" AS {name}"
        for position, (name, data_type) in enumerate(
            zip(schema.names, data_types), start=1
        )
    )
    return f"""
SELECT line_id AS row_seq, {column_exprs} FROM (
    SELECT line_id, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines WHERE ends_with(file_name, '{file_suffix}') AND {_IS_DATA_LINE} AND NOT {_HAS_ODD_QUOTES})"""


def _dedup_by_key_sql(query: str, key: str) -> str:
    return f"""
SELECT * FROM ({query}) WHERE {key} IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {key})"""


def _load_stats_sql(name: str, query: str) -> str:
    return f"""
SELECT 'stg_{name}' AS table_name, files, data_lines, malformed,
    data_lines - malformed - row_count AS key_rejected, row_count
FROM (
    SELECT count(DISTINCT file_name) AS files, count(*) FILTER ({_IS_DATA_LINE}) AS data_lines,
        count(*) FILTER ({_IS_DATA_LINE} AND {_HAS_ODD_QUOTES}) AS malformed,
        (SELECT count(*) FROM ({query})) AS row_count
    FROM csv_lines WHERE ends_with(file_name, '{name}.csv'))"""


def _round_trip_sql(name: str) -> str:
    string_cols = [
        field.name for field in TABLE_SCHEMAS[name] if field.dataType == TEXT
    ]
    empty_to_null_exprs = ", ".join(
        f"nullif({col_name}, '') AS {col_name}" for col_name in string_cols
    )
    return f"SELECT * REPLACE ({empty_to_null_exprs}) FROM {name}"


LOAD_TOURNAMENTS_CSV = _dedup_by_key_sql(
    _parse_csv_sql("tournaments.csv", TOURNAMENT_SCHEMA), "tournament_id"
)
LOAD_GAMES_CSV = _dedup_by_key_sql(_parse_csv_sql("games.csv", GAME), "game_id")
LOAD_PAYOUTS_CSV = _parse_csv_sql("player_results.csv", PAYOUT_SCHEMA)

LOAD_STAGING = f"""
{_load_stats_sql("tournaments", LOAD_TOURNAMENTS_CSV)}
UNION ALL {_load_stats_sql("games", LOAD_GAMES_CSV)}
UNION ALL {_load_stats_sql("player_results", LOAD_PAYOUTS_CSV)}"""

EXPORT_CSV_FILES = _round_trip_sql("tournaments")
EXPORT_TABLE = _round_trip_sql("player_results")

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT 'stg_{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("tournaments", "games", "player_results")
)

PREVIEW = "SELECT * FROM player_results ORDER BY row_seq LIMIT 10"
