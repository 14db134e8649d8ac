"""Parse CSV lines into typed staging rows and audit every rejected line."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from prizeledger.operators.quality import find_duplicate_keys, require_no_violations
from prizeledger.operators.skew import get_first_row_per_key
from prizeledger.schemas import (
    COUNT,
    GAME,
    PAYOUT_SCHEMA,
    TABLE_SCHEMAS,
    TOURNAMENT_SCHEMA,
)
from prizeledger.sources.csv_files import parse_csv_lines, cast_fields


@dataclass(frozen=True)
class FileSpec:
    """The name, schema and optional primary key of one of the three CSV file types."""

    name: str
    record: StructType
    key: str | None

    @property
    def ending(self) -> str:
        """The file name suffix for this file type; any prefix is allowed."""
        return f"{self.name}.csv"

    @property
    def table(self) -> str:
        """The name of the staging table."""
        return f"stg_{self.name}"


TOURNAMENT_FILE = FileSpec("tournaments", TOURNAMENT_SCHEMA, "tournament_id")
GAME_FILE = FileSpec("games", GAME, "game_id")
PAYOUT_FILE = FileSpec("player_results", PAYOUT_SCHEMA, None)
FILE_SPECS = (TOURNAMENT_FILE, GAME_FILE, PAYOUT_FILE)


def parse_records(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse the lines of files matching ``spec`` into the fields of its schema."""
    return parse_csv_lines(_filter_lines_by_file(lines, spec), spec.record)


def line_counts() -> list[Column]:
    """Return aggregate expressions that count ``data_lines`` and how many are ``malformed``."""
    return [
        count_if("is_data").alias("data_lines"),
        count_if(col("is_data") & col("is_malformed")).alias("malformed"),
    ]


def build_staged_rows(records: DataFrame, spec: FileSpec) -> DataFrame:
    """Cast valid records to typed rows with a leading ``row_seq``, keeping the first per key."""
    valid_records = records.filter(col("is_data") & ~col("is_malformed"))
    typed_rows = valid_records.select("row_seq", *cast_fields(spec.record))
    if spec.key is None:
        return typed_rows
    return get_first_row_per_key(
        typed_rows.filter(isnotnull(spec.key)), [spec.key], ["row_seq"]
    )


def find_rejected_lines(
    records: DataFrame, staged: DataFrame, spec: FileSpec
) -> DataFrame:
    """Return the data lines missing from ``staged``, each with a rejection ``reason``.

    The reason is 'malformed', 'missing_key' or 'repeated_key'.
    """
    data_records = records.filter("is_data")
    line_columns = TABLE_SCHEMAS["csv_lines"].names
    if spec.key is None:
        return data_records.filter("is_malformed").select(
            *line_columns, lit("malformed").alias("reason")
        )
    valid_row_seq = when(~col("is_malformed"), col("row_seq"))
    loaded_seqs = staged.select(col("row_seq").alias("loaded_seq"))
    rejected = data_records.join(
        loaded_seqs, valid_row_seq == col("loaded_seq"), "left_anti"
    )
    reason = (
        when(col("is_malformed"), "malformed")
        .when(isnull(spec.key), "missing_key")
        .otherwise("repeated_key")
    )
    return rejected.select("*", *cast_fields(spec.record)).select(
        *line_columns, reason.alias("reason")
    )


def require_consistent_load_order(records: DataFrame, spec: FileSpec) -> None:
    """Raise ``ConstraintError`` if files that supply their own ``row_seq`` introduce duplicates."""
    if "is_numbered" in records.columns and not records.filter("is_numbered").isEmpty():
        valid_records = records.filter(col("is_data") & ~col("is_malformed"))
        require_no_violations(
            find_duplicate_keys(valid_records, ["row_seq"]),
            f"The load order of {spec.table}",
        )


def build_load_audit(
    lines: DataFrame,
    data_line_count: int,
    staged: DataFrame,
    rejected: DataFrame,
    spec: FileSpec,
) -> DataFrame:
    """Build one audit row with independent counts of the lines read, rejected and loaded.

    Only the ``file_name`` column of ``lines`` is read.
    """
    combined = (
        _filter_lines_by_file(lines, spec)
        .select("file_name")
        .unionByName(rejected.select("reason"), allowMissingColumns=True)
        .unionByName(staged.select("row_seq"), allowMissingColumns=True)
    )
    return combined.agg(
        lit(spec.table).alias("table_name"),
        count_distinct("file_name").alias("files"),
        lit(data_line_count).cast(COUNT).alias("data_lines"),
        count_if(col("reason") == "malformed").alias("malformed"),
        count_if(col("reason") != "malformed").alias("key_rejected"),
        count("row_seq").alias("row_count"),
    )


def _filter_lines_by_file(lines: DataFrame, spec: FileSpec) -> DataFrame:
    return lines.filter(col("file_name").endswith(spec.ending))
