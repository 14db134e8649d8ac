"""Helpers for building small input tables from dictionaries. Omitted columns default to null."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from prizeledger.defaults import AS_OF
from prizeledger.operators.cleaning import normalize_payouts
from prizeledger.schemas import DATE, TIMESTAMP, MONEY, TABLE_SCHEMAS

_SEQUENCE_COLUMNS = ("row_seq", "response_id", "line_id", "review_id", "share_id")
_EPOCH = datetime(2025, 1, 1, tzinfo=UTC)


def usd(amount) -> Decimal:
    """Convert a number to a Decimal monetary amount."""
    return Decimal(str(amount))


def days_ago(days: int) -> date:
    """Return the date ``days`` days before the default as-of date."""
    return AS_OF - timedelta(days)


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    Sequence and timestamp columns default to the 1-based row number. Timestamps are given as
    hours since ``_EPOCH``.
    """
    columns = {}
    for field in TABLE_SCHEMAS[name]:
        auto_increment = field.name in _SEQUENCE_COLUMNS or field.dataType == TIMESTAMP
        raw_values = [
            row.get(field.name, n if auto_increment else None)
            for n, row in enumerate(rows, start=1)
        ]
        columns[field.name] = [
            _convert_value(value, field.dataType) for value in raw_values
        ]
    return pa.table(columns, schema=to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(build_arrow_table(name, rows), TABLE_SCHEMAS[name])


def fact(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a normalized payout fact table.

    By default, each row is a US payout in its own tournament of game 1, ending one day before the
    as-of date.
    """
    defaults = {"game_id": 1, "end_date": days_ago(1), "country_code": "US"}
    rows = [
        {"tournament_id": n, "player_id": n, **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return normalize_payouts(table(spark, "player_results", rows)).drop("row_seq")


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str, order: str | None = None) -> list:
    """Collect one column as values or several as tuples, sorted by ``order`` or by ``columns``."""
    rows = df.orderBy(order or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def figures(out_dir: Path, name: str) -> dict:
    """Read the metrics that a job reported under ``name``."""
    return json.loads((out_dir / "_figures" / f"{name}.json").read_text())


def _convert_value(value, data_type: DataType):
    if value is None:
        return None
    if data_type == MONEY:
        return usd(value)
    if data_type == TIMESTAMP:
        return _EPOCH + timedelta(hours=value)
    return (
        date.fromisoformat(value)
        if data_type == DATE and isinstance(value, str)
        else value
    )
