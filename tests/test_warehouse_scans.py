"""Builds and updates must avoid redundant payout scans without changing the output tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from prizeledger import sizing
from prizeledger.operators import quality
from prizeledger.plans import refresh
from prizeledger.plans.model import DEDUP_TABLE, PAYOUT_FACT, Warehouse, open_model
from prizeledger.sources import tables
from tests.tables import table, values, write_input_tables


def paid(
    tournament: int | None, country: str | None, day: int | None, **extra_fields
) -> dict:
    end_date = day and date(2025, 3, day)
    return {
        "tournament_id": tournament,
        "country_code": country,
        "end_date": end_date,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory) -> tuple[Warehouse, list[str]]:
    """Return a warehouse after two update batches, and the tables whose writes scanned its payouts.

    The updates remove the only KR player, the earliest date and one of the two BR players.
    """
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("tables"),
        games=[{"game_id": 1}],
        tournaments=[{"tournament_id": 1, "game_id": 1}],
        player_results=[
            paid(1, "kr", 1, player_id=1, game_id=1),
            paid(1, "br", 1, player_id=2, game_id=1),
            *[paid(2, " BR", 5, player_id=3, game_id=9)] * 2,
            paid(2, None, None, player_id=4, game_id=9),
            paid(2, "xx", 5, player_id=5, game_id=9),
            paid(None, "de", 4),
        ],
        result_updates=[
            *[paid(1, "us", 6, player_id=1, update_id=1, pulled_at=2)] * 2,
            paid(1, "fr", 20, player_id=1, update_id=2, pulled_at=1),
            paid(None, "jp", 30, update_id=3),
        ],
    )
    out_dir = str(tmp_path_factory.mktemp("warehouse"))
    payout_consumers = []
    original_write = tables._write
    payout_dirs = [
        f"{out_dir}/{name}/"
        for name in ("stg_player_results", DEDUP_TABLE, PAYOUT_FACT)
    ]

    def record_and_write(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        if any(
            payout_dir in file for file in df.inputFiles() for payout_dir in payout_dirs
        ):
            payout_consumers.append(path.removeprefix(f"{out_dir}/"))
        return original_write(df, path, *partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_write", record_and_write)
        refresh.warehouse_update(spark, data_dir, out_dir=out_dir, batches=2)
    return open_model(spark, out_dir), payout_consumers


def test_patches_dim_date_and_key_checks_do_not_rescan_payouts(updated):
    _, payout_consumers = updated
    assert PAYOUT_FACT in payout_consumers
    assert [
        name
        for name in payout_consumers
        if name.startswith(("patches", "review", "dim_date"))
    ] == []


def test_dimensions_drop_only_unreferenced_values(updated):
    model, _ = updated
    assert values(model.table("dim_country"), "country_code") == [
        "BR",
        "DE",
        "US",
        "ZZ",
    ]
    assert [day.day for day in values(model.table("dim_date"), "calendar_date")] == [
        4,
        5,
        6,
    ]


def test_key_checks_report_source_row_counts_from_preaggregated_input(updated):
    model = updated[0]
    columns = ("check_name", "key_value", "row_count")
    staging_violations = [("payouts_game_fk", 9, 4), ("payouts_tournament_fk", 2, 4)]
    assert values(model.table("review/key_violations"), *columns) == staging_violations
    star_violations = [("fact_player_result_game_fk", 9, 3)]
    assert values(model.table("review/star_keys"), *columns) == star_violations


def test_monthly_write_is_sized_from_preaggregated_row_counts(
    spark, configure, tmp_path
):
    configure({sizing.ADVISORY_PARTITION_SIZE_KEY: "64k"})
    payouts_df = table(
        spark, "player_results", [paid(1, "us", 1)] * 2_000 + [paid(None, None, None)]
    )
    daily_counts_df = quality.tally(payouts_df, ["end_date"])
    tables.materialize_by_month(
        payouts_df, str(tmp_path), "fact", daily_counts_df, "row_count"
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("fact/*/part-*")
    ]
    assert sum(row_counts) == 2_001 and max(
        row_counts
    ) <= 1.25 * sizing.get_rows_per_partition(spark)
