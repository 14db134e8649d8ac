"""Partition counts must scale with input size, bounding task size without changing results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from prizeledger import sizing
from prizeledger.operators import audits, dedup, duplicates, skew
from prizeledger.sources import tables
from tests.tables import table, values
from tests.test_scale import get_final_plan

TASK_ROWS = 512
NUM_PAYOUTS = 12_000


@pytest.fixture
def staged(spark, configure) -> DataFrame:
    """Stage synthetic payouts in one file and set the session to ``TASK_ROWS`` rows per task.

    Each of 1,000 tournaments pays four players. Each player has a $10 row, an exact duplicate and
    a conflicting $5 row. Tournaments 2n and 2n + 1 have the same players. Player 0 has a null ID.
    """
    configure(
        {
            sizing.ADVISORY_PARTITION_SIZE_KEY: "64k",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rows = [
        {
            "tournament_id": n // 12,
            "tournament_name": "Cup",
            "game_id": 1,
            "end_date": f"2025-03-{1 + n // 6_000:02}",
            "player_id": n // 24 * 4 + n // 3 % 4 or None,
            "country_code": "us",
            "prize_usd": 5 if n % 3 == 2 else 10,
        }
        for n in range(NUM_PAYOUTS)
    ]
    return tables.checkpoint_to_storage(
        table(spark, "player_results", rows).coalesce(1)
    )


@pytest.fixture
def checkpoints(staged, monkeypatch) -> list[str]:
    """Capture the physical plan of every table written after the staged payouts."""
    plans, original_write = [], tables._write

    def record_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(tables, "_write", record_and_write)
    return plans


def max_fixed_shuffle_partitions(plan: str, first_key: str) -> int:
    """Return the largest partition count among shuffles on the key that AQE cannot coalesce."""
    shuffle_pattern = (
        rf"hashpartitioning\({first_key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    )
    return max(map(int, re.findall(shuffle_pattern, plan)), default=0)


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.mark.parametrize(
    ("size", "rows"), [("64MB", 524_288), ("1k", 8), ("256", 2), ("1b", 1)]
)
def test_rows_per_partition_scales_with_advisory_size(spark, configure, size, rows):
    configure({sizing.ADVISORY_PARTITION_SIZE_KEY: size})
    assert sizing.get_rows_per_partition(spark) == rows


@pytest.mark.parametrize(("hot_rows", "key"), [(100, "tournament_id"), (10, "row_seq")])
def test_waterfall_counts_duplicates_in_bounded_partitions(
    spark, staged, configure, hot_rows, key
):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    steps_df = audits.cleaning_waterfall(staged, table(spark, "tournaments", []))
    assert (
        max_fixed_shuffle_partitions(get_final_plan(steps_df), key)
        >= NUM_PAYOUTS / TASK_ROWS
    )
    assert [step.row_count for step in sorted(steps_df.collect())] == [
        12_000,
        8_000,
    ] + [4_000] * 5


def test_deduplicate_sorts_in_bounded_partitions(staged):
    deduped_df = dedup.deduplicate(staged)
    assert values(deduped_df, "row_seq") == list(range(1, NUM_PAYOUTS, 3))
    assert max_rows_per_task(deduped_df) <= 2 * TASK_ROWS / 3


def test_skewed_tournaments_are_repartitioned_before_sorting(staged):
    deduped_df = dedup.both_passes(staged)
    plan = get_final_plan(deduped_df)
    assert max_fixed_shuffle_partitions(plan, "row_seq") >= NUM_PAYOUTS / TASK_ROWS
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert values(deduped_df, "row_seq") == list(range(1, NUM_PAYOUTS, 3))


def test_monthly_write_bounds_rows_per_file_regardless_of_compression(staged, tmp_path):
    written_df = tables.materialize_by_month(staged, str(tmp_path), "fact")
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("fact/*/part-*")
    ]
    assert max(row_counts) <= 1.25 * TASK_ROWS
    assert sorted(written_df.drop("end_month").collect()) == sorted(staged.collect())


def test_monthly_write_includes_dates_missing_from_sizing_source(staged, tmp_path):
    written_df = tables.materialize_by_month(
        staged, str(tmp_path), "fact", staged.limit(1)
    )
    assert written_df.count() == NUM_PAYOUTS


@pytest.mark.parametrize(("hot_rows", "key"), [(100, "tournament_id"), (10, "row_seq")])
def test_deduplicate_by_rank_avoids_sorting_input_splits(
    staged, configure, hot_rows, key
):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    deduped_df = dedup.deduplicate_by_rank(staged)
    plan = get_final_plan(deduped_df)
    assert max_fixed_shuffle_partitions(plan, key) >= NUM_PAYOUTS / TASK_ROWS
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert values(deduped_df, "row_seq") == list(range(2, NUM_PAYOUTS, 3))


def test_player_appearances_are_counted_in_bounded_partitions(staged, checkpoints):
    groups_df = duplicates.find_duplicate_groups(staged)
    assert values(groups_df, "tournament_id", "canonical_id") == [
        (n, n - n % 2) for n in range(1_000)
    ]
    assert (
        max_fixed_shuffle_partitions("".join(checkpoints), "game_id")
        >= 2 * 4_000 / TASK_ROWS
    )


def test_players_are_grouped_by_tournament_in_bounded_partitions(staged, checkpoints):
    pairs_df = duplicates.duplicate_listings(staged)
    assert values(pairs_df, "tournament_a", "tournament_b") == [
        (n, n + 1) for n in range(0, 1_000, 2)
    ]
    assert (
        max_fixed_shuffle_partitions(checkpoints[0], "tournament_id")
        >= NUM_PAYOUTS / TASK_ROWS
    )


@pytest.mark.parametrize("limit", [2, 1])
def test_unknown_slot_loss_avoids_sort_merge_semi_join(
    spark, staged, monkeypatch, limit
):
    monkeypatch.setattr(audits, "_MAX_BROADCAST_IDS", limit)
    tournaments_df = table(
        spark, "tournaments", [{"tournament_id": 0, "total_usd_prize": 55}]
    )
    losses_df = audits.unknown_slot_loss(staged, tournaments_df)
    semi_joins = re.findall(r"(\w+Join).*LeftSemi", get_final_plan(losses_df))
    assert semi_joins == (["BroadcastHashJoin"] if limit == 2 else [])
    expected = [(0, 3, 1, 40, 55, True, False), (1, 3, 1, 40, 55, False, False)]
    assert values(losses_df, *losses_df.columns) == expected


@pytest.mark.parametrize(("hot_rows", "key"), [(100, "tournament_id"), (10, "row_seq")])
def test_dedup_exact_avoids_sorting_input_splits(staged, configure, hot_rows, key):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    deduped_df = dedup.dedup_exact(staged)
    plan = get_final_plan(deduped_df)
    assert max_fixed_shuffle_partitions(plan, key) >= NUM_PAYOUTS / TASK_ROWS
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert values(deduped_df, "row_seq") == [
        n for n in range(1, NUM_PAYOUTS + 1) if n % 3 != 2
    ]
