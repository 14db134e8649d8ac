"""Test that payout history shuffles loaded rows once and gives the same result for hot keys."""

import re

import pytest
from pyspark.sql.functions import hour

from prizeledger import sizing
from prizeledger.operators import history, skew
from prizeledger.plans.corrections_sql import PAYOUT_HISTORY
from prizeledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.tables import values, write_input_tables
from tests.test_scale import get_final_plan


def build_payout_history(spark, data_dir: str):
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("player_results", "result_updates")
    )
    return history.payout_history(*input_dfs)


def count_shuffles_above(plan: str, node_text: str) -> list[int]:
    """For each plan node containing ``node_text``, count the shuffles between it and the root."""
    shuffle_counts, ancestors = [], {}
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if node_text in line:
            shuffle_counts.append(
                sum("Exchange" in node for node in ancestors.values())
            )
    return shuffle_counts


@pytest.mark.parametrize("task_size", ["64m", "256k"])
def test_loaded_payouts_are_shuffled_once(spark, sample_dir, configure, task_size):
    configure(
        {
            sizing.ADVISORY_PARTITION_SIZE_KEY: task_size,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({"spark.sql.maxMetadataStringLength": 1000})
    history_df = build_payout_history(spark, sample_dir)
    plan = get_final_plan(history_df)
    assert (
        count_shuffles_above(plan, "player_results.parquet") == [1]
        and "Broadcast" not in plan
    )
    assert_matches_sql(history_df, PAYOUT_HISTORY, sample_dir)


def test_updates_are_deduplicated_in_separate_stage(spark, messy_dir):
    plan = get_final_plan(build_payout_history(spark, messy_dir))
    assert min(count_shuffles_above(plan, "WindowGroupLimit")) > 0


@pytest.mark.parametrize(("hot_rows", "named_keys"), [(100, 10), (5, 10), (1, 1)])
def test_edge_case_history_is_independent_of_hot_key_threshold(
    spark, configure, monkeypatch, tmp_path, hot_rows, named_keys
):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    monkeypatch.setattr(skew, "_NAMED_KEYS", named_keys)
    columns = ("tournament_id", "player_id", "prize_usd", "pulled_at", "update_id")
    loaded_rows = [
        (1, None, 10),
        (1, None, 10),
        (1, 2, 5),
        (2, 1, 0),
        (4, 1, 3),
        (None, 1, 1),
    ]
    update_rows = [
        (1, None, 10, 1, 3),
        (1, None, 10, 1, 3),
        (1, None, 12, 2, 1),
        (1, 2, 5, 2, 2),
    ]
    update_rows += [(3, 1, 7, 4, 4), (None, 1, 1, 1, 5), (4, 1, 3, None, 6)]
    data_dir = write_input_tables(
        tmp_path,
        player_results=[dict(zip(columns, row)) for row in loaded_rows],
        result_updates=[dict(zip(columns, row)) for row in update_rows],
    )
    hour_columns = {name: hour(name) for name in ("valid_from", "valid_to")}
    history_df = build_payout_history(spark, data_dir).withColumns(hour_columns)
    assert values(
        history_df, *columns[:2], "version", "prize_usd", *hour_columns, "status"
    ) == [
        (1, None, 1, 10, None, 2, "restated"),
        (1, None, 2, 12, 2, None, "current"),
        (1, 2, 1, 5, None, 1, "removed"),
        (1, 2, 2, 5, 2, None, "current"),
        (2, 1, 1, None, None, None, "current"),
        (3, 1, 1, 7, 4, None, "current"),
        (4, 1, 2, 3, None, None, "current"),
    ]


def test_empty_inputs_produce_empty_history(spark, empty_dir):
    assert build_payout_history(spark, empty_dir).isEmpty()
