"""Test that duplicate numbering uses one shuffle and spreads hot fingerprints across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from prizeledger.operators import dedup, skew
from prizeledger.plans import cleaning
from tests.tables import table, values
from tests.test_scale import get_final_plan

BAND_SIZE = 1 << dedup._BAND_BITS


def create_fingerprinted_df(spark, rows: list[dict]) -> DataFrame:
    return dedup.row_fingerprint(table(spark, "player_results", rows))


def test_unskewed_fingerprints_are_shuffled_once(spark, messy_dir):
    plan = get_final_plan(cleaning.row_fingerprints(spark, messy_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_only_hot_fingerprints_are_split_into_bands(spark, configure):
    configure(
        {
            skew.HOT_ROWS_SETTING: 50,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        {"row_seq": n * BAND_SIZE // 20, "player_id": n if n % 5 else 0}
        for n in range(1_000)
    ]
    hashed_df = create_fingerprinted_df(spark, rows)
    assert (
        200
        <= hashed_df.filter(skew.hot_key_condition(hashed_df, "fingerprint")).count()
        < 210
    )
    numbered_df = dedup.number_duplicates(hashed_df).withColumn(
        "task", spark_partition_id()
    )
    duplicates = values(
        numbered_df.filter("copy_no > 1"), "copy_no", "task", order="row_seq"
    )
    assert [copy_no for copy_no, _ in duplicates] == list(range(2, 201))
    assert max(Counter(partition_id for _, partition_id in duplicates).values()) < 100


@pytest.mark.parametrize("hot_rows", [100, 4, 0])
def test_edge_case_numbering_is_independent_of_hot_key_threshold(
    spark, configure, hot_rows
):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    rows = [{"row_seq": n} for n in (None, -BAND_SIZE, 1, 1, 3 * BAND_SIZE)]
    rows += [
        {"row_seq": 2, "tournament_id": 7},
        {"row_seq": 2 * BAND_SIZE, "game_id": 7},
    ]
    rows += [{"row_seq": BAND_SIZE, "tournament_id": 7, "game_name": ""}]
    expected_null_rows = [
        (None, 1),
        (-BAND_SIZE, 2),
        (1, 3),
        (1, 4),
        (3 * BAND_SIZE, 5),
    ]
    actual = values(
        dedup.number_duplicates(create_fingerprinted_df(spark, rows)),
        "row_seq",
        "copy_no",
    )
    assert Counter(actual) == Counter(
        [*expected_null_rows, (2, 1), (2 * BAND_SIZE, 2), (BAND_SIZE, 1)]
    )
    assert dedup.number_duplicates(create_fingerprinted_df(spark, [])).isEmpty()
