"""Tests for the physical plans and hot-key handling that keep jobs fast on large, skewed data."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, floor, lit, spark_partition_id

from prizeledger.catalog import get_all_jobs
from prizeledger.operators import allocation, corrections, dedup, ordering, skew, views
from prizeledger.operators.quality import ConstraintError
from prizeledger.plans import cleaning, staging
from prizeledger.plans.model import read_fact, read_staged
from prizeledger.sources import tables
from prizeledger.sources.tables import checkpoint_to_storage
from tests.tables import table, values, write_input_tables


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_clean_fact_scans_and_shuffles_payouts_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_final_plan(read_fact(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, 8\)", plan)
        == ["tournament_id"] * 2
    )
    assert plan.count("Exchange") == 2


def test_hot_tournament_is_not_shuffled_by_tournament_id(spark, sample_dir, configure):
    configure(
        {skew.HOT_ROWS_SETTING: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    plan = get_final_plan(views.game_country(read_fact(spark, sample_dir)))
    assert plan.count("BroadcastHashJoin") == 1
    assert "coalesce(tournament_id" not in "".join(
        re.findall("Exchange hashpartitioning.*", plan)
    )
    assert len(re.findall(r"- Exchange hashpartitioning\(.*player_id", plan)) == 2


@pytest.mark.parametrize(
    ("hot_rows", "keep_unnamed"), [(100_000, False), (1_000, True)]
)
def test_counting_rows_per_key_adds_no_shuffle(
    spark, sample_dir, configure, hot_rows, keep_unnamed
):
    configure({skew.HOT_ROWS_SETTING: hot_rows})
    staged = read_staged(spark, sample_dir, "player_results")
    deduplicated = dedup.deduplicate(staged, keep_unnamed).select("row_seq")
    with_counts = dedup.deduplicate_and_count(staged, keep_unnamed).select(
        "row_seq", "key_rows"
    )
    assert get_final_plan(with_counts).count("Exchange") == get_final_plan(
        deduplicated
    ).count("Exchange")
    key_rows = dict(with_counts.collect())
    assert sorted(key_rows) == sorted(row.row_seq for row in deduplicated.collect())
    assert set(key_rows.values()) == ({1, None} if keep_unnamed else {1})


def test_duplicate_key_after_deduplication_fails_job(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(dedup, "_in_one_sort", dedup.dedup_exact)
    with pytest.raises(ConstraintError, match="unique payout key"):
        cleaning.dedup_payouts(spark, messy_dir)


def test_staging_load_scans_valid_files_once(spark, tmp_path, monkeypatch):
    file_names = ("games.csv", "tournaments.csv", "player_results.csv")
    lines = [
        {"file_name": name, "line_no": 2, "line_text": "5,1"} for name in file_names * 2
    ]
    plans, original_write = [], tables._write

    def record_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(tables, "_write", record_and_write)
    report = staging.load_staging(spark, write_input_tables(tmp_path, csv_lines=lines))
    assert values(report, "data_lines", "row_count", order="table_name") == [
        (2, 1),
        (2, 2),
        (2, 1),
    ]
    assert "".join(plans).count("FileScan text") == len(file_names)


def test_stored_fact_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(
        views.game_country(checkpoint_to_storage(read_fact(spark, messy_dir)))
    )
    assert "GreaterThanOrEqual(end_date,2024-09-07)" in plan
    assert "Not(EqualTo(country_code,ZZ))" in plan
    assert "player_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "kpi_overview",
        "game_scorecard",
        "country_pareto",
        "core_measures_cube",
        "player_concentration",
        "row_fingerprints",
        "top_events",
        "recon_triage",
        "audit_sample",
        "investment_screen",
        "publish_analysis_views",
        "momentum_measures_daily",
        "duplicate_listings",
    ],
)
def test_reports_scan_payouts_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, configure, monkeypatch, name
):
    """Count scans in checkpoint plans too, but not the key-column scan for hot tournaments."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans, original_write = [], tables._write

    def record_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_final_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(tables, "_write", record_and_write)
    plans.append(get_final_plan(get_all_jobs()[name](spark, sample_dir)))
    assert "".join(plans).count("player_results.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", "".join(plans))


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one ``key``, and lower AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    return spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_to_aggregate_splits_skewed_partition(skewed, how):
    key_counts = skewed.groupBy("key").count()
    assert "skew=true" in get_final_plan(skew.join_on(skewed, key_counts, ["key"], how))


def test_prize_split_uses_skew_join_for_large_roster(skewed):
    rosters = checkpoint_to_storage(
        skewed.selectExpr(
            "key tournament_id", "key team_id", "id player_id", "'us' country_code"
        )
    )
    teams = rosters.select("tournament_id", "team_id").distinct()
    constant_cols = dict.fromkeys(
        ["teamplay", "prize_usd", "prize", "unknown_player_count"], lit(1)
    )
    results = checkpoint_to_storage(teams.withColumns(constant_cols))
    tournaments = results.select("tournament_id", "teamplay")
    plan = get_final_plan(allocation.split_team_prize(tournaments, results, rosters))
    assert re.search(r"SortMergeJoin\(skew=true\).*team_id", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_affected_tournaments_are_broadcast_only_within_limit(
    skewed, monkeypatch, limit, join
):
    monkeypatch.setattr(corrections, "_MAX_BROADCAST_IDS", limit)
    stored = skewed.withColumnRenamed("key", "tournament_id")
    unaffected = corrections.AffectedTournaments(stored.where("id < 3")).outside(stored)
    assert join in get_final_plan(unaffected)
    assert unaffected.count() == 39_998


def get_key_routing(spark, keys: list) -> dict:
    """Return the branch that ``transform_per_group`` routes each key to."""

    def make_branch(label: str):
        return lambda df: df.groupBy("key").agg(lit(label).alias("way"))

    df = spark.createDataFrame([(key,) for key in keys], "key long")
    return dict(
        skew.transform_per_group(
            df, "key", make_branch("spread"), make_branch("colocated")
        ).collect()
    )


def test_only_hot_keys_are_routed_to_spread_branch(spark, configure):
    configure({skew.HOT_ROWS_SETTING: 2})
    assert get_key_routing(spark, [1, 1, 1, 2, None]) == {
        1: "spread",
        2: "colocated",
        None: "colocated",
    }
    assert get_key_routing(spark, [1, None, None, None]) == {
        1: "colocated",
        None: "spread",
    }


@pytest.mark.parametrize("limit", [2_000_000, 10])
def test_hot_key_routing_is_independent_of_broadcast_limit(
    spark, configure, monkeypatch, limit
):
    configure({skew.HOT_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "_MAX_BROADCAST_KEYS", limit)
    hot_keys = [None, *range(1_001)]
    assert get_key_routing(spark, [*hot_keys, *hot_keys, -1]) == dict.fromkeys(
        hot_keys, "spread"
    ) | {-1: "colocated"}


def test_large_unknown_player_count_is_expanded_across_partitions(spark):
    results = table(
        spark, "team_results", [{"prize_usd": 1, "unknown_player_count": 2_000_000}]
    )
    shares = allocation.team_shares(results, table(spark, "team_rosters", []))
    partition_counts = (
        allocation.expand_unknown_slots(shares).groupBy(spark_partition_id()).count()
    )
    sizes = values(partition_counts, "count")
    assert sum(sizes) == 2_000_000 and max(sizes) < 500_000


def test_large_month_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    payouts = skewed.withColumn("end_date", expr("if(id < 10, null, date'2025-03-09')"))
    assert tables.materialize_by_month(payouts, str(tmp_path), "fact").count() == 60_000
    assert len(list(tmp_path.glob("fact/end_month=2025-03-01/part-*"))) >= 4
    assert len(list(tmp_path.glob("fact/end_month=__HIVE*/part-*"))) == 1


def test_global_ranks_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5_000).withColumn("score", expr("if(id % 3 = 0, 7, id % 50)"))
    ranked = ordering.rank_all_rows(df, [desc("score"), "id"])
    expected = sorted(range(5_000), key=lambda n: (-7 if n % 3 == 0 else -(n % 50), n))
    assert values(ranked, "place", "id") == list(enumerate(expected, start=1))


def test_running_sums_carry_over_between_buckets(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), n, rng.randrange(-9, 10))
        for n in rng.sample(range(900), 300)
    ]
    df = spark.createDataFrame(rows, "group string, n int, value int")
    bucket = floor(col("n") / 20)
    with_sums = ordering.with_running_sums(
        df, "group", "n", bucket, {"so_far": col("value")}
    )
    for group in "ab":
        expected = list(
            accumulate(value for name, _, value in sorted(rows) if name == group)
        )
        assert (
            values(with_sums.where(col("group") == group), "so_far", order="n")
            == expected
        )
