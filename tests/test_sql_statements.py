"""Check that every job with a reference SQL statement matches DuckDB's result for it."""

from concurrent.futures import Future
from functools import partial

import pytest
from pyspark.sql import SparkSession

from prizeledger.catalog import get_all_jobs
from prizeledger.operators.skew import HOT_ROWS_SETTING
from prizeledger.plans import analysis, measures, quality, refresh, reports, trends
from tests.comparison import assert_matches_sql, run_checks_concurrently, get_job_sql

JOBS_WITH_SQL = {name: job for name, job in get_all_jobs().items() if get_job_sql(job)}
READ_ONLY_MODULES = {
    module.__name__ for module in (analysis, measures, quality, reports, trends)
}


def check(spark, name: str, data_dir: str, tables_dir: str | None = None) -> None:
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), get_job_sql(job), tables_dir or data_dir)


@pytest.fixture(scope="module")
def messy_checks(request, messy_dir) -> dict[str, Future]:
    return run_checks_concurrently(
        request, "messy_checks", partial(check, data_dir=messy_dir)
    )


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir, tmp_path_factory) -> dict[str, Future]:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    refresh.warehouse_rebuild(
        spark, sample_dir, out_dir=str(warehouse_dir), source="tables"
    )
    for name in ("recon_reviews.parquet", "country_regions.parquet"):
        (warehouse_dir / name).symlink_to(f"{sample_dir}/{name}")

    def check_job(session: SparkSession, name: str) -> None:
        is_read_only = JOBS_WITH_SQL[name].__module__ in READ_ONLY_MODULES
        check(
            session,
            name,
            str(warehouse_dir) if is_read_only else sample_dir,
            sample_dir,
        )

    return run_checks_concurrently(request, "sample_checks", check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_messy_tables(messy_checks, name):
    messy_checks[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables_and_stored_warehouse(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "dedup_payouts",
        "clean_payouts",
        "prize_reconciliation",
        "cleaning_waterfall",
        "unknown_slot_loss",
        "correction_impact",
        "core_measures_cube",
        "game_scorecard",
    ],
)
def test_matches_sql_with_skewed_tournaments(spark, messy_dir, configure, name):
    configure({HOT_ROWS_SETTING: 40})
    check(spark, name, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "load_staging",
        "dedup_payouts",
        "report_refresh",
        "build_star_schema",
        "recon_summary",
        "cleaning_waterfall",
        "market_snapshot",
        "duplicate_listing_groups",
        "stream_team_shares",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)
