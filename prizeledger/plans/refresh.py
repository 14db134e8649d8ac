"""Scheduled multi-stage jobs that can be safely rerun after an interruption."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import date
from decimal import Decimal
from functools import cached_property, partial
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from prizeledger.defaults import AS_OF, TOLERANCE, TRAILING_DAYS
from prizeledger.functions.money import total
from prizeledger.functions.periods import month_start
from prizeledger.operators import (
    cleaning,
    corrections,
    dedup,
    quality,
    reconcile,
    reports,
    star,
    views,
)
from prizeledger.operators.loading import FILE_SPECS
from prizeledger.operators.skew import join_on
from prizeledger.plans.analysis import ANALYSIS_VIEWS, publish_views
from prizeledger.plans.cleaning import write_deduplicated
from prizeledger.plans.ingest import ingest_player_payouts
from prizeledger.plans.model import (
    CLEAN_FACT,
    DEDUP_TABLE,
    PAYOUT_FACT,
    PULLS_TABLE,
    RECON_TABLE,
    RECON_VIEW,
    REVIEW_QUEUE,
    Model,
    Settings,
    Warehouse,
    open_model,
)
from prizeledger.plans.staging import CsvSource, load_staging
from prizeledger.plans.warehouse import write_star
from prizeledger.schemas import COUNT, END_MONTH, MONEY_SUM
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.patches import Patches
from prizeledger.sources.progress import (
    can_resume,
    compute_input_fingerprint,
    is_unfinished,
    run_stages,
)
from prizeledger.sources.tables import (
    checkpoint_to_storage,
    run_concurrently,
    materialize,
    materialize_all,
    materialize_by_month,
    read_table,
    register_views,
)

log = logging.getLogger(__name__)

Source = Literal[CsvSource, "tables"]

STAR_TABLES = ("dim_game", "dim_country", "dim_date", "fact_tournament", PAYOUT_FACT)
PUBLISHED_NAMES = (*STAR_TABLES, RECON_VIEW, CLEAN_FACT, *ANALYSIS_VIEWS)

# The control total of a table or view is the sum of the first of these columns in its schema.
_CONTROL_COLUMNS = ("prize_usd", "total_usd_prize", "prize_players", "prize_p1")


@dataclass(frozen=True)
class _DimensionValues:
    """Distinct countries and end dates of the stored payouts, kept as small patchable tables.

    An update feed can only remove a country or date from the tournaments it contains. All other
    tournaments are collapsed under a null ID, which no patch replaces.
    """

    countries: DataFrame
    days: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, updates: DataFrame) -> Self:
        updated_ids = checkpoint_to_storage(
            updates.select("tournament_id").dropna().distinct()
        )

        def get_distinct_values(payouts: DataFrame, column: str) -> DataFrame:
            stored_df = payouts.select(col("tournament_id").alias("stored_id"), column)
            joined_df = stored_df.join(
                updated_ids, col("stored_id") == col("tournament_id"), "left"
            )
            return checkpoint_to_storage(
                joined_df.select("tournament_id", column).distinct()
            )

        return cls(
            countries=get_distinct_values(warehouse.payouts(), "country_code"),
            days=get_distinct_values(warehouse.staged("player_results"), "end_date"),
        )


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: Source = "archive",
    updates_dir: str | None = None,
    as_of: date = AS_OF,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from CSV files, publish its views and return the game scorecard.

    ``source`` takes the same values as in ``load_staging``, or 'tables' to start from the staged
    Parquet tables. If ``updates_dir`` is set, the latest pulls in its ``result_updates`` replace
    the loaded payouts. Pulls applied to an earlier build in ``out_dir`` do not carry over. Any job
    can then use ``out_dir`` as its ``data_dir`` and will inherit the warehouse's settings.
    """
    folder = resolve_output_folder(spark, out_dir, "warehouse")
    settings = Settings(as_of, tolerance, keep_unnamed)
    pipeline = _RebuildPipeline(spark, data_dir, folder, source, settings, updates_dir)
    run_stages(spark, folder, pipeline.run_key(), pipeline.stages())
    warehouse = register_warehouse_views(pipeline.warehouse)
    scorecard = reports.game_scorecard(warehouse.fact(), as_of)
    return views.add_game_name(scorecard, warehouse.staged("games"))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
    games: str = "",
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Build CSVs, warehouse and reports from stored API responses; return market size per game."""
    folder = resolve_output_folder(spark, out_dir, "refresh")
    exports_dir = f"{folder}/exports"
    settings = Settings(as_of, tolerance, keep_unnamed)
    ingest = partial(ingest_player_payouts, as_of=as_of, days=days, games=games)
    pipeline = _RebuildPipeline(spark, exports_dir, folder, "records", settings)
    stages = {
        "ingest": partial(ingest, spark, data_dir, out_dir=exports_dir),
        **pipeline.stages(),
        "report": lambda: write_reports(pipeline.warehouse, f"{folder}/reports"),
    }
    response_paths = [
        f"{data_dir}/{name}.parquet" for name in ("api_responses", "game_responses")
    ]
    run_key = [
        compute_input_fingerprint(spark, *response_paths),
        days,
        games,
        *astuple(settings),
    ]
    run_stages(spark, folder, run_key, stages)
    warehouse = register_warehouse_views(pipeline.warehouse)
    return (
        views.filter_trailing_window(warehouse.fact(), as_of, days)
        .groupBy("game_id")
        .agg(
            count("*").alias("payouts"),
            count_distinct("tournament_id").alias("tourneys"),
            total().alias("prize_usd"),
        )
    )


def warehouse_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    updates_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally apply late-arriving pulls to a warehouse and return its monthly metrics.

    The warehouse is either ``data_dir`` itself or in ``out_dir``, where it is first built from the
    staged tables if needed. Pulls are read from ``result_updates`` in ``updates_dir`` or
    ``data_dir`` and committed in ``batches`` batches, each writing only its own tournaments.
    Applying a pull is idempotent, so the job can be rerun after an interruption.
    """
    warehouse = _open_or_build_warehouse(spark, data_dir, out_dir)
    updates = read_table(spark, updates_dir or data_dir, "result_updates")
    batch_id_expr = pmod(xxhash64("tournament_id", "pulled_at"), lit(batches))
    dim_values = _DimensionValues.of(warehouse, updates)
    for batch_id in range(batches):
        warehouse = apply_update_batch(
            warehouse, updates.filter(batch_id_expr == batch_id), dim_values
        )
    return _compute_monthly_metrics(register_warehouse_views(warehouse))


def publish_warehouse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Register a warehouse's tables and views by name and return control totals for each.

    The warehouse is either ``data_dir`` itself or in ``out_dir``, where it is first built from the
    staged tables if needed. The names are session-scoped, so rerun this job in each new session.
    """
    register_warehouse_views(_open_or_build_warehouse(spark, data_dir, out_dir))
    games = spark.table("dim_game").select("game_id", lit(True).alias("has_game"))

    def compute_control_totals(df: DataFrame) -> DataFrame:
        sum_exprs = [total(name) for name in _CONTROL_COLUMNS if name in df.columns]
        has_game_id = "game_id" in df.columns
        return (df.join(games, "game_id", "left") if has_game_id else df).agg(
            count("*").alias("row_count"),
            (sum_exprs[0] if sum_exprs else lit(None).cast(MONEY_SUM)).alias(
                "control_usd"
            ),
            (count("has_game") if has_game_id else lit(None).cast(COUNT)).alias(
                "rows_with_game"
            ),
        )

    control_totals = {
        name: compute_control_totals(spark.table(name)) for name in PUBLISHED_NAMES
    }
    return quality.union_with_labels("object_name", control_totals)


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the six report tables and return each written table's row count and control total."""
    out_dir = resolve_output_folder(spark, out_dir, "reports")
    tables = write_reports(open_model(spark, data_dir), out_dir, as_of)
    control_exprs = {
        "dim_date": lit(None).cast(MONEY_SUM),
        "kpi_overview": total("total_prize", where=col("scope") == "game"),
        "game_scorecard": total(),
        "country_prize_map": total(),
        "country_pareto": total(where=col("scope") == "all"),
        "recon_triage": total("prize_players"),
    }
    control_totals = {
        name: tables[name].agg(
            count("*").alias("row_count"), control_expr.alias("control_usd")
        )
        for name, control_expr in control_exprs.items()
    }
    return quality.union_with_labels("table_name", control_totals)


def write_reports(
    model: Model, out_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Overwrite the report tables from a single consistent snapshot of the payouts."""
    model = model.for_many_reports()
    fact = model.fact()
    as_of = as_of or model.settings.as_of
    scorecard = reports.game_scorecard(fact, as_of)
    tables = {
        "dim_date": star.dim_date(model.staged("player_results")),
        "kpi_overview": reports.kpi_overview(fact, as_of),
        "game_scorecard": views.add_game_name(scorecard, model.staged("games")),
        "country_prize_map": reports.country_prize_map(fact, as_of),
        "country_pareto": reports.country_pareto(fact),
        "recon_triage": reconcile.recon_triage(model.recon(), model.settings.tolerance),
    }
    return materialize_all(tables, out_dir)


def register_warehouse_views(warehouse: Warehouse) -> Warehouse:
    """Register all ``PUBLISHED_NAMES`` as SQL views and return the warehouse."""
    tables = {
        name: warehouse.table(name).drop(END_MONTH)
        for name in (*STAR_TABLES, CLEAN_FACT)
    }
    register_views({**tables, RECON_VIEW: warehouse.recon()})
    publish_views(warehouse)
    return warehouse


def apply_update_batch(
    warehouse: Warehouse, updates: DataFrame, dim_values: _DimensionValues | None = None
) -> Warehouse:
    """Commit one batch of updates to the warehouse tables and return the updated warehouse.

    Every rule is evaluated per tournament, so restating the affected tournaments is equivalent to
    a rebuild. The country and date dimensions span all tournaments and are rebuilt from
    ``dim_values``, which can be computed once for a whole feed and shared by its batches.
    """
    dim_values = dim_values or _DimensionValues.of(warehouse, updates)
    affected_tournaments, pulls = corrections.resolve_incoming_pulls(
        updates, warehouse.pulls()
    )
    settings = warehouse.settings
    payouts = checkpoint_to_storage(
        dedup.deduplicate(pulls.drop("pulled_at"), settings.keep_unnamed)
    )
    fact = star.fact_player_result(payouts).withColumn(END_MONTH, month_start())
    recon = checkpoint_to_storage(
        reconcile.prize_recon(
            affected_tournaments.inside(warehouse.tournaments()), fact
        )
    )
    unreconciled_df = reconcile.unreconciled(recon, settings.tolerance)
    restated_tables = {
        PULLS_TABLE: pulls,
        DEDUP_TABLE: payouts,
        PAYOUT_FACT: fact,
        RECON_TABLE: recon,
        REVIEW_QUEUE: unreconciled_df,
        CLEAN_FACT: fact.join(unreconciled_df, "tournament_id", "left_anti"),
    }

    def build_dimensions(patches: Patches) -> dict[str, DataFrame]:
        return {
            "dim_country": star.dim_country(
                patches.apply(DEDUP_TABLE, dim_values.countries)
            ),
            "dim_date": star.dim_date(patches.apply(PULLS_TABLE, dim_values.days)),
        }

    return replace(
        warehouse,
        updates=warehouse.updates.commit(pulls, restated_tables, build_dimensions),
    )


def _open_or_build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    source_model = open_model(spark, data_dir)
    if isinstance(source_model, Warehouse) and out_dir in (None, data_dir):
        return source_model
    folder = resolve_output_folder(spark, out_dir, "warehouse")
    pipeline = _RebuildPipeline(spark, data_dir, folder, "tables", Settings())
    should_resume = is_unfinished(spark, folder) and can_resume(
        spark, folder, pipeline.run_key()
    )
    if should_resume or Warehouse.find(spark, folder) is None:
        run_stages(spark, folder, pipeline.run_key(), pipeline.stages())
    return open_model(spark, folder)


def _compute_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    review_queue = warehouse.table(REVIEW_QUEUE).select(
        "tournament_id", lit(True).alias("flagged")
    )
    payout_totals = (
        warehouse.table(PAYOUT_FACT)
        .groupBy(month_start(), "tournament_id")
        .agg(count("*").alias("payouts"), total().alias("prize_usd"))
        .join(review_queue, "tournament_id", "left")
        .groupBy("month_start")
        .agg(
            F.sum("payouts").alias("payouts"),
            total().alias("prize_usd"),
            count("flagged").alias("flagged_tournaments"),
        )
    )
    clean_totals = warehouse.fact().groupBy(month_start())
    clean_totals = clean_totals.agg(
        count("*").alias("clean_rows"), total().alias("clean_prize_usd")
    )
    day_counts = warehouse.table("dim_date").groupBy(month_start("calendar_date"))
    day_counts = day_counts.agg(count("*").alias("calendar_days"))
    return (
        payout_totals.transform(join_on, clean_totals, ["month_start"], "left")
        .transform(join_on, day_counts, ["month_start"], "left")
        .fillna(0, ["clean_rows", "calendar_days"])
        .select(
            *payout_totals.columns[:3],
            *clean_totals.columns[1:],
            "flagged_tournaments",
            "calendar_days",
        )
    )


@dataclass(frozen=True)
class _RebuildPipeline:
    """The stages of a warehouse rebuild. Each reads stored tables and overwrites its own outputs."""

    spark: SparkSession
    data_dir: str
    folder: str
    source: Source
    settings: Settings
    updates_dir: str | None = None

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.find(self.spark, self.folder)

    @cached_property
    def tally(self) -> DataFrame:
        """Row counts of the corrected staged payouts, reused for dim_date, checks and task sizing."""
        staged_payouts = self.warehouse.staged("player_results")
        return quality.tally(staged_payouts, ["tournament_id", "game_id", "end_date"])

    def run_key(self) -> list:
        tables_by_source = {
            "archive": ["csv_lines"],
            "tables": [spec.name for spec in FILE_SPECS],
        }
        input_paths = [
            f"{self.data_dir}/{name}.parquet"
            for name in tables_by_source.get(self.source, [])
        ]
        update_paths = (
            [f"{self.updates_dir}/result_updates.parquet"] if self.updates_dir else []
        )
        fingerprint = compute_input_fingerprint(
            self.spark, *(input_paths or [self.data_dir]), *update_paths
        )
        return [fingerprint, self.source, *astuple(self.settings)]

    def stages(self) -> dict[str, Callable[[], object]]:
        return {
            "begin": partial(Warehouse.begin, self.spark, self.folder, self.settings),
            "load": self.load,
            "correct": self.correct,
            "deduplicate": lambda: write_deduplicated(self.warehouse, self.folder),
            "model": self.model,
            "reconcile": self.reconcile,
        }

    def load(self) -> None:
        spark, folder = self.spark, self.folder
        if self.source == "tables":
            read_source = partial(read_table, spark, self.data_dir)
            staged_tables = {spec.table: read_source(spec.name) for spec in FILE_SPECS}
            load_report = quality.row_counts(materialize_all(staged_tables, folder))
        else:
            load_report = load_staging(
                spark, self.data_dir, out_dir=folder, source=self.source
            )
        log.info(
            "Loaded rows: %s",
            dict(load_report.select("table_name", "row_count").collect()),
        )

    def correct(self) -> None:
        if self.updates_dir:
            updates = read_table(self.spark, self.updates_dir, "result_updates")
            self.warehouse.built_in.commit(
                updates, {PULLS_TABLE: corrections.get_latest_pulls(updates)}
            )

    def model(self) -> None:
        warehouse = self.warehouse
        payout_counts = self.tally
        tournaments = warehouse.staged("tournaments")
        games = warehouse.staged("games")
        auxiliary_tables = {
            "dim_date": star.dim_date(payout_counts),
            "review/bad_dates": quality.bad_dates(tournaments),
            "review/key_violations": quality.key_violations(
                tournaments, games, payout_counts, "row_count"
            ),
        }
        cleaned_tournaments = cleaning.clean_tournaments(tournaments, games)
        payouts = warehouse.payouts()
        run_concurrently(
            self.spark,
            partial(
                write_star,
                cleaned_tournaments,
                games,
                payouts,
                self.folder,
                payout_counts,
                "row_count",
            ),
            partial(materialize_all, auxiliary_tables, self.folder),
        )

    def reconcile(self) -> None:
        warehouse, folder = self.warehouse, self.folder
        payouts = warehouse.table(PAYOUT_FACT)
        recon = reconcile.prize_recon(warehouse.tournaments(), payouts)
        recon = materialize(recon, folder, RECON_TABLE)
        unreconciled_df = reconcile.unreconciled(recon, self.settings.tolerance)
        unreconciled_df = materialize(unreconciled_df, folder, REVIEW_QUEUE)
        clean_payouts, clean_counts = (
            df.join(unreconciled_df, "tournament_id", "left_anti")
            for df in (payouts, self.tally)
        )
        materialize_by_month(
            clean_payouts, folder, CLEAN_FACT, clean_counts, "row_count"
        )
