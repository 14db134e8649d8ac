"""Source tables for queries, either read from a warehouse or derived on demand.

A query's ``data_dir`` holds either the staged tables alone or the output of a warehouse rebuild.
In a warehouse, deduplication and reconciliation are precomputed, so a report needs only one pruned
scan of the stored fact table. A warehouse persists its settings and applied pulls, so all jobs
see the same state.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, TOLERANCE
from prizeledger.operators import cleaning, dedup, reconcile, star
from prizeledger.schemas import PULL_ROW_SCHEMA, STORED_FACT_SCHEMA, TABLE_SCHEMAS
from prizeledger.sources.folders import (
    is_committed,
    read_control_file,
    write_control_file,
)
from prizeledger.sources.patches import Patches
from prizeledger.sources.progress import is_unfinished
from prizeledger.sources.tables import (
    checkpoint_to_storage,
    create_empty_df,
    read_table,
)

PAYOUT_FACT = "fact_player_result"
CLEAN_FACT = "fact_player_result_clean"
DEDUP_TABLE = "dedup_player_results"
RECON_TABLE = "prize_recon"
RECON_VIEW = "v_prize_recon"
REVIEW_QUEUE = "review/unreconciled"
PULLS_TABLE = "pulls"

# Late-arriving pulls restate the first group of tables per tournament and overwrite the second.
_RESTATED_TABLES = (DEDUP_TABLE, PAYOUT_FACT, CLEAN_FACT, RECON_TABLE, REVIEW_QUEUE)
_OVERWRITTEN_TABLES = ("dim_country", "dim_date")

_SETTINGS_FILE = "_settings.json"


class UnfinishedError(RuntimeError):
    """Raised when a warehouse build is incomplete, so its tables may mix old and new data."""


@dataclass(frozen=True)
class Settings:
    """Parameters for deriving a model, including the as-of date for its views."""

    as_of: date = AS_OF
    tolerance: Decimal = TOLERANCE
    keep_unnamed: bool = False

    def overridden(self, **overrides: object) -> Settings:
        """Return a copy with the overrides applied, ignoring any that are None."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )


@dataclass(frozen=True)
class Model:
    """A data model derived on demand from a folder of staged tables."""

    spark: SparkSession
    folder: str
    settings: Settings

    def loaded(self, name: str) -> DataFrame:
        """Read 'tournaments', 'games' or 'player_results' as originally loaded."""
        return read_table(self.spark, self.folder, name)

    def staged(self, name: str) -> DataFrame:
        """Read a staged table, including any pulls applied since it was loaded."""
        return self.loaded(name)

    def listings(self) -> DataFrame:
        """Return one row per tournament. Text columns may not be cleaned."""
        return cleaning.deduplicate_listings(self.staged("tournaments"))

    def tournaments(self) -> DataFrame:
        """Return one cleaned row per tournament."""
        return cleaning.clean_tournaments(
            self.staged("tournaments"), self.staged("games")
        )

    def payouts(self) -> DataFrame:
        """Return the deduplicated payouts, before cleaning."""
        return dedup.deduplicate(
            self.staged("player_results"), self.settings.keep_unnamed
        )

    def recon(self) -> DataFrame:
        """Reconcile each tournament's prize pool against its payouts."""
        return reconcile.prize_recon(self.tournaments(), self.payouts())

    def fact(self) -> DataFrame:
        """Return the clean payout fact, with the ``end_month`` partition column if it is stored."""
        return reconcile.filter_reconciled(self._judged())

    def for_many_reports(self) -> Model:
        """Return a model for cheap repeated reads of prizes by tournament, game, date and country."""
        columns = ["tournament_id", "game_id", "end_date", "country_code", "prize_usd"]
        flagged_payouts = checkpoint_to_storage(
            self._judged().select(*columns, "unreconciled")
        )
        return _CheckpointedModel(
            self.spark, self.folder, self.settings, flagged_payouts
        )

    def _judged(self) -> DataFrame:
        staged_tables = self.staged("player_results"), self.staged("tournaments")
        settings = self.settings
        return reconcile.flag_unreconciled_payouts(
            *staged_tables, settings.tolerance, settings.keep_unnamed
        )


@dataclass(frozen=True)
class _CheckpointedModel(Model):
    judged: DataFrame

    def recon(self) -> DataFrame:
        return reconcile.prize_recon(self.tournaments(), self.judged)

    def fact(self) -> DataFrame:
        return reconcile.filter_reconciled(self.judged)


@dataclass(frozen=True)
class _WarehouseStagingModel(Model):
    """A model recomputed from a warehouse's staging tables.

    ``built_in`` holds the pulls applied during the rebuild, and ``updates`` holds all later ones.
    """

    built_in: Patches
    updates: Patches

    def loaded(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/stg_{name}"
        )

    def staged(self, name: str) -> DataFrame:
        return (
            self._pulled(self.loaded(name))
            if name == "player_results"
            else self.loaded(name)
        )

    def pulls(self) -> DataFrame:
        """Return the latest applied pull for each tournament that has one."""
        return self._pulled(create_empty_df(self.spark, PULL_ROW_SCHEMA))

    def for_many_reports(self) -> Model:
        return self

    def _pulled(self, df: DataFrame) -> DataFrame:
        return self.updates.apply(PULLS_TABLE, self.built_in.apply(PULLS_TABLE, df))


class Warehouse(_WarehouseStagingModel):
    """A model materialized by a rebuild and patched by later incremental updates."""

    @classmethod
    def begin(cls, spark: SparkSession, folder: str, settings: Settings) -> None:
        """Write the settings for a new build. Pulls applied to earlier builds do not carry over."""
        metadata = {"build": uuid.uuid4().hex, **asdict(settings)}
        write_control_file(
            spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(metadata, default=str)
        )

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Warehouse | None:
        """Return the warehouse in ``folder``, or None if no build was started there."""
        settings_json = read_control_file(spark, f"{folder}/{_SETTINGS_FILE}")
        if settings_json is None:
            return None
        metadata = json.loads(settings_json)
        as_of = date.fromisoformat(metadata["as_of"])
        tolerance = Decimal(str(metadata["tolerance"]))
        patch_dir = f"{folder}/patches/{metadata['build']}"
        patch_stores = [
            Patches.open(spark, f"{patch_dir}/{kind}")
            for kind in ("built_in", "updates")
        ]
        return cls(
            spark,
            folder,
            Settings(as_of, tolerance, metadata["keep_unnamed"]),
            *patch_stores,
        )

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name, with all committed updates applied."""
        reader = self.spark.read
        if name in (PAYOUT_FACT, CLEAN_FACT):
            reader = reader.schema(STORED_FACT_SCHEMA)
        base_df = reader.parquet(f"{self.folder}/{name}")
        if name in _OVERWRITTEN_TABLES:
            return self.updates.newest(name, base_df)
        return (
            self.updates.apply(name, base_df) if name in _RESTATED_TABLES else base_df
        )

    def listings(self) -> DataFrame:
        return self.tournaments()

    def tournaments(self) -> DataFrame:
        return self.table("fact_tournament")

    def payouts(self) -> DataFrame:
        return self.table(DEDUP_TABLE)

    def recon(self) -> DataFrame:
        return self.table(RECON_TABLE)

    def fact(self) -> DataFrame:
        return self.table(CLEAN_FACT)


def open_model(
    spark: SparkSession, data_dir: str, derive: bool = False, **overrides: object
) -> Model:
    """Return the stored model if ``data_dir`` is a warehouse, otherwise a derived model.

    ``overrides`` take precedence over the warehouse's settings or the defaults. If the warehouse
    was built with different settings, the model is recomputed from staging. Jobs that replace
    model tables must always set ``derive`` to avoid reading the tables they overwrite.
    """
    if is_unfinished(spark, data_dir):
        raise UnfinishedError(
            f"The rebuild of {data_dir} has not finished; run it again first."
        )
    warehouse = Warehouse.find(spark, data_dir)
    if warehouse is None:
        if is_committed(spark, f"{data_dir}/{CLEAN_FACT}"):
            raise UnfinishedError(
                f"{data_dir} does not say how it was built; rebuild it first."
            )
        return Model(spark, data_dir, Settings().overridden(**overrides))
    settings = warehouse.settings.overridden(**overrides)
    if derive or settings != warehouse.settings:
        return _WarehouseStagingModel(
            spark, data_dir, settings, warehouse.built_in, warehouse.updates
        )
    return warehouse


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean payout fact table for ``data_dir``."""
    return open_model(spark, data_dir).fact()


def read_selected_payouts(
    spark: SparkSession, data_dir: str, selection: star.Selection
) -> DataFrame:
    """Read the clean payouts that match the slicer selection and add calendar columns."""
    model = open_model(spark, data_dir)
    games = (
        model.staged("games")
        if selection.games
        else create_empty_df(spark, TABLE_SCHEMAS["games"])
    )
    return star.add_calendar_columns(
        star.filter_payouts(model.fact(), games, selection)
    )


def read_staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the three staged tables from ``data_dir``."""
    return open_model(spark, data_dir).staged(name)


def resolve_tolerance(model: Model, override: Decimal | None = None) -> Decimal:
    """Return ``override`` if provided, otherwise the tolerance the model was built with."""
    return model.settings.overridden(tolerance=override).tolerance
