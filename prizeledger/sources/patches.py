"""Merge-on-read patches for stored tables, with write cost proportional to the patch size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from prizeledger.schemas import ID
from prizeledger.sources.folders import mark_committed
from prizeledger.sources.tables import materialize_all
from prizeledger.sources.versions import list_committed_versions, get_version_path

Tables = Mapping[str, DataFrame]

_KEY = "tournament_id"
_TOUCHED = "touched"

# Compaction interval: every Nth patch merges all earlier ones, so a read opens at most N patches.
_FOLD_EVERY = 16


@dataclass(frozen=True)
class Patches:
    """Versioned patches, each replacing the rows of some tournaments across several tables.

    Base tables are never rewritten. Commits are atomic: a patch is visible only once fully written,
    so an interrupted job leaves either the old or the new state. An instance is a snapshot as of
    version ``last`` and does not see later commits. Only one writer at a time is supported.
    """

    spark: SparkSession
    folder: str
    last: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Patches:
        """Open the store at the latest committed version in the folder."""
        return cls(
            spark, folder, max(list_committed_versions(spark, folder), default=0)
        )

    def apply(self, name: str, base_df: DataFrame) -> DataFrame:
        """Replace each patched tournament in ``base_df`` with its latest rows for table ``name``."""
        if not self.last:
            return base_df
        return _exclude_tournaments(base_df, self._touched()).unionByName(
            self._restated(name, base_df.schema)
        )

    def newest(self, name: str, base_df: DataFrame) -> DataFrame:
        """Return the latest snapshot of a small table that every patch rewrites in full."""
        return self._read(self.last, name, base_df.schema) if self.last else base_df

    def commit(
        self,
        batch_df: DataFrame,
        updated_tables: Tables,
        build_snapshots: Callable[[Patches], Tables] | None = None,
    ) -> Patches:
        """Commit a patch for the tournaments in ``batch_df`` and return the updated store.

        ``updated_tables`` holds all rows of those tournaments for each table. ``build_snapshots``
        derives the small, fully rewritten tables from the store state that includes this patch.
        """
        next_store = replace(self, last=self.last + 1)
        affected_ids = batch_df.select(_KEY).dropna().distinct()
        tables = {_TOUCHED: affected_ids, **updated_tables}
        if next_store.last % _FOLD_EVERY == 0:
            tables = {
                name: df.unionByName(
                    _exclude_tournaments(self._restated(name, df.schema), affected_ids)
                )
                for name, df in tables.items()
            }
        folder = get_version_path(self.folder, next_store.last)
        materialize_all(tables, folder)
        if build_snapshots:
            materialize_all(build_snapshots(next_store), folder)
        mark_committed(self.spark, folder)
        return next_store

    def _touched(self) -> DataFrame:
        return self._all(_TOUCHED, StructType([StructField(_KEY, ID)]))

    def _restated(self, name: str, schema: StructType) -> DataFrame:
        latest_versions = (
            self._touched().groupBy(_KEY).agg(F.max("patch").alias("patch"))
        )
        return (
            self._all(name, schema)
            .join(latest_versions, [_KEY, "patch"])
            .select(schema.names)
        )

    def _all(self, name: str, schema: StructType) -> DataFrame:
        active_versions = range(
            max(self.last - self.last % _FOLD_EVERY, 1), self.last + 1
        )
        patch_dfs = (
            self._read(n, name, schema).withColumn("patch", lit(n))
            for n in active_versions
        )
        return reduce(DataFrame.union, patch_dfs)

    def _read(self, version: int, name: str, schema: StructType) -> DataFrame:
        path = f"{get_version_path(self.folder, version)}/{name}"
        return self.spark.read.schema(schema).parquet(path)


def _exclude_tournaments(df: DataFrame, tournaments: DataFrame) -> DataFrame:
    return df.join(tournaments, _KEY, "left_anti").select(df.columns)
