"""Versioned Parquet tables with atomic commits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prizeledger.sources.folders import glob_paths
from prizeledger.sources.tables import materialize, create_empty_df

_VERSION_PREFIX = "v"


def get_version_path(folder: str, version: int) -> str:
    """Return the path of the given version."""
    return f"{folder}/{_VERSION_PREFIX}{version}"


def list_committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the version numbers that have a ``_SUCCESS`` marker, oldest first."""
    markers = glob_paths(spark, f"{folder}/{_VERSION_PREFIX}[0-9]*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix(_VERSION_PREFIX)) for marker in markers
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered Parquet folders, where readers see only committed versions.

    A job that fails mid-write therefore leaves the table unchanged. A version may be a full
    snapshot (see ``latest``) or an increment (see ``read``). Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return list_committed_versions(self.spark, self.folder)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given versions (default: all committed versions)."""
        versions = self.versions() if versions is None else versions
        paths = [get_version_path(self.folder, version) for version in versions]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions()[-1:])

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the DataFrame as the given version (default: the next one) and read it back."""
        version = self.next_version() if version is None else version
        return materialize(df, self.folder, f"{_VERSION_PREFIX}{version}")
