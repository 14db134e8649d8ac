"""Data quality checks. Parquet does not enforce constraints, so each check returns its violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, when

from prizeledger.functions.money import zero_if_null, total
from prizeledger.operators.skew import join_on
from prizeledger.sources.tables import checkpoint_to_storage


class ConstraintError(RuntimeError):
    """Raised when a table violates a constraint that downstream steps rely on."""


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending each one's label as ``label_col``."""
    labeled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels("table_name", counts)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of a staged table in load order."""
    return df.orderBy("row_seq").limit(n)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    return _count_by_key(df, keys).filter(col("row_count") > 1)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate primary key values as ``key_value`` and ``row_count``."""
    violations = _count_by_key(df, [key]).filter(isnull(key) | (col("row_count") > 1))
    return violations.withColumnRenamed(key, "key_value")


def tally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per key combination, checkpointed so checks share one scan."""
    return checkpoint_to_storage(_count_by_key(df, keys))


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, count_col: str | None = None
) -> DataFrame:
    """Return non-null child keys missing from the parent as ``key_value`` and ``row_count``.

    If ``child`` is pre-aggregated by ``tally``, pass its count column as ``count_col``.
    """
    child_key_counts = _count_by_key(child.filter(isnotnull(key)), [key], count_col)
    orphaned_keys = child_key_counts.join(
        parent.select(key).distinct(), key, "left_anti"
    )
    return orphaned_keys.withColumnRenamed(key, "key_value")


def key_violations(
    tournaments: DataFrame,
    games: DataFrame,
    payouts: DataFrame,
    count_col: str | None = None,
) -> DataFrame:
    """Return all primary and foreign key violations in the staged tables, by ``check_name``.

    If ``payouts`` is pre-aggregated by ``tally``, pass its count column as ``count_col``.
    """
    checks = {
        "tournaments_pk": check_primary_key(tournaments, "tournament_id"),
        "games_pk": check_primary_key(games, "game_id"),
        "tournaments_game_fk": check_foreign_key(tournaments, games, "game_id"),
        "payouts_game_fk": check_foreign_key(payouts, games, "game_id", count_col),
        "payouts_tournament_fk": check_foreign_key(
            payouts, tournaments, "tournament_id", count_col
        ),
    }
    return union_with_labels("check_name", checks)


def require_no_violations(violations: DataFrame, constraint: str) -> None:
    """Raise ``ConstraintError`` if there are any violations, listing the most frequent ones."""
    examples = [row.asDict() for row in violations.orderBy(desc("row_count")).take(3)]
    if examples:
        raise ConstraintError(f"{constraint} is violated, for example by {examples}")


def bad_dates(tournaments: DataFrame) -> DataFrame:
    """Return tournaments whose end date is null or before the start date, labeled by ``problem``."""
    problem = when(isnull("end_date"), "missing_end").when(
        col("end_date") < col("start_date"), "end_before_start"
    )
    output_cols = [
        "row_seq",
        "tournament_id",
        "tournament_name",
        "start_date",
        "end_date",
    ]
    return tournaments.select(*output_cols, problem.alias("problem")).filter(
        isnotnull("problem")
    )


def negative_prizes(payouts: DataFrame) -> DataFrame:
    """Return negative payouts, each with the sum of its tournament's positive payouts."""
    prize = col("prize_usd")
    output_cols = ["row_seq", "tournament_id", "game_id", "player_id", "prize_usd"]
    positive_totals = (
        payouts.filter(prize > 0)
        .groupBy("tournament_id")
        .agg(total().alias("positive"))
    )
    negative_payouts = join_on(
        payouts.filter(prize < 0), positive_totals, ["tournament_id"], "left"
    )
    positive_usd = when(isnotnull("tournament_id"), zero_if_null("positive"))
    return negative_payouts.select(
        *output_cols, positive_usd.alias("tournament_positive_usd")
    )


def _count_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    row_count = F.sum(count_col) if count_col else count("*")
    return df.groupBy(*keys).agg(row_count.alias("row_count"))
