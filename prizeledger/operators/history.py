"""Payout version history (SCD Type 2), for auditing corrections and point-in-time queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from prizeledger.operators import dedup
from prizeledger.operators.cleaning import normalize_payouts
from prizeledger.operators.corrections import RESTATED_VALUES
from prizeledger.operators.skew import (
    get_first_row_per_key,
    join_on,
    transform_per_group,
)
from prizeledger.schemas import PAYOUT_KEY
from prizeledger.sizing import shuffled_by

_SNAPSHOT_KEY = ["tournament_id", "pulled_at"]


def payout_history(loaded: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per payout version: a run of consecutive snapshots with unchanged values.

    The loaded rows are a tournament's initial snapshot, with a null timestamp, and each pull is a
    later one. Snapshots are deduplicated and cleaned independently. A ``version`` is valid from its
    first snapshot until the one after its last, which marks it 'restated' or 'removed'. If there is
    no later snapshot, it is 'current'.
    """
    loaded = loaded.dropna(subset="tournament_id")
    pulls = updates.dropna(subset="tournament_id").withColumnRenamed(
        "update_id", "row_seq"
    )
    rows = loaded.withColumn("is_pull", lit(False)).unionByName(
        pulls.withColumn("is_pull", lit(True)), allowMissingColumns=True
    )
    repartition_with_broadcast = partial(_repartition_by_payout, few=True)
    return transform_per_group(
        rows,
        "tournament_id",
        _repartition_by_payout,
        _repartition_by_tournament,
        repartition_with_broadcast,
    )


def get_payouts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions in a ``payout_history`` that were valid at ``as_of``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def _repartition_by_tournament(rows: DataFrame) -> DataFrame:
    """Build the history by co-partitioning the pulls with the deduplicated loaded rows.

    This avoids shuffling the loaded rows a second time.
    """
    loaded = rows.filter(~col("is_pull"))
    pulls = rows.filter("is_pull")
    initial_intervals = dedup.deduplicate(loaded).join(
        _get_first_pull_times(pulls), "tournament_id", "left"
    )
    # Match the loaded rows' partition count: a union preserves partitioning only if both sides agree.
    pull_intervals = shuffled_by(
        _build_pull_intervals(pulls), "tournament_id", at_most=loaded.count()
    )
    return _collapse_unchanged_versions(initial_intervals.unionByName(pull_intervals))


def _repartition_by_payout(rows: DataFrame, few: bool = False) -> DataFrame:
    """Build the history partitioned by payout key, spreading hot tournaments over many tasks."""
    loaded = rows.filter(~col("is_pull"))
    pulls = rows.filter("is_pull")
    first_pull_times = (
        broadcast(_get_first_pull_times(pulls)) if few else _get_first_pull_times(pulls)
    )
    initial_intervals = join_on(
        dedup.deduplicate(loaded), first_pull_times, ["tournament_id"], "left"
    )
    intervals = initial_intervals.unionByName(_build_pull_intervals(pulls))
    return _collapse_unchanged_versions(
        shuffled_by(intervals, *PAYOUT_KEY, at_most=rows.count())
    )


def _get_first_pull_times(pulls: DataFrame) -> DataFrame:
    """Return each tournament's first pull time as ``until``, when its loaded rows expire."""
    return pulls.groupBy("tournament_id").agg(F.min("pulled_at").alias("until"))


def _build_pull_intervals(pulls: DataFrame) -> DataFrame:
    """Deduplicate each pull and add ``until``, the time of the tournament's next pull."""
    deduplicated = get_first_row_per_key(
        dedup.dedup_exact(pulls), [*PAYOUT_KEY, "pulled_at"], dedup.ranking_order()
    )
    next_pulled_at = lead("pulled_at").over(
        Window.partitionBy("tournament_id").orderBy("pulled_at")
    )
    snapshots = (
        pulls.select(_SNAPSHOT_KEY).distinct().withColumn("until", next_pulled_at)
    )
    # Use a sort-merge join because snapshots grow with the feed. A broadcast join would also let
    # one task hold the buffers of both deduplication passes at once.
    return join_on(deduplicated, snapshots.hint("merge"), _SNAPSHOT_KEY)


def _collapse_unchanged_versions(intervals: DataFrame) -> DataFrame:
    """Collapse each run of consecutive unchanged rows into its last row, using a single sort."""
    window = Window.partitionBy(*PAYOUT_KEY).orderBy("pulled_at")
    tracked_values = struct(*RESTATED_VALUES)
    next_pulled_at = lead("pulled_at").over(window)
    is_contiguous = lag("until").over(window) == col("pulled_at")
    is_version_start = ~coalesce(
        is_contiguous & (lag(tracked_values).over(window) == tracked_values), lit(False)
    )
    is_version_end = (next_pulled_at != col("until")) | ~tracked_values.eqNullSafe(
        lead(tracked_values).over(window)
    )
    status = (
        when(isnull("until"), "current")
        .when(next_pulled_at == col("until"), "restated")
        .otherwise("removed")
    )
    return (
        normalize_payouts(intervals)
        .withColumns(
            {"opens": is_version_start, "closes": is_version_end, "status": status}
        )
        .select(
            *PAYOUT_KEY,
            count_if("opens").over(window).cast("int").alias("version"),
            *RESTATED_VALUES,
            F.max(when(col("opens"), col("pulled_at")))
            .over(window)
            .alias("valid_from"),
            col("until").alias("valid_to"),
            "status",
            "closes",
        )
        .filter("closes")
        .drop("closes")
    )
