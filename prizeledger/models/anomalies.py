"""Score payouts for anomalies, even when their tournament's totals reconcile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from prizeledger.operators.skew import join_on
from prizeledger.schemas import PAYOUT_KEY
from prizeledger.sources.tables import checkpoint_to_storage

REVIEW_THRESHOLD = 4.0

# Added to the variance of log amounts so a one-cent difference among equal payouts isn't flagged.
_VARIANCE_FLOOR = 0.25

# Prior weight in pseudo-observations. Tournament statistics are shrunk towards the game's, and game
# statistics towards the global ones. The fewer payouts a group has, the stronger the shrinkage.
_PRIOR_PEERS = 0.25

# Negative payouts should always be reviewed.
_NEGATIVE_PRIZE_SCORE = 10.0

_PRIZE_LEVEL_KEY = ["tournament_id", "game_id", "teamplay", "prize_usd"]


def score_payouts(
    fact: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute an ``anomaly_score`` and main ``reason`` for each clean payout with a non-null prize.

    The score is the maximum of these components, each roughly in standard deviations:

    * ``tournament_score``: deviation of the log amount from the tournament's other payouts;
    * ``game_score``: deviation of the log amount from the game's other payouts;
    * ``team_score``: teammates receive equal shares, so a unique amount in a team event is
      anomalous, and scores higher the more of the event's other payouts share an amount;
    * a fixed high score for negative amounts.

    Equal payouts within a tournament are grouped into one prize level and scored once.
    """
    columns = [*PAYOUT_KEY, "teamplay", "prize_usd"]
    payouts = checkpoint_to_storage(fact.filter(isnotnull("prize_usd")).select(columns))
    prize_levels = checkpoint_to_storage(
        payouts.groupBy(_PRIZE_LEVEL_KEY).agg(count("*").alias("heads"))
    )
    log_prize = log("prize_usd")
    game_moments = _leave_one_out_moments(
        "of_game",
        prior=_leave_one_out_moments(
            "of_market", prior=(log_prize, log_prize * log_prize)
        ),
    )
    components = {
        "tournament": _abs_z_score(
            *_leave_one_out_moments("of_tournament", prior=game_moments)
        ),
        "game": _abs_z_score(*game_moments),
        "team": _singleton_z_score("of_tournament"),
        "negative": when(col("prize_usd") < 0, _NEGATIVE_PRIZE_SCORE).otherwise(0.0),
    }
    score = greatest(*[f"{name}_score" for name in components])
    reason = coalesce(
        *[when(col(f"{name}_score") == score, name) for name in components]
    )
    positive_levels = prize_levels.filter(col("prize_usd") > 0)
    scored_levels = (
        prize_levels.withColumn(
            "of_market", positive_levels.agg(_log_moments()).scalar()
        )
        .transform(_with_moments, positive_levels, "tournament_id", "of_tournament")
        .transform(_with_moments, positive_levels, "game_id", "of_game")
        .select(
            *_PRIZE_LEVEL_KEY,
            *[
                component.alias(f"{name}_score")
                for name, component in components.items()
            ],
        )
        .withColumn("anomaly_score", score)
        .withColumn("needs_review", score >= review_threshold)
        .withColumn("reason", when(col("needs_review"), reason))
        .drop("negative_score")
    )
    return join_on(payouts, scored_levels, _PRIZE_LEVEL_KEY).drop("teamplay")


def _log_moments() -> Column:
    """Aggregate prize levels into log-amount moments, weighted by payout count."""
    payout_count = col("heads")
    log_prize = log("prize_usd")
    return struct(
        F.sum(payout_count).alias("count"),
        F.sum(payout_count * log_prize).alias("sum"),
        F.sum(payout_count * log_prize * log_prize).alias("squares"),
        count_if(payout_count == 1).alias("lone"),
    )


def _with_moments(rows: DataFrame, rungs: DataFrame, key: str, name: str) -> DataFrame:
    return join_on(
        rows, rungs.groupBy(key).agg(_log_moments().alias(name)), [key], "left"
    )


def _leave_one_out_moments(
    name: str, prior: tuple[Column, Column]
) -> tuple[Column, Column]:
    """Return the mean and mean square of a group's log amounts, shrunk towards the prior.

    The current payout is excluded so that an outlier can't mask itself.
    """
    moments = col(name)
    log_prize = log("prize_usd")
    effective_count = moments["count"] - 1 + _PRIOR_PEERS
    mean = (moments["sum"] - log_prize + _PRIOR_PEERS * prior[0]) / effective_count
    return (
        mean,
        (moments["squares"] - log_prize * log_prize + _PRIOR_PEERS * prior[1])
        / effective_count,
    )


def _abs_z_score(mean: Column, mean_square: Column) -> Column:
    stddev = sqrt(mean_square - mean * mean + _VARIANCE_FLOOR)
    return coalesce(F.abs(log("prize_usd") - mean) / stddev, lit(0.0))


def _singleton_z_score(name: str) -> Column:
    """Return the z-score of a unique team payout, given the tournament's rate of unique amounts."""
    moments = col(name)
    is_singleton = (col("teamplay") == 1) & (col("heads") == 1) & (col("prize_usd") > 0)
    odds = try_divide(moments["count"] - moments["lone"], moments["lone"])
    return when(is_singleton, sqrt(odds)).otherwise(0.0)
