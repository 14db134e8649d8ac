"""Classify why a tournament's payouts differ from its prize pool, using manual reviews as labels.

Each cause has a distinct effect on the prize structure: appearance fees overpay by whole dollars,
missing brackets drop the lowest prize levels, and import gaps leave a prize level incomplete.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    log2,
    max_by,
    min_by,
    try_divide,
    when,
)

from prizeledger.functions.money import null_if_zero, money_ratio, total
from prizeledger.models.features import SEED, feature_vector, holdout_split
from prizeledger.operators.audits import get_latest_reviewed_causes
from prizeledger.sources.tables import checkpoint_to_storage


def summarize_prize_structure(payouts: DataFrame) -> DataFrame:
    """Summarize each tournament's deduplicated payouts by prize level.

    A prize level (``rung`` in column names) groups all payouts of the same amount.
    """
    amount = col("amount")
    payout_count = col("heads")
    prize_levels = payouts.groupBy("tournament_id", null_if_zero().alias("amount")).agg(
        count("*").alias("heads"), count_if(isnull("player_id")).alias("unnamed")
    )
    return prize_levels.groupBy("tournament_id").agg(
        total(amount * payout_count).alias("paid_usd"),
        count(amount).alias("rungs"),
        F.sum(payout_count).alias("heads"),
        F.sum("unnamed").alias("unnamed"),
        F.sum(when(amount.isNull(), payout_count)).alias("unpaid"),
        F.max(amount).alias("top_usd"),
        max_by(payout_count, amount).alias("top_heads"),
        F.min(amount).alias("last_usd"),
        min_by(payout_count, amount).alias("last_heads"),
    )


def predict_causes(
    payouts: DataFrame, pools: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return a random forest's ``predicted_cause`` for every tournament that can be reconciled.

    The model is trained only on the 'train' ``split`` of the reviewed tournaments.
    """
    split = when(isnull("reviewed_cause"), "unlabelled").otherwise(holdout_split())
    tournaments = checkpoint_to_storage(
        summarize_prize_structure(payouts)
        .join(pools, "tournament_id")
        .filter(isnotnull("paid_usd") & (col("pool_usd") != 0))
        .join(get_latest_reviewed_causes(reviews), "tournament_id", "left")
        .withColumn("split", split)
    ).select(
        "tournament_id", "split", "reviewed_cause", _build_features().alias("features")
    )

    train = tournaments.filter(col("split") == "train")
    indexer = StringIndexer(inputCol="reviewed_cause", outputCol="label").fit(train)
    cause_labels = lit(indexer.labels).cast("array<string>")
    if len(indexer.labels) < 2:
        predictions = tournaments.withColumn("prediction", lit(0))
    else:
        # Bootstrap sampling depends on row order, so sort for reproducible results.
        num_partitions = train.sparkSession.sparkContext.defaultParallelism
        sorted_train = train.repartition(
            num_partitions, "tournament_id"
        ).sortWithinPartitions("tournament_id")
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=SEED
        )
        predictions = classifier.fit(indexer.transform(sorted_train)).transform(
            tournaments
        )
    cause = get(cause_labels, col("prediction").cast("int")).alias("predicted_cause")
    return predictions.select("tournament_id", "split", "reviewed_cause", cause)


def holdout_accuracy(proposals: DataFrame) -> DataFrame:
    """Return one row with the test accuracy and the majority-class baseline accuracy."""
    is_correct = col("predicted_cause") == col("reviewed_cause")
    return (
        proposals.filter(col("split") == "test")
        .groupBy("reviewed_cause")
        .agg(count("*").alias("cases"), count_if(is_correct).alias("hits"))
        .agg(
            F.sum("cases").alias("test_rows"),
            (F.sum("hits") / F.sum("cases")).alias("accuracy"),
            (F.max("cases") / F.sum("cases")).alias("baseline_accuracy"),
        )
    )


def _build_features() -> Column:
    shortfall = col("pool_usd") - col("paid_usd")
    top_level_total = col("top_usd") * col("top_heads")
    bottom_level_total = col("last_usd") * col("last_heads")
    # A complete knockout bracket has 2^n places, half of them at the lowest prize level.
    bracket_depth = log2(col("heads") / col("top_heads"))
    log_prize_slope = try_divide(
        log(money_ratio("top_usd", "last_usd")), col("rungs") - 1
    )
    return feature_vector(
        [
            money_ratio(shortfall, "pool_usd"),
            money_ratio(shortfall, top_level_total),
            money_ratio(shortfall, bottom_level_total),
            money_ratio(top_level_total, "pool_usd"),
            F.abs(shortfall - F.round(shortfall)),
            col("rungs"),
            log_prize_slope,
            F.abs(bracket_depth - F.round(bracket_depth)),
            bracket_depth - col("rungs"),
            col("last_heads") / col("heads"),
            col("unnamed") / col("heads"),
            col("unpaid") / col("heads"),
        ]
    )
