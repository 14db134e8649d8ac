"""Cluster tournaments into tiers with k-means on total prize, payout count and country count."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    desc,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from prizeledger.functions.codes import count_known_countries
from prizeledger.functions.money import total
from prizeledger.models.features import SEED, feature_vector
from prizeledger.sources.tables import checkpoint_to_storage

_FEATURE_COLUMNS = ("prize_usd", "payouts", "countries")


def assign_tournament_tiers(fact: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Assign a ``tier`` to tournaments with a positive prize total; tier 1 has the largest totals."""
    tournaments = checkpoint_to_storage(
        fact.groupBy("tournament_id")
        .agg(
            total().alias("prize_usd"),
            count("*").alias("payouts"),
            count_known_countries().alias("countries"),
        )
        .filter(col("prize_usd") > 0)
    )
    if tournaments.isEmpty():
        return tournaments.withColumn("tier", lit(1))

    points = tournaments.withColumn(
        "features", feature_vector(_standardize_log_features(tournaments))
    )
    # Centroid initialization depends on row order, so sort for reproducible results.
    num_partitions = fact.sparkSession.sparkContext.defaultParallelism
    sorted_points = points.repartition(
        num_partitions, "tournament_id"
    ).sortWithinPartitions("tournament_id")
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_tiers, maxIter=100, tol=0.005, seed=SEED, solver="row")
    clustered = k_means.fit(sorted_points).transform(points)

    cluster_means = clustered.groupBy("prediction").agg(
        avg(log1p("prize_usd")).alias("purse")
    )
    ranked_clusters = [
        cluster
        for cluster, _ in cluster_means.orderBy(desc("purse"), "prediction").take(
            num_tiers
        )
    ]
    tier = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return clustered.select(*tournaments.columns, tier.alias("tier"))


def _standardize_log_features(tournaments: DataFrame) -> list[Column]:
    """Scale ln(1 + x) of each feature to mean 0 and variance 1; constant features become 0."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = tournaments.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
