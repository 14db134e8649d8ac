"""Estimate a tournament's prize pool from its listing, using ridge regression on the log pool."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    date_diff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    month,
    percentile_approx,
    regexp_extract_all,
    stddev_pop,
    when,
    year,
)

from prizeledger.functions.codes import parse_team_flag, venue_kind
from prizeledger.models.features import holdout_split
from prizeledger.sources.tables import checkpoint_to_storage

_ITERATIONS = 50

# The ridge penalty, expressed as a pseudo-count of average listings per term.
_PRIOR_LISTINGS = 1.0

# A published pool ranges from one cent to the maximum value of its column type.
_LOG_POOL_RANGE = (math.log(0.01), math.log(1e12))


def estimate_pools(listings: DataFrame, num_features: int = 2**17) -> DataFrame:
    """Return ``predicted_usd`` for every listing, trained on the 'train' split's published pools.

    All terms are used, however rare. They are hashed into ``num_features`` buckets, so no
    vocabulary needs to be stored.
    """
    is_published = col("total_usd_prize") > 0
    split = when(is_published, holdout_split()).otherwise("unpublished")
    tokenized = checkpoint_to_storage(
        listings.select(
            "tournament_id",
            split.alias("split"),
            "total_usd_prize",
            _extract_terms().alias("terms"),
        )
    )
    train = tokenized.filter(col("split") == "train").withColumn(
        "label", log("total_usd_prize")
    )
    train_count, label_stddev = train.agg(count("*"), stddev_pop("label")).first()
    if train_count == 0:
        return tokenized.drop("terms").withColumn(
            "predicted_usd", lit(None).cast("double")
        )

    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    ridge = LinearRegression(
        # Spark divides the penalty by the standard deviation of the labels.
        regParam=_PRIOR_LISTINGS * label_stddev / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=_ITERATIONS,
        tol=1e-4,
    )
    model = ridge.fit(encoder.transform(train))
    lower_bound, upper_bound = map(lit, _LOG_POOL_RANGE)
    estimate = exp(least(greatest("prediction", lower_bound), upper_bound))
    return model.transform(encoder.transform(tokenized)).select(
        "tournament_id", "split", "total_usd_prize", estimate.alias("predicted_usd")
    )


def holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the test mean absolute log error and a training-median baseline."""
    log_pool = log("total_usd_prize")
    median = estimates.filter(col("split") == "train").agg(
        percentile_approx(log_pool, 0.5)
    )
    test = estimates.filter(col("split") == "test").withColumn(
        "log_median", median.scalar()
    )
    return test.agg(
        count("*").alias("test_rows"),
        avg(F.abs(log("predicted_usd") - log_pool)).alias("log_error"),
        avg(F.abs(col("log_median") - log_pool)).alias("baseline_log_error"),
    )


def _extract_terms() -> Column:
    """Tokenize the tournament name and add terms for the game, format, venue and timing."""
    attributes = {
        "game": col("game_id"),
        "team": parse_team_flag(),
        "venue": venue_kind(),
        "length": floor(log2(date_diff("end_date", "start_date") + 1)),
        "year": year("end_date"),
        "month": month("end_date"),
    }
    attribute_terms = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in attributes.items()
    ]
    name = lower(coalesce("tournament_name", lit("")))
    return array_union(
        array(*attribute_terms), regexp_extract_all(name, lit(r"[\p{L}\p{M}]+"), 0)
    )
