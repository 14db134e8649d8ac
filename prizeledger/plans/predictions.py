"""Model training and inference jobs. Jobs with holdout data log and persist their metrics."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, PERIOD_DAYS
from prizeledger.models import activation, anomalies, causes, forecast, pools, tiers
from prizeledger.operators.reconcile import get_published_prize_pools
from prizeledger.plans.model import open_model, read_fact
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.progress import report_metrics
from prizeledger.sources.tables import materialize, read_table


def mismatch_cause_classifier(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed tournaments and predict the cause of each pool mismatch."""
    model = open_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "recon_reviews")
    published_pools = get_published_prize_pools(model.staged("tournaments"))
    predictions = causes.predict_causes(model.payouts(), published_pools, reviews)
    return _write_and_evaluate(
        predictions, causes.holdout_accuracy, out_dir, "mismatch_causes"
    )


def prize_pool_estimator(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate prize pools from listings alone, to sanity-check events with no published pool."""
    estimates = pools.estimate_pools(open_model(spark, data_dir).listings())
    return _write_and_evaluate(
        estimates, pools.holdout_error, out_dir, "pool_estimates"
    )


def country_activation_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Predict which countries will have payouts for each game, and backtest on the latest period."""
    predictions = activation.forecast_activation(
        read_fact(spark, data_dir), as_of, days
    )
    return _write_and_evaluate(
        predictions,
        activation.backtest_score,
        out_dir,
        "country_activation",
        method=activation.METHOD_DESCRIPTION,
    )


def tournament_tiers(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Cluster tournaments into tiers by total prize money, player count and country count."""
    return tiers.assign_tournament_tiers(read_fact(spark, data_dir), k)


def monthly_prize_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, months: int = 6
) -> DataFrame:
    """Forecast each game's monthly prize money, by default for the next two quarters."""
    return forecast.forecast_monthly_prize(read_fact(spark, data_dir), as_of, months)


def payout_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    review_score: float = anomalies.REVIEW_THRESHOLD,
) -> DataFrame:
    """Score payouts for anomalies within their tournament, team and game, for finance review."""
    return anomalies.score_payouts(read_fact(spark, data_dir), review_score)


def _write_and_evaluate(
    predictions: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    name: str,
    **metadata: str,
) -> DataFrame:
    spark = predictions.sparkSession
    out_dir = resolve_output_folder(spark, out_dir, "predictions")
    materialized_df = materialize(predictions, out_dir, name)
    report_metrics(
        spark, out_dir, name, **score(materialized_df).first().asDict(), **metadata
    )
    return materialized_df
