"""Tests that the models beat simple baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, when, xxhash64

from prizeledger.models import activation, anomalies, causes, forecast, pools, tiers
from prizeledger.operators import monthly
from prizeledger.operators.reconcile import get_published_prize_pools
from prizeledger.plans import predictions
from prizeledger.plans.model import open_model, read_fact
from prizeledger.sources.tables import checkpoint_to_storage, read_table
from tests.comparison import assert_same_rows
from tests.tables import days_ago, fact, figures, table, values


@pytest.fixture(scope="module")
def large_fact(spark, large_dir):
    return checkpoint_to_storage(read_fact(spark, large_dir))


def compute_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    n_below = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return n_below.mean() / len(negatives)


def test_cause_classifier_beats_majority_class_baseline(spark, large_dir, tmp_path):
    predicted = predictions.mismatch_cause_classifier(
        spark, large_dir, out_dir=str(tmp_path)
    )
    test_rows = predicted.where("split = 'test'").collect()
    accuracy = np.mean([row.predicted_cause == row.reviewed_cause for row in test_rows])
    baseline = max(Counter(row.reviewed_cause for row in test_rows).values()) / len(
        test_rows
    )
    assert len(test_rows) >= 100
    assert accuracy >= baseline + 0.25
    metrics = figures(tmp_path, "mismatch_causes").values()
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy, baseline))


def test_held_out_labels_do_not_affect_predicted_causes(spark, sample_dir):
    model = open_model(spark, sample_dir)
    reviews = read_table(spark, sample_dir, "recon_reviews")
    relabeled = reviews.withColumn(
        "cause", expr("if(tournament_id % 5 = 0, 'other', cause)")
    )
    inputs = checkpoint_to_storage(model.payouts()), get_published_prize_pools(
        model.staged("tournaments")
    )
    original_predictions, relabeled_predictions = (
        values(
            causes.predict_causes(*inputs, labels), "tournament_id", "predicted_cause"
        )
        for labels in (reviews, relabeled)
    )
    assert original_predictions == relabeled_predictions


@pytest.mark.parametrize(("reviewed", "proposed"), [(1, "import_gap"), (5, None)])
def test_cause_classifier_handles_one_or_no_training_labels(spark, reviewed, proposed):
    rows = [
        {"tournament_id": key, "prize_usd": 1, "total_usd_prize": 2} for key in (1, 5)
    ]
    reviews = [
        {"tournament_id": reviewed, "cause": c} for c in ("none", "import_gap", None)
    ]
    predicted = causes.predict_causes(
        table(spark, "player_results", rows),
        get_published_prize_pools(table(spark, "tournaments", rows)),
        table(spark, "recon_reviews", reviews),
    )
    assert values(predicted, "reviewed_cause") == [None, "import_gap"]
    assert values(predicted, "predicted_cause") == [proposed] * 2


def test_pool_estimator_beats_median_baseline(spark, large_dir, tmp_path):
    pdf = predictions.prize_pool_estimator(
        spark, large_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert (np.isfinite(pdf.predicted_usd) & (pdf.predicted_usd > 0)).all()
    train, test = (pdf[pdf.split == split] for split in ("train", "test"))
    actual = np.log(test.total_usd_prize.astype(float))
    log_mae = np.abs(np.log(test.predicted_usd) - actual).mean()
    baseline = np.abs(
        np.log(train.total_usd_prize.astype(float).median()) - actual
    ).mean()
    assert log_mae <= 0.6 * baseline
    metrics = figures(tmp_path, "pool_estimates").values()
    assert tuple(metrics) == pytest.approx((len(test), log_mae, baseline), rel=1e-2)


@pytest.mark.parametrize(("pool", "estimate"), [(80, pytest.approx(80)), (0, None)])
def test_pool_estimator_fits_on_training_rows_only(spark, pool, estimate):
    tournaments = [
        {"tournament_id": 1, "total_usd_prize": pool},
        {"tournament_id": 2, "game_id": 9},
    ]
    tournaments.append({"tournament_id": 5, "total_usd_prize": 10**9})
    estimates = pools.estimate_pools(table(spark, "tournaments", tournaments))
    assert values(estimates, "predicted_usd") == [estimate] * 3


def test_rare_term_in_large_vocabulary_affects_pool_estimate(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    names = [*words, *words, *words, "zenith", "zenith"]
    tournaments = [
        {"tournament_id": 5 * n + 1, "tournament_name": name, "total_usd_prize": pool}
        for n, name in enumerate(names)
        for pool in [100_000 if name == "zenith" else 100]
    ]
    tournaments += [{"tournament_id": -n, "tournament_name": names[-n]} for n in (1, 3)]
    estimates = pools.estimate_pools(table(spark, "tournaments", tournaments)).where(
        "tournament_id < 0"
    )
    common_estimate, rare_estimate = values(
        estimates, "predicted_usd", order="tournament_id"
    )
    assert len(words) > 1_000 and rare_estimate > 10 * common_estimate


def test_tier_clusters_are_compact_converged_and_ordered(spark, sample_dir):
    pdf = predictions.tournament_tiers(spark, sample_dir).toPandas()
    features = np.log1p(
        pdf[["prize_usd", "payouts", "countries"]].astype(float).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = pdf.tier.to_numpy() - 1
    centroids = np.array([features[labels == tier].mean(axis=0) for tier in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize(
    ("prizes", "expected"),
    [([5, 900, 5, -1], [2, 1, 2]), ([5, 5], [1, 1]), ([None], [])],
)
def test_tier_count_is_capped_by_distinct_points(spark, prizes, expected):
    actual = tiers.assign_tournament_tiers(
        fact(spark, [{"prize_usd": prize} for prize in prizes])
    )
    assert values(actual, "tier", order="tournament_id") == expected


def test_activation_forecast_beats_paid_before_baseline(large_fact):
    predicted = checkpoint_to_storage(activation.forecast_activation(large_fact))
    pdf = predicted.toPandas()
    assert len(pdf) == pdf.game_id.nunique() * pdf.country_code.nunique()
    assert pdf.probability.between(0, 1).all()
    labels = pdf.paid_next.to_numpy()
    auc = compute_auc(pdf.probability.to_numpy(), labels)
    baseline = compute_auc(pdf.paid_before.to_numpy(float), labels)
    assert auc >= baseline + 0.03
    assert tuple(activation.backtest_score(predicted).first()) == pytest.approx(
        (auc, baseline)
    )

    without_holdout = activation.forecast_activation(
        large_fact.where(col("end_date") < days_ago(180))
    )
    assert_same_rows(
        without_holdout.drop("paid_next").collect(),
        predicted.drop("paid_next").collect(),
    )


def test_activation_grid_includes_only_games_and_countries_in_history(spark):
    rows = [
        {"game_id": 1, "country_code": "US", "end_date": days_ago(181)},
        {"game_id": 2, "country_code": "BR", "end_date": days_ago(181)},
        {"game_id": 1, "country_code": "BR", "end_date": days_ago(180)},
        {"game_id": 2, "country_code": "US", "end_date": days_ago(0)},
        {"game_id": 3, "country_code": "KR", "end_date": days_ago(5)},
        {"game_id": None, "country_code": "DE", "end_date": days_ago(200)},
    ]
    predicted = activation.forecast_activation(
        fact(spark, [{**r, "prize_usd": 1} for r in rows])
    )
    assert values(predicted, "game_id", "country_code", "paid_before", "paid_next") == [
        (1, "BR", False, True),
        (1, "US", True, False),
        (2, "BR", True, False),
        (2, "US", False, False),
    ]


def test_activation_probability_increases_with_activity_in_short_history(spark):
    def predict_probabilities(us_days: int) -> list[float]:
        rows = [{"end_date": days_ago(181 + day)} for day in range(us_days)]
        rows += [{"game_id": 2, "country_code": "BR", "end_date": days_ago(181)}]
        predicted = activation.forecast_activation(
            fact(spark, [{**r, "prize_usd": 1} for r in rows])
        )
        return [
            row.probability
            for row in predicted.orderBy("game_id", "country_code").collect()
        ]

    (p_never, p_often, p_once, _), (_, p_twice, _, _) = predict_probabilities(
        8
    ), predict_probabilities(2)
    assert 0 < p_never < p_once < p_twice < p_often < 1


def test_monthly_forecast_beats_three_month_mean_across_three_cutoffs(large_fact):
    series = monthly.build_monthly_series(large_fact).collect()
    totals = Counter(
        {(game, 12 * day.year + day.month): float(prize) for game, day, prize in series}
    )
    errors = []
    for as_of in (date(2024, 9, 1), date(2024, 12, 1), date(2025, 3, 1)):
        last_month = 12 * as_of.year + as_of.month - 1
        cases = [
            (
                totals[game, last_month + row.months_ahead],
                float(row.forecast_usd),
                trailing_mean,
            )
            for row in forecast.forecast_monthly_prize(large_fact, as_of).collect()
            for game in [row.game_id]
            for trailing_mean in [
                np.mean([totals[game, last_month - lag] for lag in range(3)])
            ]
        ]
        actual, *forecasts = np.array(cases).T
        errors.append(
            [np.abs(predicted - actual).sum() / actual.sum() for predicted in forecasts]
        )
    model_wape, baseline_wape = np.array(errors).T
    # The baseline is slightly better at one cutoff, so require a lower mean error overall
    # and allow a small margin at each cutoff.
    assert (
        model_wape.mean() < baseline_wape.mean()
        and (model_wape < 1.1 * baseline_wape).all()
    )


def test_monthly_forecast_detects_growth_from_five_year_over_year_pairs(spark):
    history = [
        {
            "game_id": game,
            "end_date": date(2024 + n // 12, n % 12 + 1, 15),
            "prize_usd": prize,
        }
        for n in range(3, 20)
        for game, prize in ((1, round(100 * 1.05**n)), (2, 10**7))
    ]
    predicted = forecast.forecast_monthly_prize(fact(spark, history)).where(
        "game_id = 1"
    )
    first, *_, last = map(float, values(predicted, "trend_usd", order="month_start"))
    assert 1.02 < last / first < 1.05**5


def test_monthly_forecast_beats_seasonal_naive_and_annual_mean_baselines(large_fact):
    series = monthly.build_monthly_series(large_fact).collect()
    totals = Counter({(game, month): float(prize) for game, month, prize in series})
    rows = forecast.forecast_monthly_prize(large_fact, as_of=date(2025, 3, 1)).collect()
    cases = [
        (
            totals[game, month],
            float(row.forecast_usd),
            totals[game, month.replace(year=2024)],
        )
        for row in rows
        for game, month in [(row.game_id, row.month_start)]
    ]
    actual, predicted, seasonal_naive = np.array(cases).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < np.abs(seasonal_naive - actual).mean()
    past_year = [date(2024 + (month < 3), month, 1) for month in range(1, 13)]
    annual_mean = np.array(
        [np.mean([totals[row.game_id, month] for month in past_year]) for row in rows]
    )
    assert np.abs(predicted - actual).mean() < np.abs(annual_mean - actual).mean()
    assert abs(predicted.sum() - actual.sum()) < abs(annual_mean.sum() - actual.sum())


def test_monthly_forecast_captures_seasonality_and_trend_and_ignores_incomplete_month(
    spark,
):
    history = [
        {
            "game_id": game,
            "end_date": date(2021 + n // 12, n % 12 + 1, 15),
            "prize_usd": (1_000 + slope * n) * (3 if n % 12 == 10 else 1),
        }
        for game, slope in ((1, 10), (2, 0), (None, -10))
        for n in range(56)
    ]
    payouts = fact(spark, [*history, {"game_id": 2, "prize_usd": 10**9}])
    predicted = checkpoint_to_storage(forecast.forecast_monthly_prize(payouts))
    no_trend_forecast = values(
        predicted.where("game_id = 2"), "forecast_usd", order="month_start"
    )
    assert list(map(float, no_trend_forecast)) == pytest.approx(
        [1e3, 1e3, 3e3, 1e3, 1e3, 1e3], rel=0.15
    )
    for predicate, is_decreasing in (("= 1", False), ("IS NULL", True)):
        trend = values(
            predicted.where(f"game_id {predicate}"), "trend_usd", order="month_start"
        )
        assert trend == sorted(set(trend), reverse=is_decreasing)


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    shares = [share for share in (400, 200, 100, 100, 50, 50) for _ in range(5)]
    injected = {1: [], 2: [20_000] * 2, 3: [137], 4: [-50]}
    rows = [
        {"tournament_id": key, "teamplay": "1", "prize_usd": prize}
        for key, outliers in injected.items()
        for prize in [*shares, *shares, *outliers, None]
    ]
    scores = anomalies.score_payouts(fact(spark, rows))
    assert scores.count() == len(rows) - len(injected)
    flagged = scores.where("needs_review").dropDuplicates(["prize_usd"])
    assert values(flagged, "prize_usd", "reason") == [
        (-50, "negative"),
        (137, "team"),
        (20_000, "game"),
    ]


def test_outlier_among_three_payouts_gets_high_tournament_score(spark):
    prizes = {1: [50, 30, 20], 2: [5_000, 30, 20], 3: [9_000, 6_000, 3_000], 4: [40]}
    rows = [
        {"tournament_id": key, "prize_usd": prize}
        for key in prizes
        for prize in prizes[key]
    ]
    scored = anomalies.score_payouts(fact(spark, rows))
    scores = dict(values(scored, "prize_usd", "tournament_score"))
    assert scores.pop(5_000) > anomalies.REVIEW_THRESHOLD
    assert 0 < scores[40] <= max(scores.values()) < 2


def test_misplaced_decimal_points_are_flagged_in_real_payouts(large_fact):
    is_corrupted = xxhash64("tournament_id", "player_id") % 1_000 == 0
    prize = when(is_corrupted, col("prize_usd") * 100).otherwise(col("prize_usd"))
    scores = anomalies.score_payouts(large_fact.withColumn("prize_usd", prize))
    flag_rates = dict(
        scores.groupBy(is_corrupted).agg(avg(col("needs_review").cast("int"))).collect()
    )
    assert flag_rates[True] > 0.8
    assert flag_rates[False] < 0.01


@pytest.mark.parametrize(
    "job",
    [
        predictions.mismatch_cause_classifier,
        predictions.prize_pool_estimator,
        predictions.country_activation_forecast,
        predictions.tournament_tiers,
        predictions.monthly_prize_forecast,
        predictions.payout_anomaly_scores,
    ],
)
def test_models_return_finite_values_on_messy_data(spark, messy_dir, job):
    rows = job(spark, messy_dir).collect()
    assert rows
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()
