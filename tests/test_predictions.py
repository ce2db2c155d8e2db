"""Evaluate predictions against baselines on holdout periods and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit

from reeltally import FrameSource, Tables
from reeltally.models import queries
from tests.support import assert_same_rows, run_sql_definition

# Each SQL definition returns the scored keys, the outcome and a baseline prediction.
MODELS = [
    (queries.churn_prediction, "churn_outcomes", 1),
    (queries.trial_conversion_prediction, "trial_conversion_outcomes", 1),
    (queries.user_revenue_prediction, "revenue_outcomes", np.inf),
    (queries.daily_kpi_forecast, "daily_count_outcomes", np.inf),
]


def get_predictions_with_outcomes(spark, folder, model, outcomes) -> pd.DataFrame:
    """Validate the model's keys and return its predictions with the outcomes and baseline."""
    rows = sorted(model(spark, folder).collect())
    expected = sorted(run_sql_definition(folder, outcomes))
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
    records = [
        (row[0], row[-2], row[-1], expected_row[-1])
        for row, expected_row in zip(rows, expected)
    ]
    df = pd.DataFrame(records, columns=["key", "outcome", "prediction", "rule"])
    return df.astype({"outcome": float, "prediction": float, "rule": float})


def area_under_curve(scores: pd.Series, outcomes: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (1 - outcomes).sum()
    rank_sum = (scores.rank() * outcomes).sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(("model", "outcomes", "highest"), MODELS)
@pytest.mark.parametrize("data", ["messy", "example", "empty"])
def test_every_key_has_finite_prediction_in_range(
    spark, request, data, model, outcomes, highest
):
    predictions = get_predictions_with_outcomes(
        spark, request.getfixturevalue(data), model, outcomes
    ).prediction

    assert np.isfinite(predictions).all()
    assert predictions.between(0, highest).all()


@pytest.mark.parametrize(("model", "outcomes"), [entry[:2] for entry in MODELS[:2]])
def test_probabilities_rank_well_and_are_calibrated(
    spark, large_sample, model, outcomes
):
    users = get_predictions_with_outcomes(spark, large_sample, model, outcomes)

    baseline_auc = area_under_curve(users.rule, users.outcome)
    assert area_under_curve(users.prediction, users.outcome) >= baseline_auc - 0.05
    assert users.prediction.mean() == pytest.approx(users.outcome.mean(), abs=0.08)


def test_revenue_prediction_beats_no_churn_baseline(spark, large_sample):
    users = get_predictions_with_outcomes(
        spark, large_sample, queries.user_revenue_prediction, "revenue_outcomes"
    )

    baseline_error = np.linalg.norm(users.rule - users.outcome)
    assert np.linalg.norm(users.prediction - users.outcome) <= 0.9 * baseline_error


def test_daily_forecast_beats_recent_mean_baseline(spark, large_sample):
    forecasts = get_predictions_with_outcomes(
        spark, large_sample, queries.daily_kpi_forecast, "daily_count_outcomes"
    )

    errors = (
        forecasts[["prediction", "rule"]]
        .sub(forecasts.outcome, axis=0)
        .abs()
        .groupby(forecasts.key)
        .sum()
    )
    assert (errors.prediction < errors.rule).all()


@pytest.mark.parametrize(
    ("model", "outcome", "future"),
    [
        (queries.churn_prediction, "churned", "2024-10-01"),
        (queries.user_revenue_prediction, "actual_revenue", "2024-08-01"),
        (queries.daily_kpi_forecast, "actual", "2024-10-09"),
    ],
    ids=["churn", "revenue", "daily"],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, sample, model, outcome, future
):
    tables = Tables(spark, sample)
    truncated_source = FrameSource(
        payments=tables.payments.where(f"date(payment_date) < '{future}'"),
        activity=tables.activity.where(f"date(play_start) < '{future}'"),
    )

    assert_same_rows(
        *(
            model(spark, source).drop(outcome).collect()
            for source in (truncated_source, sample)
        )
    )


@pytest.mark.parametrize("model", [entry[0] for entry in MODELS])
def test_oldest_months_affect_predictions(spark, sample, model):
    tables = Tables(spark, sample)
    last_payment_df = tables.payments.groupBy("user_id").agg(
        F.max("payment_date").alias("last")
    )
    early_churners_df = last_payment_df.where("last < TIMESTAMP_NTZ '2024-02-01'")
    filtered_payments_df = tables.payments.join(early_churners_df, "user_id", "anti")
    sources = sample, FrameSource(
        payments=filtered_payments_df, activity=tables.activity
    )

    full, filtered = (
        {row[:-1]: row[-1] for row in model(spark, source).collect()}
        for source in sources
    )

    assert max(abs(full[key] - filtered[key]) for key in filtered) > 1e-4


def test_trial_prediction_uses_only_first_two_weeks(spark, sample):
    tables = Tables(spark, sample)
    expected = queries.trial_conversion_prediction(spark, sample).drop("converted")

    def drop_rows_after_cutoff(df, timestamp_col):
        is_after_cutoff = coalesce(
            datediff(timestamp_col, "trial_day") > 13, lit(False)
        )
        return df.join(expected, "user_id", "left").where(~is_after_cutoff)

    truncated_source = FrameSource(
        payments=drop_rows_after_cutoff(tables.payments, "payment_date"),
        activity=drop_rows_after_cutoff(tables.activity, "play_start"),
    )

    actual = queries.trial_conversion_prediction(spark, truncated_source).drop(
        "converted"
    )
    assert_same_rows(actual.collect(), expected.collect())
