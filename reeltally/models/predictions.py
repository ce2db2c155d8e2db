"""Per-user predictions of churn, trial conversion and revenue.

Each model scores the latest period whose outcome is fully known at the run date and trains on all
earlier periods. The actual outcome is returned with the prediction so accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    day,
    exists,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    struct,
    try_element_at,
)

from reeltally.functions.dates import month_number
from reeltally.functions.payments import is_charge, is_trial
from reeltally.models.regression import fit_and_predict
from reeltally.operators.subscribers.conversion import (
    CONVERSION_WINDOW_DAYS,
    EARLY_VIEWING_DAYS,
    charged_within,
    trial_outcomes,
    with_early_viewing,
)
from reeltally.operators.subscribers.tenure import subscribed_months_by_user
from reeltally.settings import Settings

_REVENUE_MONTHS = 3

# A month's churn and conversion outcomes are known once the following month is complete.
_OUTCOME_LAG = 2

_CHURN_FEATURES = {
    "log_views": "log1p(views)",
    "log_late_views": "log1p(late_views)",
    "never_watched": "if(views = 0, watching_share, 0)",
    "viewing_recorded": "watching_share",
    "log_paid_months": "ln(paid_so_far)",
    "first_paid_month": "paid_so_far = 1",
    "renewed": "array_contains(months, month - 1)",
}
_TRIAL_FEATURES = {
    "log_views": "log1p(views)",
    "log_watch_days": "log1p(watch_days)",
    "log_second_week_views": "log1p(second_week_views)",
    "never_watched": "if(views = 0, watching_share, 0)",
    "viewing_recorded": "watching_share",
    "already_charged": "charged_early",
}
_REVENUE_FEATURES = {
    "subscribed": "idle_months = 0",
    "on_trial": "idle_months = 0 AND charges_1 = 0",
    "renewed_once": "charges_1 > 0 AND charges_2 > 0",
    "renewed_twice": "charges_1 > 0 AND charges_2 > 0 AND charges_3 > 0",
    "log_idle_months": "log1p(idle_months)",
    "long_gone": "idle_months > 4",
    "log_tenure": "if(idle_months = 0, ln(tenure_months), 0)",
    "lapsed_payer": "idle_months > 0 AND ever_charged",
}


def churn_prediction(
    payments: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Predict the probability that a user charged two months ago has no charge the next month.

    Features cover the user's total and late-month viewing in the scored month, and how long they
    had been paying.
    """
    scoring_period = settings.month(_OUTCOME_LAG)
    month = col("month")
    scoring_month = month_number(lit(scoring_period.first))
    viewing = activity.groupBy(
        "user_id", month_number("play_start").alias("month")
    ).agg(
        count("*").alias("views"), count_if(day("play_start") > 20).alias("late_views")
    )
    examples = (
        subscribed_months_by_user(payments.filter(is_charge()))
        .select("user_id", "months", posexplode("months").alias("paid_before", "month"))
        .filter(month <= scoring_month)
        .join(viewing, ["user_id", "month"], "left")
        .fillna(0, ["views", "late_views"])
        .withColumns(
            {
                "paid_so_far": col("paid_before") + 1,
                "churned": ~array_contains("months", month + 1),
                "is_training": month < scoring_month,
            }
        )
    )
    examples = _with_viewer_share(examples)
    scores = fit_and_predict(
        examples, "churned", _CHURN_FEATURES, "binomial", prior=0.5
    )
    return scores.selectExpr("user_id", "churned", "prediction AS churn_probability")


def trial_conversion_prediction(
    payments: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Predict conversion probability from early activity for first trials begun two months ago."""
    scoring_period = settings.month(_OUTCOME_LAG)
    trials = (
        trial_outcomes(payments)
        .filter(col("trial_day") <= scoring_period.last)
        .select(
            "user_id",
            "trial_day",
            month_number("trial_day").alias("month"),
            charged_within(CONVERSION_WINDOW_DAYS).alias("converted"),
            charged_within(EARLY_VIEWING_DAYS - 1).alias("charged_early"),
            (col("trial_day") < scoring_period.first).alias("is_training"),
        )
    )
    examples = _with_viewer_share(with_early_viewing(trials, activity))
    scores = fit_and_predict(
        examples, "converted", _TRIAL_FEATURES, "binomial", prior=0.5
    )
    return scores.selectExpr(
        "user_id", "trial_day", "converted", "prediction AS conversion_probability"
    )


def user_revenue_prediction(payments: DataFrame, settings: Settings) -> DataFrame:
    """Predict each user's revenue in the last three complete months from their earlier history.

    The model predicts the number of charged months, which is then scaled by the user's typical
    charges per month (1 except for shared accounts). This keeps shared accounts from distorting the
    fit or being scored as a single subscriber.
    """
    scoring_start = month_number(lit(settings.month(_REVENUE_MONTHS).first))
    start = col("start")
    months = map_keys("charges")

    def charges_in(month: Column) -> Column:
        return coalesce(try_element_at("charges", month), lit(0))

    charge_count = count_if(is_charge() & isnotnull("user_payment_id"))
    past_months = F.filter(months, lambda month: month < start)
    examples = (
        payments.filter(is_trial() | is_charge())
        .dropna(subset=["user_id", "payment_date"])
        .groupBy("user_id", month_number("payment_date").alias("month"))
        .agg(charge_count.alias("charged"))
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("month", "charged"))).alias("charges")
        )
        .filter(array_min(months) < scoring_start)
        .withColumn("start", explode(sequence(array_min(months) + 1, scoring_start)))
        # Training periods must not overlap the scoring period.
        .withColumn("is_training", start + _REVENUE_MONTHS <= scoring_start)
        .filter(col("is_training") | (start == scoring_start))
        .select(
            "user_id",
            "is_training",
            sum(charges_in(start + n) for n in range(_REVENUE_MONTHS)).alias(
                "coming_charges"
            ),
            (start - 1 - array_max(past_months)).alias("idle_months"),
            (start - array_min(months)).alias("tenure_months"),
            exists(past_months, lambda month: charges_in(month) > 0).alias(
                "ever_charged"
            ),
            *(charges_in(start - n).alias(f"charges_{n}") for n in (1, 2, 3)),
        )
        .selectExpr(
            "*",
            "greatest(1, sort_array(array(charges_1, charges_2, charges_3))[1]) AS usual_charges",
        )
    )
    charged_months = "coming_charges / usual_charges"
    scores = fit_and_predict(
        examples, charged_months, _REVENUE_FEATURES, "poisson", prior=1.0
    )
    return scores.selectExpr(
        "user_id",
        f"coming_charges * {settings.price} AS actual_revenue",
        f"prediction * usual_charges * {settings.price} AS predicted_revenue",
    )


def _with_viewer_share(examples: DataFrame) -> DataFrame:
    """Add `watching_share`, the fraction of each `month`'s examples with at least one view.

    Payment history can predate playback tracking. This feature lets those months contribute billing
    signal without their missing playbacks being mistaken for low engagement.
    """
    has_views = (col("views") > 0).cast("int")
    monthly_shares = examples.groupBy("month").agg(
        avg(has_views).alias("watching_share")
    )
    # Small enough to broadcast: one row per calendar month.
    return examples.join(broadcast(monthly_shares), "month")
