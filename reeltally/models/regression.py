"""Training and scoring with a generalized linear model."""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reeltally.plans.workspace import materialize

# A weak ridge penalty, expressed as an equivalent number of examples. It keeps coefficients finite
# when a feature separates the outcomes perfectly.
_PRIOR_EXAMPLES = 0.5


def fit_and_predict(
    examples: DataFrame,
    label: str,
    features: Mapping[str, str],
    family: str,
    prior: float,
) -> DataFrame:
    """Fit on the rows marked `is_training` and return the others with a `prediction`.

    Fitting takes several aggregation passes, so the examples are materialized to avoid rescanning
    the input tables. If the label or all features are constant, no model can be fitted and the
    prediction falls back to the mean label.

    Args:
        label: The SQL expression for the target variable.
        features: SQL expressions by name; none may be null.
        family: 'binomial' for a probability, 'poisson' for a non-negative amount.
        prior: The fallback prediction when the training set is empty.
    """
    columns = [
        f"double({expr}) AS {name}"
        for name, expr in {**features, "label": label}.items()
    ]
    examples = materialize(examples.selectExpr("*", *columns), "examples")
    training = examples.filter("is_training")
    scoring = examples.filter("NOT is_training")
    stats = training.selectExpr(
        "count(*) AS examples",
        f"coalesce(avg(label), double({prior})) AS mean_label",
        *(f"min({name}) < max({name}) AS {name}" for name in [*features, "label"]),
    ).first()
    varying_features = [name for name in features if stats[name]]
    if not stats.label or not varying_features:
        return scoring.withColumn("prediction", lit(stats.mean_label))
    stages = [
        VectorAssembler(inputCols=varying_features, outputCol="features"),
        GeneralizedLinearRegression(
            family=family, regParam=_PRIOR_EXAMPLES / stats.examples, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(training).transform(scoring)
