"""Viewer segmentation by viewing frequency, duration and timing."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, weekday

from reeltally.functions.playbacks import has_positive_duration, playback_seconds
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.workspace import materialize

_HABIT_FEATURES = {
    "frequency": "ln(views)",
    "length": "log1p(avg_minutes)",
    "timing": "weekend_share",
}
_SATURDAY = 5


def viewer_segments(
    activity: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each viewer's habits and k-means `segment`, numbered by ascending viewing frequency.

    Only playbacks with a positive duration are included. Features are standardized for equal
    weighting and materialized to avoid rescanning playbacks during fitting. K-means can converge
    to a poor local optimum, so the best of several seeded runs is used.
    """
    viewers = materialize(_viewing_habits(activity), "viewing-habits")
    features = _standardize_features(viewers)
    if features is None:
        return viewers.withColumn("segment", lit(0))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.02, maxIter=50)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        activity.sparkSession, *(partial(est.fit, features) for est in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(features).select(*viewers.columns, segment)


def _viewing_habits(activity: DataFrame) -> DataFrame:
    is_weekend = weekday("play_start") >= _SATURDAY
    return (
        activity.filter(has_positive_duration() & isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("views"),
            (avg(playback_seconds()) / 60).alias("avg_minutes"),
            (count_if(is_weekend) / count("*")).alias("weekend_share"),
        )
    )


def _standardize_features(viewers: DataFrame) -> DataFrame | None:
    """Add a `features` vector of z-scores, skipping constant features; return None if all are."""
    moments = viewers.selectExpr(
        *(
            f"(avg({expr}), stddev_pop({expr})) AS {name}"
            for name, expr in _HABIT_FEATURES.items()
        )
    ).first()
    z_scores = {
        name: (F.expr(_HABIT_FEATURES[name]) - mean) / stddev
        for name, (mean, stddev) in moments.asDict().items()
        if stddev
    }
    if not z_scores:
        return None
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    return assembler.transform(viewers.withColumns(z_scores))
