"""Next-title suggestions from frequent viewing paths, and their offline evaluation.

A viewer's most recent titles are matched against the prefixes of frequent paths. Candidates are
ranked by match length, then by viewer count. Any remaining positions fall back to the most
watched titles overall.

Only the last few titles per viewer and the top continuations per prefix are collected, so neither
a very active user nor a popular title produces a large group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from reeltally.operators.viewing.paths import mine_frequent_paths, build_title_sequences
from reeltally.plans.skew import join_lookup
from reeltally.plans.workspace import materialize


def next_title_suggestions(
    activity: DataFrame, top_k: int = 3, min_viewers: int = 5, min_share: float = 1e-4
) -> DataFrame:
    """Return up to `top_k` ranked suggestions per viewer, excluding their last played title.

    `matched_titles` is the number of recent titles that the suggestion is based on, and `viewers`
    is the number of users who played those titles followed by the suggested one. Ties are broken
    by the lower title ID.
    """
    sequences = materialize(build_title_sequences(activity), "sequences")
    return _rank_suggestions(
        sequences, mine_frequent_paths(sequences, min_viewers, min_share), top_k
    )


def evaluate_next_title_accuracy(
    activity: DataFrame, top_k: int = 3, min_viewers: int = 5, min_share: float = 1e-4
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank with every viewer's last title held out.

    Returns one row per `method`: 'paths' and the 'most_watched' baseline, which ignores history.
    `users` counts viewers with at least two titles, and a miss has a reciprocal rank of 0.
    """
    sequences = materialize(build_title_sequences(activity), "sequences")
    holdout = sequences.groupBy("user_id").agg(
        F.max("position").alias("position"),
        max_by("title_id", "position").alias("title_id"),
    )
    holdout = materialize(holdout, "last-titles")
    train = materialize(
        sequences.join(holdout, ["user_id", "position"], "anti"), "sequences"
    )
    paths = mine_frequent_paths(train, min_viewers, min_share)

    def evaluate(method: str, candidate_paths: DataFrame) -> DataFrame:
        suggestions = _rank_suggestions(train, candidate_paths, top_k)
        holdout_ranks = holdout.filter("position > 1").join(
            suggestions, ["user_id", "title_id"], "left"
        )
        return holdout_ranks.agg(
            lit(method).alias("method"),
            count("*").alias("users"),
            count("rank").alias("hits"),
            try_divide(count("rank"), count("*")).alias("hit_rate"),
            avg(coalesce(1 / col("rank"), lit(0.0))).alias("mean_reciprocal_rank"),
        )

    return evaluate("paths", paths).union(
        evaluate("most_watched", paths.filter("size(path) = 1"))
    )


def _rank_suggestions(sequences: DataFrame, paths: DataFrame, top_k: int) -> DataFrame:
    # Keep one extra candidate, because the viewer's last title may be among them and is excluded.
    continuations = materialize(
        _get_top_continuations(paths, top_k + 1), "continuations"
    )
    max_prefix_length = continuations.agg(F.max(size("beginning"))).first()[0] or 1
    suffixes = (
        _get_latest_titles(sequences, max_prefix_length)
        .withColumn("matched_titles", explode(sequence(lit(0), size("latest"))))
        .selectExpr(
            "user_id",
            "matched_titles",
            "element_at(latest, -1) AS last_title",
            "slice(latest, size(latest) - matched_titles + 1, matched_titles) AS ending",
        )
        .withColumn("key", xxhash64("ending"))
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        desc("matched_titles"), desc("viewers"), "title_id"
    )
    return (
        join_lookup(suffixes, continuations, "key", "inner")
        .filter("ending = beginning")
        .select("user_id", "matched_titles", "last_title", inline("next"))
        .filter("title_id != last_title")
        .groupBy("user_id", "title_id")
        # A path never has more viewers than its suffix, so the minimum belongs to the longest match.
        .agg(
            F.max("matched_titles").alias("matched_titles"),
            F.min("viewers").alias("viewers"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k)
        .select("user_id", "rank", "title_id", "matched_titles", "viewers")
    )


def _get_top_continuations(paths: DataFrame, top_k: int) -> DataFrame:
    """Return the top `next` titles and a hashed join `key` per prefix, including the empty one."""
    rank_window = Window.partitionBy("beginning").orderBy(desc("viewers"), "title_id")
    return (
        paths.selectExpr(
            "slice(path, 1, size(path) - 1) AS beginning",
            "element_at(path, -1) AS title_id",
            "viewers",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .groupBy("beginning")
        .agg(collect_list(struct("title_id", "viewers")).alias("next"))
        .withColumn("key", xxhash64("beginning"))
    )


def _get_latest_titles(sequences: DataFrame, max_titles: int) -> DataFrame:
    """Return up to `max_titles` of each user's `latest` titles in order, selected by position."""
    last_position = F.max("position")
    latest_positions = (
        sequences.groupBy("user_id")
        .agg(
            sequence(
                greatest(last_position - max_titles + 1, lit(1)), last_position
            ).alias("positions")
        )
        .select("user_id", explode("positions").alias("position"))
    )
    ordered_titles = sort_array(collect_list(struct("position", "title_id")))[
        "title_id"
    ]
    latest_by_user = sequences.join(
        latest_positions, ["user_id", "position"], "semi"
    ).groupBy("user_id")
    return materialize(
        latest_by_user.agg(ordered_titles.alias("latest")), "latest-titles"
    )
