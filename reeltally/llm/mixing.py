"""Mix sources to target weights with pivotal dependent rounding, using only Spark expressions.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent Bernoulli sampling would miss the target by many documents. Instead,
undecided documents are paired and mass (expected word count) is randomly transferred between them
until one is fully selected or rejected (Deville and Tillé's pivotal method). Each step preserves
every document's inclusion probability and the source's total.

The steps run as a tree reduction: each small group leaves one undecided residual, and residuals are
regrouped until one remains per source. Groups stay small regardless of source size.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reeltally.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    row_hash,
    uniform,
    unique_column_name,
    with_position,
)
from reeltally.plans.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many `copies` of each row of `doc_id`, `source` and `text` to include in the mix.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target` in words, `copies`, and the row hash (`mark`) and join key (`ticket`) for `apply_mix`.

    A budget of `share` times the total word count is allocated to sources by `weights`: either a
    mapping, where missing sources have weight 0, or a sequence cycled over the sources in code
    point order, nulls last. Targets are capped at `max_copies` times the source size, and the
    excess is redistributed by weight. Each source's final residual is rounded to the nearest whole
    document, so the source misses its target by at most half a document.

    Null sources and ids are treated as ordinary values. Null or blank texts have size 0 and no
    copies. Long texts are counted in full and never truncated. Rows with the same id, source and
    text are separate documents, so their copy counts can differ by one. A final residual of exactly
    half a document is rounded up. Other columns are ignored, and empty input produces empty output.
    The result depends on `seed` and `fan_in` (the mean group size), but not on row order or
    partitioning.
    """
    doc_sizes = documents.select(
        "doc_id",
        "source",
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        _document_hash().alias("mark"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    sources = materialize(
        _compute_source_targets(sources, weights, share, max_copies), "targets"
    )
    keyed = _with_unique_keys(
        doc_sizes, col("mark"), "ticket", _find_duplicate_hashes(doc_sizes)
    )
    keyed = keyed.join(
        sources.withColumnRenamed("source", "own"), expr("source <=> own")
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    undecided = keyed.withColumn("chance", rate - floor(rate)).filter(
        "chance > 0 AND size > 0"
    )
    candidates = undecided.selectExpr(
        "source", "members", "ticket", "double(size) AS words", "chance * size AS mass"
    )
    max_source_rows = sources.agg(F.max("members")).first()[0] or 0
    selected = _pivotal_sample(candidates, max_source_rows, seed, fan_in).withColumn(
        "extra", lit(1)
    )

    copies = when(col("size") > 0, floor(rate) + coalesce("extra", lit(0))).otherwise(0)
    plan = keyed.join(selected, "ticket", "left").withColumn("copies", copies)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "mark", "ticket"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document `copies` times, with all columns. `plan` must be built from `documents`."""
    key_col = unique_column_name(documents, "ticket")
    copies_col = unique_column_name(documents, "copies")
    copy_counts = materialize(plan.select("mark", "ticket", "copies"), "taken")
    keyed = _with_unique_keys(
        documents, _document_hash(), key_col, _find_duplicate_hashes(copy_counts)
    )
    copy_counts = broadcast_if_small(
        copy_counts.filter("copies > 0").drop("mark").toDF(key_col, copies_col)
    )
    selected = keyed.join(copy_counts, key_col)
    return selected.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _document_hash() -> Column:
    return row_hash("doc_id", "source", "text")


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("mark").count().filter("count > 1").drop("count"), "repeated"
    )


def _with_unique_keys(
    df: DataFrame, doc_hash: Column, key_col: str, duplicate_hashes: DataFrame
) -> DataFrame:
    """Add a unique key to each row by XORing its hash with its position among duplicate rows."""
    df = df.withColumn(key_col, doc_hash)
    if duplicate_hashes.isEmpty():
        return df
    position_col = unique_column_name(df, "number")
    duplicates = filter_by_keys(
        df, col(key_col), duplicate_hashes, "left_semi"
    ).sortWithinPartitions(key_col)
    duplicates = with_position(duplicates, position_col, "equal-rows", within=[key_col])
    duplicates = duplicates.withColumn(
        key_col, col(key_col).bitwiseXOR(col(position_col))
    ).drop(position_col)
    return filter_by_keys(df, col(key_col), duplicate_hashes, "left_anti").union(
        duplicates
    )


def _compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by closed-form water-filling, using windows over one row per source.

    Sources saturate in order of their cap-to-weight ratio. Treating any prefix as saturated gives
    a lower bound on the water level (words per unit weight); the correct prefix gives the maximum.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    saturated_words = F.sum(cap).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_words = F.sum("source_size").over(global_window) * share - coalesce(
        saturated_words, lit(0.0)
    )

    levels = sources.withColumn("weight", _source_weight(weights))
    levels = levels.withColumn(
        "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
    )
    target = least(cap, weight * F.max("level").over(global_window))
    return levels.select("source", "source_size", "members", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    weight_array = array(*(lit(float(value)) for value in values))
    if not isinstance(weights, Mapping):
        position = row_number().over(Window.orderBy(asc_nulls_last("source")))
        return weight_array[(position - 1) % len(values)]
    source_names = array(*(lit(name).cast("string") for name in weights))
    mapped_weight = get(
        weight_array, array_position(source_names, col("source")).cast("int") - 1
    )
    fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(mapped_weight, fallback_weight)


def _pivotal_sample(
    candidates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Sample candidates with probability `mass` / `words` and return their `ticket` keys.

    `members` bounds each source's candidate count, and `max_source_rows` bounds it for any source.
    """
    if fan_in < 2:
        raise ValueError("a group needs room for two entrants")
    selected_dfs = []
    while max_source_rows > 1:
        max_source_rows = math.ceil(max_source_rows / fan_in)
        level_result = materialize(
            _sample_tree_level(candidates, (seed, len(selected_dfs)), fan_in), "pivotal"
        )
        selected_dfs.append(level_result.select(explode("winners").alias("ticket")))
        candidates = level_result.drop("winners")
    selected_dfs.append(candidates.filter("2 * mass >= words").select("ticket"))
    return materialize(reduce(DataFrame.union, selected_dfs).distinct(), "winners")


def _sample_tree_level(
    candidates: DataFrame, salt: tuple[int, int], fan_in: int
) -> DataFrame:
    """Reduce one tree level, returning each group's selected keys (`winners`) and its residual."""
    salted_hash = xxhash64(*map(lit, salt), "ticket")
    candidate = struct(
        salted_hash.alias("lot"),
        "ticket",
        "words",
        "mass",
        uniform(xxhash64(salted_hash)).alias("draw"),
    )
    groups = candidates.withColumn("members", ceil(col("members") / fan_in))
    groups = groups.groupBy("source", "members", pmod(salted_hash, "members"))
    groups = groups.agg(sort_array(collect_list(candidate)).alias("queue"))
    first = col("queue")[0]
    initial_state = _make_sampling_state(
        first, first["mass"], array().cast("array<long>")
    )
    final_state = aggregate(
        F.slice("queue", 2, size("queue")), initial_state, _pivotal_step
    )
    return groups.select("source", "members", inline(array(final_state)))


def _pivotal_step(holder: Column, challenger: Column) -> Column:
    """Randomly transfer as much mass as fits to one candidate, preserving both expected values."""
    total_mass = holder["mass"] + challenger["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected_keys = array_append(holder["winners"], recipient["ticket"])
        recipient_selected = _make_sampling_state(
            donor, total_mass - recipient["words"], selected_keys
        )
        donor_rejected = _make_sampling_state(recipient, total_mass, holder["winners"])
        return when(total_mass >= recipient["words"], recipient_selected).otherwise(
            donor_rejected
        )

    max_mass = least(holder["words"], total_mass)
    min_mass = total_mass - least(challenger["words"], total_mass)
    holder_receives = (
        challenger["draw"] * (max_mass - min_mass) < holder["mass"] - min_mass
    )
    return when(holder_receives, transfer_mass(holder, challenger)).otherwise(
        transfer_mass(challenger, holder)
    )


def _make_sampling_state(
    residual: Column, mass: Column, selected_keys: Column
) -> Column:
    return struct(
        residual["ticket"].alias("ticket"),
        residual["words"].alias("words"),
        mass.alias("mass"),
        selected_keys.alias("winners"),
    )
