"""Exact Jaccard self-join on word shingles, using T-occurrence searches over a sharded index.

1. Deduplicate identical shingle sets into nodes and attach their posting lists (`shingle_index`).
2. Partition the nodes that share enough shingles to have a match into bounded-size shards,
   colocating similar nodes. A large group of near-duplicates spans many shards.
3. Query each node against the shards that contain a member of one of its rarest posting lists.
   Prefix filtering guarantees that these shards contain all of its smaller matches.
4. Group the queries from one shard against another into a cell. Each cell runs DivideSkip
   (`divide_skip`) and emits link counts and a spanning forest instead of pairs (`components`).

When link counts are not requested, pairs already known to be connected are skipped (`crowds`).
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
)

from reeltally.llm.batches import iter_sorted_groups
from reeltally.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_cell_links,
    assign_components,
)
from reeltally.llm.crowds import (
    UNCLUSTERED,
    meet_across_crowds,
    assign_leader_cells,
    assign_clusters,
)
from reeltally.llm.divide_skip import InvertedLists
from reeltally.llm.frames import (
    filter_by_keys,
    with_unique_id,
    estimate_num_partitions,
    row_hash,
    unique_column_name,
)
from reeltally.llm.shingle_index import index_shingles
from reeltally.plans.workspace import materialize

_SET_KEY = ["owner", "checksum"]
_CELL_KEY = ["query_shard", "index_shard"]
_ASSIGNMENTS_PER_TASK = 50_000

# Clusters spanning fewer shards don't justify the extra leader search. Both paths are exact.
_CLUSTER_SHARDS = 2


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_size: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link rows of `doc_id` and `text` whose shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and, with `count_links`, `n_links` (the number of other rows linked
    directly). Counting visits every link between distinct texts, which is quadratic in the size of
    a near-duplicate group. Without it, a large group of mostly similar documents has linear cost.

    A text with fewer than `width` words forms a single shingle. Null or blank texts have no
    shingles and no links. Texts are never truncated. Each row is a separate document, so duplicate
    rows link to each other. Rows with a null id are linked normally but never supply the component
    id. Other columns are ignored, and empty input produces empty output. `shard_size` does not
    affect the result.
    """
    linked = _link_documents(
        documents, width, threshold, shard_size, every_link=count_links
    )
    linked = linked.select("doc_id", "n_shingles", "component_id", "n_links")
    return linked if count_links else linked.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75, shard_size: int = 256
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, preserving all columns.

    Unlinked rows are always kept. Null ids sort last, and exact duplicates are reduced to one row.
    A large group of mostly similar documents has linear cost.
    """
    linked = _link_documents(
        documents, width, threshold, shard_size, every_link=False
    ).filter("n_links > 0")
    linked = materialize(
        linked.groupBy("component", "doc_id", "mark").count(), "duplicates"
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "mark", "count")
    canonical = linked.groupBy("component").agg(F.min(sort_key).alias("first"))
    canonical = materialize(canonical.select("first.mark", "first.count"), "firsts")

    doc_hash = row_hash("doc_id", "text")
    hashes_to_drop = linked.select("mark").join(
        canonical.filter("count = 1"), "mark", "left_anti"
    )
    deduplicated = filter_by_keys(
        documents, doc_hash, materialize(hashes_to_drop, "surplus"), "left_anti"
    )
    duplicate_hashes = canonical.filter("count > 1").select("mark")
    if duplicate_hashes.isEmpty():
        return deduplicated
    hash_col = unique_column_name(documents, "mark")
    duplicates = filter_by_keys(
        documents, doc_hash, duplicate_hashes, "left_semi"
    ).withColumn(hash_col, doc_hash)
    return deduplicated.union(duplicates.dropDuplicates([hash_col]).drop(hash_col))


def _link_documents(
    documents: DataFrame,
    width: int,
    threshold: float,
    shard_size: int,
    every_link: bool,
) -> DataFrame:
    """Compute the join result, including each row's `mark` (a hash of id and text) and `component`.

    Without `every_link`, components are unchanged, but `n_links` only indicates whether links exist.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("the width must be positive and the threshold in (0, 1]")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        row_hash("doc_id", "text").alias("mark"),
        col("text").cast("string").alias("text"),
    )
    rows, profiles = index_shingles(texts, width)
    shingle_sets = rows.filter("n_shingles > 0").groupBy(
        *_SET_KEY, col("n_shingles").alias("size")
    )
    shingle_sets = shingle_sets.agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = with_unique_id(shingle_sets, "node", "sets")

    shards = _assign_shards(
        _filter_candidate_nodes(profiles.join(nodes, "owner"), similarity), shard_size
    )
    leader_assignments = (
        None
        if every_link
        else assign_leader_cells(shards, _CLUSTER_SHARDS * shard_size)
    )
    if leader_assignments is None:
        link_summaries = _search(
            shards,
            _assign_to_cells(shards, similarity, _join_on_posting_list),
            similarity,
        )
    else:
        leader_links = materialize(
            _search(shards, leader_assignments, similarity), "led"
        )
        shards = _assign_shards(
            assign_clusters(shards, leader_links, shard_size), shard_size
        )
        assignments = _assign_to_cells(shards, similarity, meet_across_crowds)
        link_summaries = leader_links.union(_search(shards, assignments, similarity))

    # Exclude blank texts from the join: they all share the empty set and would form a hot key.
    grouped = rows.filter("n_shingles > 0").join(
        assign_components(nodes, link_summaries), _SET_KEY
    )
    return grouped.unionByName(
        rows.filter("n_shingles = 0"), allowMissingColumns=True
    ).select(
        "doc_id",
        "mark",
        "n_shingles",
        "component",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _meets_min_overlap(weight: Column, share: Fraction) -> Column:
    """Check whether `weight` is at least `share` of the node's shingle count."""
    return weight * share.denominator >= col("size") * share.numerator


def _filter_candidate_nodes(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the nodes with enough shared shingles to potentially meet the similarity threshold."""
    candidates = profiles.filter(_meets_min_overlap(col("remaining")[0], similarity))
    candidates = candidates.select(
        "anchor", "size", "node", "copies", "lists", "remaining"
    )
    return materialize(candidates, "profiles").withColumn("crowd", lit(UNCLUSTERED))


def _assign_shards(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Assign a `shard` id to each node."""
    shards = with_unique_id(
        nodes.orderBy("crowd", "anchor", "size", "node"), "shard", "shards"
    )
    return shards.withColumn("shard", expr(f"shard div {shard_size:d}"))


def _join_on_posting_list(queries: DataFrame, indexed: DataFrame) -> DataFrame:
    return queries.join(indexed, "list")


def _assign_to_cells(
    shards: DataFrame,
    similarity: Fraction,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Assign nodes to the cells that need them, as queries or as indexed documents.

    Two linked nodes match on the first posting list they share. For threshold t, the fraction of
    shingles remaining from that list onward is at least t for the larger node and 2t / (1 + t) for
    the smaller. Lists are joined at shard level, so a long list yields shard pairs, not node pairs.
    """

    def build_prefixes(side: str, share: Fraction) -> DataFrame:
        prefix_length = size(
            F.filter("remaining", lambda weight: _meets_min_overlap(weight, share))
        )
        entries = shards.select(
            col("shard").alias(f"{side}_shard"),
            col("crowd").alias(f"{side}_crowd"),
            struct("size", "node").alias("rank"),
            explode(F.slice("lists", 1, prefix_length)).alias("list"),
        )
        return entries.groupBy("list", f"{side}_shard", f"{side}_crowd").agg(
            collect_list("rank.node").alias(f"{side}_nodes"),
            F.min("rank").alias(f"{side}_least"),
            F.max("rank").alias(f"{side}_most"),
        )

    def collect_assignments(side: str) -> Column:
        nodes = array_distinct(flatten(collect_set(f"{side}_nodes")))
        is_query = lit(side == "query").alias("is_query")
        return transform(nodes, lambda node: struct(node.alias("node"), is_query))

    queries = build_prefixes("query", similarity)
    indexed = build_prefixes("index", 2 * similarity / (1 + similarity))
    size_filter = (
        col("index_most.size") * similarity.denominator
        >= col("query_least.size") * similarity.numerator
    )
    shard_pairs = (
        join_fn(queries, indexed).filter(size_filter).filter("index_least < query_most")
    )
    cells = shard_pairs.groupBy(*_CELL_KEY).agg(
        concat(collect_assignments("query"), collect_assignments("index")).alias(
            "seats"
        )
    )
    return materialize(cells.select(*_CELL_KEY, inline("seats")), "seats")


def _search(shards: DataFrame, seats: DataFrame, similarity: Fraction) -> DataFrame:
    """Join posting lists to the cell assignments in `seats` and return per-cell link summaries."""
    cells = seats.join(shards.drop("shard", "crowd", "anchor"), "node")
    cells = cells.repartition(
        estimate_num_partitions(seats, seats.count(), _ASSIGNMENTS_PER_TASK), *_CELL_KEY
    )
    cells = cells.sortWithinPartitions(*_CELL_KEY, "is_query", "size", "node")
    return cells.mapInArrow(
        partial(_search_cells, similarity=similarity), LINK_SUMMARY_SCHEMA
    )


def _search_cells(
    batches: Iterable[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Search each cell's index for matches that precede the query in (size, node) order."""
    numerator = similarity.numerator
    denominator = similarity.denominator
    for cell in iter_sorted_groups(batches, *_CELL_KEY):
        num_indexed = cell["is_query"].false_count
        nodes = cell["node"].to_numpy()
        sizes = cell["size"].to_numpy()
        sort_keys = list(zip(sizes.tolist(), nodes.tolist()))
        lengths = cell["lists"].value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        list_ids = cell["lists"].flatten().to_numpy()
        remaining = cell["remaining"].flatten().to_numpy()
        next_remaining = np.append(remaining[1:], 0)
        next_remaining[offsets[1:] - 1] = 0
        weights = remaining - next_remaining
        index = InvertedLists(list_ids[: offsets[num_indexed]], lengths[:num_indexed])

        matches = []
        for query in range(num_indexed, len(cell)):
            start = np.searchsorted(
                sizes[:num_indexed] * denominator, sizes[query] * numerator
            )
            candidate_range = range(
                start, bisect_left(sort_keys, sort_keys[query], hi=num_indexed)
            )
            if not candidate_range:
                matches.append(np.empty(0, np.int64))
                continue
            min_overlaps = -(
                -numerator
                * (sizes[:num_indexed] + sizes[query])
                // (numerator + denominator)
            )
            query_slice = slice(offsets[query], offsets[query + 1])
            hits, overlaps = index.search(
                list_ids[query_slice],
                weights[query_slice],
                int(min_overlaps[start]),
                candidate_range,
            )
            matches.append(hits[overlaps >= min_overlaps[hits]])

        queries = np.repeat(
            np.arange(num_indexed, len(cell)), [len(hits) for hits in matches]
        )
        if len(queries):
            yield summarize_cell_links(
                nodes, cell["copies"].to_numpy(), queries, np.concatenate(matches)
            )
