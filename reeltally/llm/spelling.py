"""Group rare spelling variants under a frequent word at edit distance 1.

Words are blocked by length: each block is a sorted list of the words of one length and those one
character longer. Each shorter word is then scanned against its block for neighbours (`edit_scan`).

Blocks too large for one task are split without losing matches. An edit falls either in the second
half of a word, so both words share a prefix, or in the first half, so they share a suffix. Each
word is therefore assigned to one block by prefix (`head`) and one by suffix (`tail`), and only the
remaining substring (`rest`) is compared. Blocks that are still too large are split again. To avoid
duplicates, a pair is counted only in the block whose `rest` contains its first mismatch.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from reeltally.llm.edit_scan import SortedLists
from reeltally.llm.frames import (
    filter_by_keys,
    estimate_num_partitions,
    releasing_shuffles,
)
from reeltally.plans.workspace import materialize

LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# `span` is the length of `rest` for the shorter words in a block.
_BLOCKING_KEYS = ["span", "head", "tail"]
_ENTRIES_PER_TASK = 100_000


def count_words(
    documents: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Return each distinct `word` in the `text` column with its occurrence count `n`.

    A word is a maximal run of the regex character class `letters`, with A-Z lowercased. Only words
    with at least `min_length` code points and `min_count` occurrences are kept. Null or blank texts
    yield no words, long texts are not truncated, and duplicate rows are all counted. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    pattern = lit(f"{letters}{{{max(min_length, 1)},}}")
    tokens = explode(regexp_extract_all(col("text").cast("string"), pattern, 0))
    spelling_counts = (
        documents.select(tokens.alias("spelling")).groupBy("spelling").count()
    )
    word = translate("spelling", _UPPER_CASE, _UPPER_CASE.lower()).alias("word")
    return (
        spelling_counts.groupBy(word)
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_spellings(
    words: DataFrame, min_frequency_ratio: float = 5, list_size: int = 4096
) -> DataFrame:
    """Map each `word`, given its count `n`, to a canonical spelling.

    Returns the columns `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point;
    `n_near` is a word's neighbour count. `form` is its most frequent neighbour, with ties broken by
    code point order, and `form_n` is that neighbour's count. Both are null unless the neighbour is
    at least `min_frequency_ratio` times as frequent as the word. `root` is the end of the chain of
    `form` links, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are dropped, and the counts of
    duplicate words are summed. Words are never truncated. Other columns are ignored, and empty
    input returns an empty DataFrame. The block size limit `list_size` does not affect the result.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    word_counts = words.select("word", col("n").cast("long").alias("n")).filter(
        "word != '' AND n > 0"
    )
    with releasing_shuffles(words.sparkSession):
        word_counts = materialize(
            word_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
        )
    entries = _split_oversized_blocks(_block_by_length(word_counts), list_size)
    block_stats = (
        entries.repartition(
            estimate_num_partitions(entries, entries.count(), _ENTRIES_PER_TASK),
            *_BLOCKING_KEYS,
        )
        .sortWithinPartitions(*_BLOCKING_KEYS, "rest")
        .mapInArrow(
            _summarize_neighbours,
            "word string, n long, n_near long, best string, best_n long",
        )
    )
    sort_key = when(col("n_near") > 0, struct(-col("best_n"), "best", "best_n"))
    word_stats = block_stats.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min(sort_key).alias("first")
    )
    form = when(col("first.best_n") >= col("n") * min_frequency_ratio, col("first"))
    forms = word_stats.withColumns(
        {"form": form["best"], "form_n": form["best_n"]}
    ).drop("first")
    forms = materialize(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _block_by_length(words: DataFrame) -> DataFrame:
    return words.selectExpr(
        "explode(array(length(word), length(word) - 1)) AS span",
        "'' AS head",
        "'' AS tail",
        "word AS rest",
        "n",
    ).filter("span > 0")


def _split_oversized_blocks(entries: DataFrame, list_size: int) -> DataFrame:
    """Split blocks larger than `list_size` by repeatedly halving `rest`.

    Splitting stops at one character, where the alphabet bounds the block size.
    """
    split_expr = """stack(
        2,
        back, concat(head, left(rest, front)), tail, substring(rest, front + 1),
        front, head, concat(right(rest, back), tail), left(rest, length(rest) - back)
    ) AS (span, head, tail, rest)"""
    block_id = xxhash64(*_BLOCKING_KEYS, length("head"))
    small_blocks = []
    while True:
        block_sizes = entries.filter("span > 1").groupBy(block_id.alias("list")).count()
        oversized_ids = materialize(
            block_sizes.filter(col("count") > list_size).drop("count"), "long-lists"
        )
        if oversized_ids.isEmpty():
            return reduce(DataFrame.unionByName, small_blocks, entries)
        small_blocks.append(
            filter_by_keys(entries, block_id, oversized_ids, "left_anti")
        )
        split_entries = (
            filter_by_keys(entries, block_id, oversized_ids, "left_semi")
            .selectExpr(
                "*", "int(span div 2) AS front", "span - int(span div 2) AS back"
            )
            .selectExpr(split_expr, "n")
        )
        entries = materialize(split_entries, "lists")


def _summarize_neighbours(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's neighbour count and most frequent neighbour within its block."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    entries = pa.concat_batches(batches)
    entry_idx, neighbour_idx = _find_neighbour_pairs(entries)

    separator = pa.scalar("", entries["rest"].type)
    words = pc.binary_join_element_wise(
        entries["head"], entries["rest"], entries["tail"], separator
    )
    word_counts = pa.record_batch({"word": words, "n": entries["n"]})
    sort_order = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best = np.full(len(entries), len(entries) - 1)
    np.minimum.at(best, entry_idx, np.argsort(sort_order)[neighbour_idx])
    neighbour_counts = np.bincount(entry_idx, minlength=len(entries))
    best = word_counts.take(pa.array(sort_order[best], mask=neighbour_counts == 0))
    yield pa.record_batch(
        [*word_counts.columns, neighbour_counts, *best.columns],
        names=["word", "n", "n_near", "best", "best_n"],
    )


def _find_neighbour_pairs(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the neighbour pairs counted in these blocks, in both directions."""
    substrings = entries["rest"]
    key_changes = (
        pc.not_equal(entries[key][1:], entries[key][:-1]) for key in _BLOCKING_KEYS
    )
    blocks = SortedLists(
        substrings, np.append(True, np.asarray(reduce(pc.or_, key_changes), bool))
    )
    query_idx, match_idx = blocks.one_edit_from(
        np.flatnonzero(blocks.lengths == entries["span"].to_numpy())
    )

    # If a character is appended to the end of `rest`, the first mismatch falls in `tail`.
    is_longer = blocks.lengths[match_idx] > blocks.lengths[query_idx]
    is_prefix = pc.equal(
        substrings.take(query_idx),
        pc.utf8_slice_codeunits(substrings.take(match_idx), 0, -1),
    )
    has_tail = pc.not_equal(entries["tail"], "").take(query_idx)
    keep = ~(is_longer & np.asarray(pc.and_(is_prefix, has_tail), bool))

    # Equal-length pairs are already symmetric. Longer words were not queried, so mirror their pairs.
    mirror = keep & is_longer
    return np.append(query_idx[keep], match_idx[mirror]), np.append(
        match_idx[keep], query_idx[mirror]
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return the `root` of each word that has a form.

    Counts grow geometrically along `form` links, so chains are short. Joining on `form` rather than
    the current root avoids skew: a root can have any number of descendants, but its direct variants
    are limited to its neighbours.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form", "form AS root")
    while True:
        parent_roots = roots.selectExpr("word AS form", "root AS further")
        updated_roots = roots.join(parent_roots, "form", "left").selectExpr(
            "word",
            "form",
            "coalesce(further, root) AS root",
            "further != root AS moved",
        )
        roots = materialize(updated_roots, "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
