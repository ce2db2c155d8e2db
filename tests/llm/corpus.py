"""Synthetic test texts and vectors, and brute-force reference implementations of the joins."""

import random
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "north": "ka ko ru sk ty öö hä vi ll nen".split(),
    "south": "la mi ño que ba del si có ra es".split(),
    "east": "да ли но ст ра ве ко ми ту же".split(),
}


def prose(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate random sentences in a synthetic language."""
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return (
        "".join(word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words).strip()
        + "."
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of the text with `num_edits` words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def read_sample_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    ids: Sequence, items: Sequence, has_edge: Callable
) -> list[tuple]:
    """Compare all pairs and return each row's component id (smallest reachable id) and degree."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                for node in (merged := components[left] | components[right]):
                    components[node] = merged
    member_ids = (
        [ids[node] for node in component if ids[node] is not None]
        for component in components
    )
    return [
        (min(members, default=None), degree)
        for members, degree in zip(member_ids, degrees)
    ]


def brute_force_spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    """Find each word's correction, root and neighbors by trying every deletion and substitution."""
    neighbors = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for index in range(len(word)):
            words_by_pattern[word[:index], word[index + 1 :]].add(word)
    for (prefix, suffix), words in words_by_pattern.items():
        variants = words | ({prefix + suffix} & counts.keys())
        for word in variants:
            neighbors[word] |= variants - {word}

    def find_correction(word: str) -> str | None:
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        return best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_correction(word)) if find_correction(word) else word

    return [
        (
            word,
            find_correction(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(find_correction(word)),
        )
        for word, count in counts.items()
    ]
