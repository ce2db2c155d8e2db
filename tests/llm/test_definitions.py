"""Check corpus queries with exact results against their SQL definitions in DuckDB."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltally.definitions import load_sql_definition
from reeltally.llm import queries
from tests.llm.corpus import prose
from tests.support import assert_same_rows

WORD_LEVEL_QUERIES = [
    queries.resampled_documents,
    queries.document_probabilities,
    queries.spelling_variants,
]


def assert_matches_definition(spark, query, folder: Path) -> None:
    result = query(spark, str(folder))
    with duckdb.connect() as connection:
        for file in folder.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(load_sql_definition(query.__name__))

        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> Path:
    """Synthetic corpus with blank, long and duplicate texts, plus non-ASCII letters and spaces."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "the end the beginning",
        prose(rng, 30_000, "south"),
    ]
    texts += [
        "ÉLÉGANT élégant\xa0Élégant\x1c\x85İİİİİİ \u212aELVINS\x00😀\u2028straße"
    ] * 30
    texts += [
        prose(rng, rng.randint(1, 40), rng.choice(["north", "east"])) for _ in range(60)
    ]
    documents = {"doc_id": [2**62, *range(-3, len(texts) - 4)], "text": texts}
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    pq.write_table(
        pa.table({"text": [None, *texts[-3:]]}), folder / "benchmark.parquet"
    )
    return folder


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.formatted_chats,
        *WORD_LEVEL_QUERIES,
    ],
)
def test_query_matches_sql_definition(spark, sample, query):
    assert_matches_definition(spark, query, sample)


@pytest.mark.parametrize("query", WORD_LEVEL_QUERIES)
def test_query_matches_sql_definition_on_edge_cases(spark, odd_corpus, query):
    assert_matches_definition(spark, query, odd_corpus)


@pytest.mark.parametrize("key", ["", "123456789", "é😀\x00"])
def test_sql_crc32_matches_zlib(key):
    statement = (
        f"SELECT {load_sql_definition('crc32_of_key')} FROM (SELECT ? AS hash_key)"
    )
    with duckdb.connect() as connection:
        assert connection.execute(statement, [key]).fetchall() == [
            (zlib.crc32(key.encode()),)
        ]
