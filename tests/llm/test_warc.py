"""Test that WARC archives round-trip, both record by record and as plain Zstandard streams."""

import base64
import hashlib
import io
import random

import pytest
import zstandard

from reeltally.llm.seekable import SeekableReader, SeekableWriter
from reeltally.llm.warc import read_archive, read_index, write_archive
from reeltally.llm.warc_records import decode_record, encode_record
from tests.llm.corpus import prose, with_extra_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, each with its expected record type and referenced page ID.
EXPECTED = [
    (5, "http://a.example/5", "<p>été</p>", "revisit", 2),
    (2, "http://a.example/2", "<p>été</p>", "response", None),
    (2, "http://a.example/2", "<p>été</p>", "revisit", 2),
    (None, "http://a.example/", "<p>été</p>", "revisit", 2),
    (0, None, None, "response", None),
    (7, None, "", "revisit", 0),
    (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
    (9, "http://a.example/9", "long " * 400_000, "response", None),
    *((n, None, prose(random.Random(n), 50), "response", None) for n in range(10, 90)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = spark.createDataFrame([row[:3] for row in EXPECTED], PAGE_SCHEMA)
    pages_df = with_extra_columns(pages_df, "payload content row original")
    write_archive(pages_df, str(archive_dir), frame_bytes=3000, bundle_bytes=20_000)
    return archive_dir


def test_all_pages_round_trip(spark, archive):
    expected = []
    for page_id, url, html, warc_type, refers_to in EXPECTED:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if warc_type == "response" else None
        expected.append(
            (warc_type, page_id, url, stored_payload, len(payload), digest, refers_to)
        )

    records_df = read_archive(spark, str(archive))

    assert_same_rows(
        records_df.drop("record_id", "refers_to_record").collect(), expected
    )
    assert read_index(spark, str(archive)).select(
        "record_id"
    ).distinct().count() == len(EXPECTED)


def test_revisit_resolves_to_original_payload_by_record_id(spark, archive):
    revisit_df = read_archive(spark, str(archive)).filter("page_id = 5")
    record_ids_df = revisit_df.selectExpr("refers_to_record AS record_id")
    [original] = read_archive(spark, str(archive), record_ids_df).collect()
    assert (original.page_id, original.payload.decode()) == (2, "<p>été</p>")


def test_bundles_decompress_to_valid_warc_with_standard_decoder(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    record_count = 0
    for bundle in bundles:
        decoder = zstandard.ZstdDecompressor()
        remaining = decoder.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        ).read()
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            length = int(dict(line.split(": ", 1) for line in lines)["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert len(bundles) > 2
    assert record_count == len(EXPECTED)


def test_frames_can_be_read_independently():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    positions = [
        writer.append(record)
        for record in (b"one", b"two", b"longer than a frame", b"end")
    ]
    writer.finish()
    stream.getbuffer()[:4] = bytes(4)  # Deliberately corrupt the first frame.

    assert positions == [(0, 0), (0, 3), (1, 0), (2, 0)]
    assert SeekableReader(stream).frame(2) == b"end"
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_rejects_payload_with_digest_mismatch():
    # The synthetic URL attempts header injection, and the payload is deliberately tampered with.
    page = {
        "record_id": "urn:x",
        "page_id": 1,
        "url": "http://a/\r\nPage-ID: 2",
        "original": None,
    }
    page |= {
        "payload": b"true",
        "payload_bytes": 4,
        "sha1": hashlib.sha1(b"true").hexdigest(),
    }
    record = encode_record(page, "2024-01-01T00:00:00Z")

    assert decode_record(record)["url"] == "http://a/%0D%0APage-ID:%202"
    with pytest.raises(ValueError, match="damaged"):
        decode_record(record.replace(b"true", b"fake"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "a"), (2, "u", "a"), (3, "u", "ab"), (4, "u", "ab")]
    )
    write_archive(
        pages_df.toDF("page_id", "url", "html"), str(tmp_path), min_revisit_bytes=2
    )
    records_df = read_archive(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_same_rows(records_df.collect(), [(1, None), (2, None), (3, None), (4, 3)])


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
