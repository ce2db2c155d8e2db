"""Read and write web archives as seekable Zstandard bundles on the executors.

An archive is a folder with `bundles/*.warc.zst` and a Parquet table `index`, which maps each record
id to its bundle, frame and offset within that frame. The seek table at the end of a bundle locates
the frame, so reading a record decompresses only one frame and tasks can read a bundle in parallel.

Each task attempt writes bundles under unique names, and Spark commits the index rows of only one
attempt. Readers use the index, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    format_string,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.filesystem import FileSystem
from reeltally.llm.batches import run_bounds, slice_bounds, iter_sorted_groups
from reeltally.llm.frames import with_unique_id, estimate_num_partitions
from reeltally.llm.seekable import SeekableReader, SeekableWriter
from reeltally.llm.warc_records import RECORD_SCHEMA, decode_record, encode_record
from reeltally.plans.workspace import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_FRAMES_PER_READ = 16
_BYTES_PER_TASK = 256 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 128 << 20,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new archive.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records. Null ids sort last, ties are broken by
    URL, and only one of a set of duplicate rows is the response. Null html is an empty payload.
    Invalid URL characters are percent-encoded, and a null or empty URL is read back as null. A
    record larger than a frame gets its own frame. Other columns are ignored, and empty input
    produces an empty archive.

    `captured_at` defaults to the current time, and sizes are in uncompressed bytes. `folder` must
    not already contain an archive. Executors access it through PyArrow, so it can be on a shared
    mount, HDFS, S3 or GCS.
    """
    folder = FileSystem(pages.sparkSession, folder).qualified(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles,
        folder=folder,
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose `record_id` is in `record_ids`.

    The result follows `warc_records.RECORD_SCHEMA`. Only frames containing a requested record are
    read. A revisit record has the length and digest of the full payload; the payload itself is
    stored in the record referenced by `refers_to_record`.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    partition_key = xxhash64("bundle", floor(col("frame") / _FRAMES_PER_READ)).alias(
        "visit"
    )
    index = index.select(partition_key, "bundle", "frame", "offset", "length")
    index = index.repartition(
        estimate_num_partitions(index, total_bytes, _BYTES_PER_TASK), "visit"
    )
    return index.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        partial(_read_frames, folder=folder), from_arrow_schema(RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each record's fields, including `payload` for responses and `original` for revisits.

    Identical payloads are deduplicated map-side before the shuffle, and revisits are built from
    digests alone, so heavily duplicated pages do not cause skew.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "content", sha2("payload", 256)
    )
    payload_metadata = {
        "sha1": sha1("payload"),
        "payload_bytes": octet_length("payload"),
    }
    sort_keys = [isnull("page_id").alias("last"), "page_id", "url"]
    large_pages = pages.where(octet_length("payload") >= min_revisit_bytes)

    responses = large_pages.groupBy("content").agg(
        F.min(struct(*sort_keys, "payload")).alias("first")
    )
    responses = responses.select("content", "first.*", lit(-1).alias("row")).drop(
        "last"
    )
    if min_revisit_bytes > 0:
        small_pages = pages.where(octet_length("payload") < min_revisit_bytes)
        responses = responses.unionByName(
            with_unique_id(small_pages, "row", "small-pages")
        )

    digests = with_unique_id(
        large_pages.withColumns(payload_metadata).drop("payload"), "row", "digests"
    )
    originals = digests.groupBy("content").agg(
        F.min(struct(*sort_keys, "row")).alias("first"), count("*").alias("pages")
    )
    originals = materialize(originals.where("pages > 1").drop("pages"), "originals")
    original = struct(
        "first.page_id",
        "first.url",
        _record_id(col("first.page_id"), col("first.url"), lit(-1)).alias("record_id"),
    )
    revisits = digests.join(originals, "content").where("row != first.row")
    revisits = revisits.withColumn("original", original).drop("first")

    records = responses.withColumns(payload_metadata).unionByName(
        revisits, allowMissingColumns=True
    )
    record_id = _record_id(col("page_id"), col("url"), col("row"))
    return records.withColumn("record_id", record_id).drop("content", "row")


def _record_id(page_id: Column, url: Column, row_id: Column) -> Column:
    """Build a name-based UUID. `row_id` distinguishes duplicate rows and is -1 for an original."""
    digest = md5(format_string("%s %s %s %s", "content", page_id, row_id, url))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _resolve_bundle_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an archive's Hadoop URI to the PyArrow file system and path of its bundles."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), f"{folder.removeprefix('file:')}/bundles"
    return fs.FileSystem.from_uri(f"{folder}/bundles".replace("s3a://", "s3://", 1))


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records as bundles and yield one batch of index rows per frame."""
    filesystem, path = _resolve_bundle_folder(folder)
    pages = (
        page
        for batch in batches
        for start, end in slice_bounds(batch["payload"])
        for page in batch[start:end].to_pylist()
    )
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        bytes_written = 0
        index_rows = []
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record = encode_record(page, date)
                frame, offset = writer.append(record)
                if index_rows and not offset:
                    yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)
                    index_rows = []
                ids = page["record_id"], page["page_id"]
                index_rows.append((*ids, bundle, frame, offset, len(record)))
                if (bytes_written := bytes_written + len(record)) >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)


def _read_frames(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_bundle_folder(folder)
    for group in iter_sorted_groups(batches, "visit"):
        frames = group["frame"].to_numpy()
        spans = list(zip(group["offset"].to_pylist(), group["length"].to_pylist()))
        with filesystem.open_input_file(f"{path}/{group['bundle'][0]}") as stream:
            reader = SeekableReader(stream)
            for start, end in run_bounds(frames):
                content = reader.frame(frames[start])
                records = [
                    decode_record(content[offset : offset + size])
                    for offset, size in spans[start:end]
                ]
                yield pa.RecordBatch.from_pylist(records, schema=RECORD_SCHEMA)
