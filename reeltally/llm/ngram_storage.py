"""Save and load a fitted n-gram model so it outlives its Spark session and shared folder.

    <folder>/vocabulary/  the table of words and ids
    <folder>/slices/      each slice's trie and weights, in the format that tasks memory-map
    <folder>/model.json   the range bounds, file names, discounts and token counts; written last

Slices are copied by executor tasks, so saving never loads the full model on a single machine.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reeltally.filesystem import FileSystem
from reeltally.llm.ngram_model import NgramModel
from reeltally.llm.shared_files import load_batch, write_batch
from reeltally.llm.trie_slices import SLICE_FILES_SCHEMA, TrieSlices
from reeltally.llm.word_ids import TokenCounts, WordIds

_MANIFEST = "model.json"


def save_model(model: NgramModel, folder: str) -> None:
    """Write a model to a new folder accessible to all executors. Fails if the folder exists.

    The training corpus is not saved. An interrupted save never leaves a loadable partial model.
    """
    spark = model.corpus.sparkSession
    counts = model.vocabulary.counts
    fs = FileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists, and a model needs a folder of its own")
    model.vocabulary.words.write.parquet(f"{folder}/vocabulary")
    files_df = spark.createDataFrame(
        [(slice_id, *names) for slice_id, names in enumerate(model.files)],
        SLICE_FILES_SCHEMA,
    )
    copy_files = partial(
        _copy_slices, source=model.slices.folder, target=f"{folder}/slices"
    )
    manifest = {
        "files": [
            row[1:]
            for row in sorted(
                files_df.mapInArrow(copy_files, SLICE_FILES_SCHEMA).collect()
            )
        ],
        "cuts": model.slices.cuts.tolist(),
        "discounts": model.discounts,
        "pseudo_count": model.pseudo_count,
        "block_bytes": model.block_bytes,
        "block_schema": model.corpus.schema.simpleString(),
        "first_ids": counts.first_ids.tolist(),
        "counts": counts.counts.tolist(),
        "total": counts.total,
        "distinct": counts.distinct,
    }
    fs.write_text(f"{folder}/{_MANIFEST}", json.dumps(manifest))


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a saved model, even from a moved folder. Scores are unchanged; the corpus is empty."""
    fs = FileSystem(spark, folder)
    folder = fs.qualified(folder)
    if not fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no finished model")
    manifest = json.loads(fs.read_text(f"{folder}/{_MANIFEST}"))
    bounds, *count_arrays = (
        np.array(manifest[key], np.int64) for key in ("cuts", "first_ids", "counts")
    )
    counts = TokenCounts(*count_arrays, manifest["total"], manifest["distinct"])
    return NgramModel(
        vocabulary=WordIds(spark.read.parquet(f"{folder}/vocabulary"), counts),
        corpus=spark.createDataFrame([], manifest["block_schema"]),
        slices=TrieSlices(f"{folder}/slices", bounds),
        files=[tuple(names) for names in manifest["files"]],
        discounts=manifest["discounts"],
        pseudo_count=manifest["pseudo_count"],
        block_bytes=manifest["block_bytes"],
    )


def _copy_slices(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Copy slices under new names so task retries never overwrite. Yields `SLICE_FILES_SCHEMA`."""
    for batch in batches:
        copied_files = {
            column: [
                write_batch(target, load_batch(source, name))
                for name in batch[column].to_pylist()
            ]
            for column in ("trie", "weights")
        }
        yield pa.record_batch(
            {"slice": batch["slice"], **copied_files}, schema=batch.schema
        )
