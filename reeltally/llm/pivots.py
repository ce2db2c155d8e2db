"""Pivot selection for the vector operators. Each space's pivots are chosen from its own rows.

A space is a set of comparable vectors, such as those with the same label and dimension. The number
of spaces is unbounded, so pivots stay in a table and are cogrouped with chunks of their space.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, pmod
from pyspark.sql.types import StructType

from reeltally.llm.frames import uniform
from reeltally.llm.vectors import as_matrix
from reeltally.plans.workspace import materialize

# Pivots are chosen from a sample of about this many rows per pivot, plus a fixed minimum.
SAMPLE_PER_PIVOT = 4
_SAMPLE_FLOOR = 64

_ROWS_PER_CHUNK = 8192
_CHUNKS_PER_RELAY = 64
_POINT_BATCH_SIZE = 1024


def choose_pivots(
    vectors_df: DataFrame,
    spaces_df: DataFrame,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Materialize one row per `space` with its `pivots` as packed doubles and number of `chunks`.

    Args:
        vectors_df: `space`, `vector` and `lot`, a unique per-row hash.
        spaces_df: `space`, its row count (`rows`) and the requested number of pivots (`wanted`).
        preprocess: Transformation applied to the sampled vectors before pivot selection.
    """

    def select_space_pivots(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("lot")
        points = preprocess(as_matrix(sample["vector"].combine_chunks()))
        pivots = select_farthest_points(points, sample["wanted"][0].as_py())
        return sample.select(["space", "chunks"])[:1].append_column(
            "pivots", [[pivots.tobytes()]]
        )

    is_sampled = (
        uniform(col("lot")) * col("rows")
        < SAMPLE_PER_PIVOT * col("wanted") + _SAMPLE_FLOOR
    )
    sample_df = (
        vectors_df.select("space", "vector", "lot")
        .join(spaces_df.select("space", "rows", "wanted"), "space")
        .filter(is_sampled)
        .withColumn("chunks", ceil(col("rows") / _ROWS_PER_CHUNK))
    )
    pivots_df = sample_df.groupBy("space").applyInArrow(
        select_space_pivots, "space long, chunks long, pivots binary"
    )
    return materialize(pivots_df, "pivots")


def map_with_pivots(
    vectors_df: DataFrame,
    pivots_df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch, np.ndarray], dict[str, pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns that `compute_columns` derives from each batch and its space's pivots.

    Rows in a space without pivots are dropped.
    """

    def process_chunk(chunk: pa.Table, space_pivots: pa.Table) -> pa.Table:
        if not len(chunk) or not len(space_pivots):
            return pa.table({})
        pivot_vectors = np.frombuffer(space_pivots["pivots"][0].as_py()).reshape(
            -1, len(chunk["vector"][0])
        )
        batches = chunk.drop_columns("chunk").to_batches(_POINT_BATCH_SIZE)
        return pa.Table.from_batches(
            pa.record_batch(
                dict(zip(batch.column_names, batch.columns))
                | compute_columns(batch, pivot_vectors)
            )
            for batch in batches
        )

    # Replicate a large space's pivots in two stages so that no single task writes every copy.
    replicated_df = (
        pivots_df.selectExpr(
            "*", f"explode(sequence(0L, chunks - 1, {_CHUNKS_PER_RELAY})) AS relay"
        )
        .repartition("space", "relay")
        .selectExpr(
            "space",
            "pivots",
            f"explode(sequence(relay, least(relay + {_CHUNKS_PER_RELAY}, chunks) - 1)) AS chunk",
        )
    )
    chunked_df = vectors_df.join(
        pivots_df.selectExpr("space AS own", "chunks"), expr("space = own")
    )
    chunked_df = chunked_df.select(
        *vectors_df.columns, pmod("lot", "chunks").alias("chunk")
    )
    schema = StructType(
        [*vectors_df.schema, *StructType.fromDDL(columns_ddl)]
    ).toNullable()
    cogrouped = chunked_df.groupBy("space", "chunk").cogroup(
        replicated_df.groupBy("space", "chunk")
    )
    return cogrouped.applyInArrow(process_chunk, schema)


def select_farthest_points(sample: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to `max_points` distinct points by farthest-point sampling.

    A dense cluster gets one pivot regardless of its size, and every prefix is also well spread.
    """
    selected_indices = [0]
    min_sq_dists = np.full(len(sample), np.inf)
    while len(selected_indices) < max_points:
        offsets = sample - sample[selected_indices[-1]]
        min_sq_dists = np.minimum(min_sq_dists, np.einsum("ij,ij->i", offsets, offsets))
        if not min_sq_dists.max() > 0:
            break
        selected_indices.append(int(min_sq_dists.argmax()))
    return sample[selected_indices]
