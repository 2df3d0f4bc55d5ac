"""Process Arrow batches in size-bounded chunks, and list columns as flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docmart.operators.python_rows import limit_arrow_batch_size

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, object]]

# Intermediate arrays use about 20 times as much memory as the chunk itself.
_CHUNK_BYTES = 2 * 1024 * 1024
# Executors hold several off-heap copies of each task's batch, and text batches reach Spark's
# 64 MB default. This limit applies to any session that has not configured its own.
_BATCH_BYTES = 16_000_000


def map_chunks(
    df: DataFrame,
    transform: BatchTransform,
    schema: str | StructType,
    by: str = "text",
    portion_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform``, which returns output columns keyed by name, to each chunk of ``df``.

    A chunk holds about ``portion_bytes`` of the text or list column ``by``, and at least one row.
    """
    return _map_in_arrow(
        df,
        transform,
        schema,
        lambda batches: _chunk_by_size(batches, by, portion_bytes),
    )


def add_columns_by_chunk(
    df: DataFrame,
    transform: BatchTransform,
    added_ddl: str,
    by: str = "text",
    portion_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``added_ddl``, computing them per chunk with ``transform``."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name not in added_schema.names
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def add_columns(chunk: pa.RecordBatch) -> dict[str, object]:
        return {name: chunk[name] for name in passthrough_names} | dict(
            transform(chunk)
        )

    return map_chunks(
        df,
        add_columns,
        StructType([*passthrough_fields, *added_schema]),
        by,
        portion_bytes,
    )


def map_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str, chunk_rows: int
) -> DataFrame:
    """Like ``map_chunks``, but keep rows with the same integer ``key`` in the same chunk.

    Small groups are batched into one call. The caller must ensure that no group is large.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return _map_in_arrow(
        sorted_df,
        transform,
        schema,
        lambda batches: _chunk_by_group(batches, key, chunk_rows),
    )


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(values, offsets)``, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. Inverse of ``unpack_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    values, offsets = unpack_lists(lists)
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each run, modulo 2**64. Empty runs sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def take_rows(
    chunk: pa.RecordBatch, names: Iterable[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: chunk[name].take(pa.array(indices, pa.int64())) for name in names}


def _map_in_arrow(
    df: DataFrame,
    transform: BatchTransform,
    schema: str | StructType,
    chunker: Callable,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    limit_arrow_batch_size(df.sparkSession, _BATCH_BYTES)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunker(batches):
            columns = transform(chunk)
            arrays = [_typed(columns[field.name], field.type) for field in arrow_schema]
            yield pa.record_batch(arrays, names=arrow_schema.names)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_batches, schema)


def _typed(values: object, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _chunk_by_size(
    batches: Iterable[pa.RecordBatch], by: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if pa.types.is_list(batch[by].type):
            sizes = pc.multiply(pc.list_value_length(batch[by]), 8)
        else:
            sizes = pc.binary_length(batch[by])
        chunk_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[1:] // chunk_bytes
        for start, end in pairwise(find_run_offsets(chunk_ids)):
            yield batch.slice(start, end - start)


def _chunk_by_group(
    batches: Iterable[pa.RecordBatch], key: str, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            batch_slice = batch.slice(start, chunk_rows)
            last_group_start = find_run_offsets(batch_slice[key].to_numpy())[-2]
            if last_group_start or (
                buffer and buffer[-1][key][0] != batch_slice[key][0]
            ):
                yield pa.concat_batches(
                    [*buffer, batch_slice.slice(0, last_group_start)]
                )
                buffer = []
            buffer.append(batch_slice.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
