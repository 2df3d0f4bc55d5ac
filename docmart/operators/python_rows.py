"""Apply a small Python function to each row, using Arrow batches for data transfer."""

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows can hold whole files, so limit how many become Python objects at once, by count and size.
_MAX_CHUNK_ROWS = 128
_MAX_CHUNK_BYTES = 4 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(
    spark: SparkSession, size_bytes: int = _MAX_CHUNK_BYTES
) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Rows holding whole files reach Spark's 64 MB default, and each worker buffers several batches.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, size_bytes)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    inputs: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
    size_column: str | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, followed by the ``output_ddl`` columns from ``func(*inputs)``.

    The ``keep`` columns pass through as Arrow arrays and never become Python objects. This step is
    opaque to the optimizer, so it cannot evaluate ``func`` twice per row as it may with a UDF.
    Row size is read from ``size_column`` if given (it must be in ``keep``), and is otherwise the
    total byte length of the string and binary inputs.
    """
    keep, inputs = list(keep), list(inputs)
    output_schema = StructType.fromDDL(output_ddl)
    output_arrow_schema = to_arrow_schema(output_schema)
    limit_arrow_batch_size(df.sparkSession)

    def map_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        results = map(func, *(chunk[name].to_pylist() for name in inputs))
        columns = {name: chunk[name] for name in keep}
        for field, values in zip(output_arrow_schema, zip(*results)):
            columns[field.name] = pa.array(values, field.type)
        return pa.record_batch(columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _iter_chunks(_row_bytes(batch, inputs, size_column)):
                with _pause_gc():
                    output_batch = map_chunk(batch.slice(start, end - start))
                yield output_batch
        # Workers are reused, and an idle one would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    schema = StructType([*(df.schema[name] for name in keep), *output_schema.fields])
    return df.select(*dict.fromkeys(keep + inputs)).mapInArrow(map_batches, schema)


def _row_bytes(
    batch: pa.RecordBatch, inputs: list[str], size_column: str | None
) -> list[int]:
    text_arrays = (
        batch[name] for name in inputs if batch[name].type in (pa.string(), pa.binary())
    )
    sizes = [batch[size_column]] if size_column else map(pc.binary_length, text_arrays)
    columns = [
        [0] * batch.num_rows,
        *(size.fill_null(0).to_numpy().tolist() for size in sizes),
    ]
    return list(map(sum, zip(*columns)))


def _iter_chunks(row_bytes: list[int]) -> Iterator[tuple[int, int]]:
    start, chunk_bytes = 0, 0
    for end, size in enumerate(row_bytes, start=1):
        chunk_bytes += size
        if (
            chunk_bytes >= _MAX_CHUNK_BYTES
            or end - start == _MAX_CHUNK_ROWS
            or end == len(row_bytes)
        ):
            yield start, end
            start, chunk_bytes = end, 0


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Pause cyclic GC. Parsed documents have no cycles, and scanning takes 10% of the runtime."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
