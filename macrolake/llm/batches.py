"""Helpers for running NumPy code on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields array-like columns in `ddl` schema order."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def to_record_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=schema)

    def process_partition(batches: Batches) -> Batches:
        yield from map(to_record_batch, function(batches))
        # Workers are reused and would otherwise retain the peak memory of their largest task.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, ddl)


def coalesce_batches(batches: Batches, max_bytes: int) -> Batches:
    """Concatenate consecutive batches up to `max_bytes`. Oversized batches pass through unsplit."""
    buffered: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffered)
        buffered.clear()
        return combined

    for batch in batches:
        if (
            buffered
            and sum(part.nbytes for part in buffered) + batch.nbytes > max_bytes
        ):
            yield flush()
        buffered.append(batch)
    if buffered:
        yield flush()


def slice_by_text_size(batches: Batches, slice_bytes: int = 1 << 20) -> Batches:
    """Split batches into slices of about `slice_bytes` of `text`, never splitting a text value."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)


def rebatch_by_key(batches: Batches, key: str, chunk_bytes: int = 8 << 20) -> Batches:
    """Regroup batches sorted by `key` into chunks of about `chunk_bytes`, at key boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= chunk_bytes:
            chunk = pa.concat_batches(buffered)
            last_group_start = run_starts(chunk[key].to_numpy())[-1]
            if last_group_start:
                yield chunk.slice(0, last_group_start)
            buffered = [chunk.slice(last_group_start)]
    if buffered:
        yield pa.concat_batches(buffered)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a uint8 matrix with one row per value."""
    fixed = values.cast(pa.binary(width))
    data = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    return data.reshape(-1, width)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a binary value; the inverse of `byte_matrix`."""
    data = pa.py_buffer(matrix.tobytes())
    fixed = pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), [None, data])
    return fixed.cast(pa.binary())


def binary_runs(matrix: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run of matrix rows into one binary value, given the runs' start indices."""
    offsets = pa.array(np.append(starts, len(matrix)) * matrix[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
