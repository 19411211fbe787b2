"""Helpers for processing Arrow batches in bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload.session import add_package_to_workers

Batches = Iterable[pa.RecordBatch]

# Arrays derived from a chunk of text use tens of times as much memory as the text itself.
TEXT_BYTES_PER_CHUNK = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields columns as lists or arrays in schema order."""
    add_package_to_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def split_by_rows(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows."""
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def iter_dicts(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, converting only a small slice of rows at a time."""
    return (row for batch in split_by_rows(batches, 100) for row in batch.to_pylist())


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield each row as a tuple.

    Integer, boolean and binary columns without nulls are converted via NumPy, which is much faster.
    """

    def to_list(column: pa.Array) -> list:
        is_simple_type = pa.types.is_integer(column.type) or column.type in (
            pa.bool_(),
            pa.binary(),
        )
        if is_simple_type and not column.null_count:
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    return (
        row
        for batch in split_by_rows(batches, 500)
        for row in zip(*map(to_list, batch.columns))
    )


def to_column_batches(
    rows: Iterable[tuple], batch_size: int = 2000
) -> Iterator[list[tuple]]:
    """Convert a stream of small rows into columnar batches."""
    for _, indexed_rows in groupby(enumerate(rows), lambda pair: pair[0] // batch_size):
        yield list(zip(*(row for _, row in indexed_rows)))


def split_by_bytes(
    batches: Batches, column: str = "text", max_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `max_bytes` of text, without splitting any row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from _split_on_key_change(
            batch, sizes_to_offsets(sizes)[:-1] // max_bytes
        )


def group_sorted_batches(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily yield (key value, batches) groups from input sorted by the integer column `key`."""
    runs = (
        run
        for batch in batches
        for run in _split_on_key_change(batch, batch[key].to_numpy())
    )
    for value, group in groupby(
        ((run[key][0].as_py(), run) for run in runs), itemgetter(0)
    ):
        yield value, map(itemgetter(1), group)


def _split_on_key_change(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(is_run_start(keys)), len(keys)]):
        yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by slicing `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
