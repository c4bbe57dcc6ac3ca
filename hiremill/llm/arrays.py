"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

T = TypeVar("T")

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DECODE_BATCH_ROWS = 256
_ARROW_BATCH_ROWS = 4096


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_size: int = _ARROW_BATCH_ROWS,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition as a tuple iterator, using small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(values_of, batch.columns))
        )
        for output_rows in batched(partition_fn(input_rows), batch_size, lambda row: 1):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def values_of(column: pa.Array) -> Iterator:
    """Yield a column's Python values, decoding in batches. Integer lists become NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        yield from (value.values.to_numpy() for value in column)
        return
    for start in range(0, len(column), _DECODE_BATCH_ROWS):
        yield from column.slice(start, _DECODE_BATCH_ROWS).to_pylist()


def batched(
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Batch items in order, yielding each batch once its total size reaches ``target_size``."""
    batch, current_size = [], 0
    for item in items:
        batch.append(item)
        current_size += size_fn(item)
        if current_size >= target_size:
            yield batch
            batch, current_size = [], 0
    if batch:
        yield batch


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - np.asarray(lengths, dtype=np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - offsets(lengths), lengths) + np.arange(lengths.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))


def hash_words(text: bytes) -> np.ndarray:
    """Compute a 64-bit hash of each word in UTF-8 text, lowercasing only ASCII letters."""
    return np.fromiter(map(xxh3_64_intdigest, text.lower().split()), dtype=np.uint64)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, dtype=np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
