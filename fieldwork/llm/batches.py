"""Helpers for applying NumPy and Arrow functions to a column in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwork.llm.corpus import text_or_empty

# Intermediate arrays are tens of times larger than their input slice. An oversized value is never split.
SLICE_BYTES = 1024**2
# Larger slices amortize work that runs once per distinct word.
LONG_SLICE_BYTES = 3 * SLICE_BYTES
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 256
_BYTES_PER_ELEMENT = 8

ColumnFunction = Callable[[pa.Array], Mapping[str, "pa.Array | np.ndarray"]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session, unless a limit is already set.

    The default is 10,000 rows or 64 MiB per batch, and each task holds several copies off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes``, measured on a string, binary or list column."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).to_numpy().astype(np.int64)
                * _BYTES_PER_ELEMENT
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        slice_ids = np.cumsum(sizes + _BYTES_PER_ROW) // slice_bytes
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def map_column(
    df: DataFrame,
    column: str,
    func: ColumnFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to a non-null column and replace it with the output columns defined by ``schema``."""
    passthrough_columns = [name for name in df.columns if name != column]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_columns},
                    **func(batch[column]),
                }
            )

    return df.mapInArrow(
        map_batches,
        StructType(
            [df.schema[name] for name in passthrough_columns]
            + StructType.fromDDL(schema).fields
        ),
    )


def map_texts(
    df: DataFrame, func: ColumnFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``map_column`` to ``text``, first replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return map_column(
        df.withColumn("text", F.make_valid_utf8(text_or_empty())),
        "text",
        func,
        schema,
        slice_bytes,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the length of each list."""
    return list_array.flatten().to_numpy(), pc.list_value_length(list_array).to_numpy()


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of a numeric array into one binary value."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and the element count of each value."""
    packed = packed.cast(pa.large_binary())
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, np.diff(offsets) // values.itemsize
