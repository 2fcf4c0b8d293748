"""Helpers for running vectorized code over text columns in Arrow batches of a few megabytes."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfpulse.runtime.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``.

    Lowers Spark's Arrow batch size for the rest of the session unless it is already configured, because both the JVM
    and Python hold several copies of a batch. The plan is evaluated lazily, so the setting cannot be restored here.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    ship_library(spark)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    new_columns: StructType | str,
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace ``text_cols``, which must not contain nulls, with the arrays that ``func`` computes from them.

    ``new_columns`` is the schema of the computed columns. All other columns are passed through.
    """
    new_schema = (
        StructType.fromDDL(new_columns) if isinstance(new_columns, str) else new_columns
    )
    new_names = new_schema.names

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, text_cols):
            passthrough = batch.drop_columns(list(text_cols))
            computed = func(*(batch[name] for name in text_cols))
            yield pa.RecordBatch.from_arrays(
                [*passthrough.columns, *computed],
                [*passthrough.schema.names, *new_names],
            )

    return map_batches(
        df, process_batches, StructType([*df.drop(*text_cols).schema, *new_schema])
    )


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one row."""
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in itertools.pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_text_batches(
    batches: Batches, text_cols: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text, stored as either strings or lists of token ids."""
    for batch in batches:
        yield from slice_batch(
            batch, sum(_byte_lengths(batch[name]) for name in text_cols), SLICE_BYTES
        )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return (
        4 * texts.value_lengths().to_numpy()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts).to_numpy()
    )


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and the offsets that delimit each list."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
