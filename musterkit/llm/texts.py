"""Handing texts to Python tasks in small slices, and cutting them into words there."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from musterkit.functions.columns import ColumnOrName, to_column

# Working arrays are many times the size of their text, so a task takes this much at a time.
SLICE_BYTES = 2**20

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Make the session send rows to Python a few slices at a time, unless its user chose a size.

    Spark's usual batch of 64 MB is held several times outside the heap, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, 2 * SLICE_BYTES)


def sanitize_text(column: ColumnOrName) -> Column:
    """A column as text that is never null: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(to_column(column).cast("string")), lit(""))


def _slice_bounds(values: pa.Array) -> list[tuple[int, int]]:
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_numbers = np.cumsum(lengths.to_numpy(), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slice_numbers)) + 1).tolist(), len(values)]
    return [(start, end - start) for start, end in pairwise(cuts) if end > start]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices of about `SLICE_BYTES` of their ``text`` column."""
    for batch in batches:
        for bounds in _slice_bounds(batch["text"]):
            yield batch.slice(*bounds)


def sliced_udf(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Make a column function of one that maps a task's slices of texts, or of lists, to results."""

    def on_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return function(
            array.slice(*bounds) for array in arrays for bounds in _slice_bounds(array)
        )

    on_slices.__name__ = function.__name__
    return arrow_udf(on_slices, return_type)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Cut flat values into one list for each length."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def arrays_to_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One list for each of one or more arrays."""
    return split_into_lists(np.concatenate(rows), [len(row) for row in rows])


class Words(NamedTuple):
    """The words of several texts, end to end, as positions in their vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-case A to Z and split at ASCII white space."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
    encoded = pieces.flatten().filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    lengths = np.bincount(owners, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), lengths)
