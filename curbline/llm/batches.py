"""Helpers for processing Arrow batches within a task, in slices sized independently of the batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays use roughly 50x the memory of the input text.
SLICE_BYTES = 2**20


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_text_batches(
    text: Column | str,
    return_type: str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply an Arrow UDF to whole texts cleaned by ``sanitize_utf8``, without a shuffle.

    Each task calls ``make_transform`` once and applies the returned function to each slice of texts.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for row_slice in text_slices(texts):
                yield transform(texts[row_slice])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its output.
    return arrow_udf(transform_batches, return_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each. Individual texts are never split."""
    return slices(byte_lengths(texts) + 1, SLICE_BYTES)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into slices of total size at most ``max_size``. Oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text. The input must not contain nulls."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate all texts into a single byte array."""
    text_list = pa.LargeListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(text_list, b"")[0].as_buffer(), np.uint8)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each item."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the source item for each element of the ``concat_ranges`` output."""
    return np.repeat(np.arange(len(sizes)), sizes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed
