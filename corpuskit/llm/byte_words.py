"""Whole columns of texts cut into words at once, on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_slices(batch: pa.RecordBatch, text: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have at most so many bytes together, or a single row; NULL texts count as empty."""
    texts = batch.column(text).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], "int64", len(texts) + 1, texts.offset * 8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, "uint8"), np.zeros(len(texts) + 1, "int64")
    ends = np.frombuffer(texts.buffers()[1], "int64", len(texts) + 1, texts.offset * 8)
    return np.frombuffer(texts.buffers()[2], "uint8")[ends[0] : ends[-1]], ends - ends[0]


def coded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each piece of the bytes, equal for equal pieces, and the distinct pieces by number."""
    ends = np.append(starts, len(data)).astype("int32")
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    encoded = pieces.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary
