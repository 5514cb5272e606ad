"""Helpers for stages that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: about ``size`` bytes each, or one row where a row is longer."""
    size = size or SLICE_BYTES
    for b in batches:
        rows = max(1, int(b.num_rows * size / max(size, b.nbytes)))
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each row begins and ends in it (nulls are empty)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]
