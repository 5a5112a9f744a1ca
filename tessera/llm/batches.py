"""Small helpers for the functions that run on Arrow batches inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def kept(name: str, build: Callable[[], object]) -> object:
    """The object called ``name``, built once per Python worker and reused by its later tasks."""
    home = sys.modules.setdefault("_tessera_worker", types.ModuleType("_tessera_worker"))
    if not hasattr(home, name):
        setattr(home, name, build())
    return getattr(home, name)


def runs(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows 0..n into consecutive (from, to) runs of about ``limit`` total size, one row at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column in one array, and each row's offset in it; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``joined``: rows of bytes from one array and byte offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
         pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
