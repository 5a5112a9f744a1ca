"""Telling crowded hash values from rare ones before rows are shuffled.

Hashes fall on a table of counters that stop at the least count of interest, so a value on a lower counter is surely
rare. The table has a bounded size. Where there are more distinct values than that, fewer rare ones are recognised,
and whoever asks does more work, but no crowded value is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.batches import binary_column

# The table: sections of 2^16 counters, at most 2^14 of them, so one bit for each takes 128 MB at most.
SECTION = 1 << 16
MOST_SECTIONS = 1 << 14
# Hashes that a task sums up at a time.
HELD = 8_000_000


def crowded_places(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                   least: int, expected: int) -> np.ndarray:
    """One bit per counter, set where the ``hashes`` of the rows fall ``least`` times or more.

    There is about one counter for each of the ``expected`` hashes, up to the table's bound.
    """
    sections = min(MOST_SECTIONS, 1 << (expected // SECTION).bit_length())
    most = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            place, n = np.unique(np.concatenate(held), return_counts=True)
            entries = (place % SECTION << 8 | np.minimum(n, most)).astype("<u4")
            cuts = np.flatnonzero(np.diff(place // SECTION, prepend=-1))
            return pa.RecordBatch.from_arrays(
                [pa.array(place[cuts] // SECTION), binary_column(entries.view(np.uint8), np.append(cuts, len(place)) * 4)],
                ["section", "entries"])

        for found in hashes(batches):
            held.append((found % np.uint64(sections * SECTION)).astype(np.int64))
            size += len(found)
            if size > HELD:
                yield report()
                held, size = [], 0
        if size:
            yield report()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for section, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = np.frombuffer(entries.as_buffer(), "<u4")
                # Each place occurs once in an entry list, so plain indexing adds them all.
                now = counts.setdefault(section, np.zeros(SECTION, np.uint8))
                place = entries >> 8
                now[place] = np.minimum(now[place] + (entries & 255), most)
        for section, n in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([section]), pa.array([np.packbits(n >= most, bitorder="little").tobytes()])], ["section", "bits"])

    found = rows.mapInArrow(count, "section long, entries binary").repartition("section") \
        .mapInArrow(add, "section long, bits binary").toArrow()
    places = np.zeros((sections, SECTION // 8), np.uint8)
    for section, bits in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        places[section] = np.frombuffer(bits, np.uint8)
    return places.ravel()


def in_crowd(places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A mask of the hashes that may be crowded."""
    place = (hashes % np.uint64(8 * len(places))).astype(np.int64)
    return (places[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
