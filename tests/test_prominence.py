"""Summits and their prominence, compared with a search for higher ground from every point."""

from __future__ import annotations

import heapq

import numpy as np
import pytest

from conftest import tables_dir
from tessera.operators import prominence
from tessera.plans import tiling

HEIGHTS = "lat_idx INT, lng_idx INT, elev INT"


def plain_summits(heights: dict) -> set[tuple]:
    """Walk from every point over the highest ground within reach until a higher point is found."""
    found = set()
    for start, elev in heights.items():
        lowest, seen, near = elev, {start}, [(-elev, start)]
        rise = None
        while near:
            level, at = heapq.heappop(near)
            lowest = min(lowest, -level)
            if (heights[at], at) > (elev, start):
                rise = elev - lowest
                break
            for other in ((at[0] + i, at[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)):
                if other in heights and other not in seen:
                    seen.add(other)
                    heapq.heappush(near, (-heights[other], other))
        if rise is None or rise > 0:
            found.add((*start, elev, rise))
    return found


def summits(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("levels,share,sizes", [(4, 1.0, (1, 4, 8, 1 << 20)), (300, 0.97, (1, 5, 10, 20, 1 << 20)), (50, 0.6, prominence.SIZES)])
def test_summits_across_blocks(spark, levels, share, sizes):
    # Made-up terrain around the corner of four blocks, with flat tops, holes and separate areas.
    random = np.random.default_rng(levels)
    heights = {(i, j): int(random.integers(levels)) - 2 for i in range(-16, 17) for j in range(-16, 17) if random.uniform() < share}
    rows = spark.createDataFrame([(*at, elev) for at, elev in heights.items()], HEIGHTS)
    assert summits(prominence.summit_prominence(rows, sizes)) == plain_summits(heights)


def test_summits_of_the_export_lines(spark):
    folder = tables_dir("sf0.001")
    heights = {(i, j): elev for i, j, elev in tiling.grid_heights(spark, folder).collect()}
    expected = plain_summits(heights)
    assert expected and summits(tiling.summit_prominence(spark, folder)) == expected


def test_corners_of_the_globe(spark):
    # Made-up points that touch nothing, not even across the last meridian.
    rows = [(-108000, -216000, 5), (108000, 216000, 6), (108000, -216000, 7)]
    assert summits(prominence.summit_prominence(spark.createDataFrame(rows, HEIGHTS))) == {(*row, None) for row in rows}
    assert prominence.summit_prominence(spark.createDataFrame([], HEIGHTS)).count() == 0
