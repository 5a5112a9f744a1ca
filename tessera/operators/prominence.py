"""Summits and their prominence: how far each rises above the highest pass that leads to higher ground.

Lowering the water from the highest point down, islands rise and join. Where two join, the lower one's summit has found
its pass. Points are joined in blocks first. A summit whose island does not reach the block's border is settled there;
what is left of a block is its border and the few summits whose islands reach it, each with the summit it joined and the
height of that pass. Blocks of blocks are joined the same way, up to the whole globe. A task holds one block or the
borders of 64 smaller ones, at most a few million points whatever the input.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.terrain import POINTS_PER_DEGREE
from tessera.session import stored_once

# Points are numbered by row and column, counted from beyond the south-west corner of the globe.
SPAN = 1 << 19
SOUTH, WEST = 90 * POINTS_PER_DEGREE + 1, 180 * POINTS_PER_DEGREE + 1
# Grid points per edge of single points, of blocks, and of blocks of blocks; the last holds the globe.
SIZES = (1, 240, 1920, 15360, 122880, 983040)
# Steps to half of the points that touch one; the other half have this one among theirs.
TOUCHING = [(0, 1), (1, -1), (1, 0), (1, 1)]
ISLANDS = "point LONG, elev INT, up LONG, pass INT, settled BOOLEAN"


def _links(point: np.ndarray, elev: np.ndarray, up: np.ndarray, height: np.ndarray, part: int) -> tuple[np.ndarray, ...]:
    """(a, b, height): places in ``point`` that are joined at a height, by earlier joins or by touching across parts."""
    known = np.flatnonzero(up >= 0)
    links = [(known, np.searchsorted(point, up[known]), height[known])]
    row, column = np.divmod(point, SPAN)
    for north, east in TOUCHING:
        near = point + north * SPAN + east
        at = np.minimum(np.searchsorted(point, near), len(point) - 1)
        apart = (row // part != (row + north) // part) | (column // part != (column + east) // part)
        a = np.flatnonzero((point[at] == near) & apart)
        links.append((a, at[a], np.minimum(elev[a], elev[at[a]])))
    return tuple(np.concatenate(values) for values in zip(*links))


def _summits(elev: np.ndarray, a: np.ndarray, b: np.ndarray, height: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's rank by elevation, then place, and the summit that it reaches by always climbing."""
    order = np.argsort(elev, kind="stable")
    rank = np.empty(len(elev), np.int64)
    rank[order] = np.arange(len(elev))
    best = rank.copy()
    for low, high in ((a, b), (b, a)):
        climbs = (rank[high] > rank[low]) & (height == elev[low])
        np.maximum.at(best, low[climbs], rank[high[climbs]])
    summit = order[best]
    while (summit[summit] != summit).any():
        summit = summit[summit]
    return rank, summit


def join_islands(points: pa.Table, part: int, size: int) -> pa.Table:
    """Join the parts of one block: summits with their pass if settled, and what later joins need of the others."""
    points = points.sort_by("point")
    point, elev = (points.column(c).to_numpy() for c in ("point", "elev"))
    up, height = (points.column(c).combine_chunks().fill_null(-1).to_numpy() for c in ("up", "pass"))
    a, b, height = _links(point, elev, up, height, part)
    rank, summit = _summits(elev, a, b, height)
    row, column = np.divmod(point, SPAN)
    border = np.isin(row % size, (0, size - 1)) | np.isin(column % size, (0, size - 1))
    # Whatever joins two points joins their summits; points on the border join theirs at their own height.
    edge = np.flatnonzero(border & (summit != np.arange(len(point))))
    a, b, height = np.concatenate([summit[a], edge]), np.concatenate([summit[b], summit[edge]]), np.concatenate([height, elev[edge]])
    order = np.argsort(-height.astype(np.int64), kind="stable")
    order = order[a[order] != b[order]]
    head, is_open, ranks = list(range(len(point))), border.tolist(), rank.tolist()
    joined, passes = np.full(len(point), -1), np.zeros(len(point), np.int64)

    def highest(at: int) -> int:
        while head[at] != at:
            head[at] = at = head[head[at]]
        return at

    for one, other, level in zip(a[order].tolist(), b[order].tolist(), height[order].tolist()):
        low, high = highest(one), highest(other)
        if low == high:
            continue
        if ranks[low] > ranks[high]:
            low, high = high, low
        head[low], joined[low], passes[low] = high, high, level
        is_open[high] |= is_open[low]

    settled = ~np.array(is_open)
    # On a slope, or no higher than the pass: not a summit.
    kept = np.flatnonzero(~settled | (summit == np.arange(len(point))) & ((joined < 0) | (passes < elev)))
    alone = joined[kept] < 0
    return pa.table({"point": point[kept], "elev": elev[kept], "up": pa.array(point[joined[kept]], mask=alone),
                     "pass": pa.array(passes[kept].astype(np.int32), mask=alone), "settled": settled[kept]})


def _joined_blocks(points: DataFrame, part: int, size: int) -> DataFrame:
    def join(block: pa.Table) -> pa.Table:
        return join_islands(block, part, size)

    return points.groupBy(F.floor(F.col("point") / SPAN / size), F.floor(F.col("point") % SPAN / size)).applyInArrow(join, ISLANDS)


def summit_prominence(heights: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """(lat_idx, lng_idx, elev, prominence) of all summits; the highest of each connected area has no prominence.

    ``heights`` has one row per grid point: lat_idx, lng_idx and elev. Of equal points the northern, then eastern one is higher.
    """
    point = (F.col("lat_idx") + SOUTH).cast("long") * SPAN + F.col("lng_idx") + WEST
    left = heights.select(point.alias("point"), "elev", F.lit(None).cast("long").alias("up"), F.lit(None).cast("int").alias("pass"))
    found = []
    for part, size in zip(sizes, sizes[1:]):
        islands = stored_once(_joined_blocks(left, part, size), "islands")
        found.append(islands.where("settled"))
        left = islands.where("not settled").drop("settled")
    return reduce(DataFrame.unionByName, found).select(
        (F.floor(F.col("point") / SPAN) - SOUTH).cast("int").alias("lat_idx"), (F.col("point") % SPAN - WEST).cast("int").alias("lng_idx"),
        "elev", (F.col("elev") - F.col("pass")).alias("prominence"))
