"""Contour lines over the terrain grid, whole across all borders.

Each square of four known points is cut into two triangles. A level enters a triangle through one side and leaves
through another, and neighbouring triangles share the crossing on their common side, so crossings form lines and rings.

Squares are gathered in blocks, and every block follows its own lines. What reaches a border of blocks is a piece: pieces
with a common end belong to one line, and each line's pieces are put together. Only pieces are shuffled, and a task never
holds more than a block or one line, which is one row of the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.regions import connected_components
from tessera.operators.terrain import BLOCK, NO_HEIGHT, POINTS_PER_DEGREE, with_edges
from tessera.session import stored_once

INTERVAL = 100
# A triangle side runs from a grid point by one of these steps.
STEPS = np.array([(1, 0), (0, 1), (1, 1)])
# The sides of a square's two triangles: where they start from the square's first point, and their step.
TRIANGLES = [[(0, 0, 0), (1, 0, 1), (0, 0, 2)], [(0, 0, 1), (0, 1, 0), (0, 0, 2)]]
# Crossings are numbered by level, grid point and step; these are more than any grid index and level.
SPAN = 1 << 19
HALF = SPAN // 2
POINTS = "ARRAY<STRUCT<lat: DOUBLE, lng: DOUBLE>>"


def follow(a: np.ndarray, b: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Lines made of links between nodes ``a`` and ``b``, of which a node has one or two.

    Each line is given as its links in order and the nodes along them. A ring has as many nodes as links, a line one more.
    """
    n = len(a)
    ends = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    order = np.argsort(ends, kind="stable")
    place = np.arange(2 * n) - np.searchsorted(ends[order], ends[order])
    at = np.full((ends.max(initial=-1) + 1, 2), -1)
    at[ends[order], place] = order % max(n, 1)
    start_of, end_of, links_at = ends[:n].tolist(), ends[n:].tolist(), at.tolist()
    named = np.zeros(len(at), np.int64)
    named[ends] = np.concatenate([a, b])
    used, lines = [False] * n, []
    # Lines start at nodes with one link; what is left are rings.
    for start in np.argsort(at[:, 1] >= 0, kind="stable").tolist():
        node, link, nodes, links = start, links_at[start][0], [start], []
        while link >= 0 and not used[link]:
            used[link] = True
            links.append(link)
            node = end_of[link] if start_of[link] == node else start_of[link]
            nodes.append(node)
            one, other = links_at[node]
            link = other if one == link else one
        if links:
            lines.append((links, named[nodes[:-1] if node == start else nodes].tolist()))
    return lines


def _crossings(grid: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sides through which the level passes a triangle, each side as (row, column, step)."""
    n = len(grid) - 1
    known, above = grid != NO_HEIGHT, grid >= level
    whole = known[:-1, :-1] & known[1:, :-1] & known[:-1, 1:] & known[1:, 1:]
    found = []
    for sides in TRIANGLES:
        crossed = []
        for down, aside, step in sides:
            i, j = STEPS[step]
            start = above[down:down + n, aside:aside + n]
            crossed.append(start != above[down + i:down + i + n, aside + j:aside + j + n])
        for one, other in ((0, 1), (0, 2), (1, 2)):
            row, column = np.nonzero(whole & crossed[one] & crossed[other])
            found.append([np.stack([row + sides[k][0], column + sides[k][1], np.full(len(row), sides[k][2])], axis=1) for k in (one, other)])
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _points(lat: np.ndarray, lng: np.ndarray, sizes: list[int]) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(lat, pa.float64()), pa.array(lng, pa.float64())], ["lat", "lng"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _block_lines(points: pa.Table) -> pa.Table:
    """The lines of one block; ``first`` and ``last`` number the ends of those that may go on in another block."""
    lat, lng, elev = (points.column(c).to_numpy().astype(np.int64) for c in ("lat_idx", "lng_idx", "elev"))
    corner = np.array([points.column(c)[0].as_py() * BLOCK for c in ("block_lat", "block_lng")])
    # Points beyond the block's last squares are not among its own.
    grid = np.full((BLOCK + 1, BLOCK + 1), NO_HEIGHT, np.int64)
    grid[lat - corner[0], lng - corner[1]] = elev
    levels, closed, firsts, lasts, sizes, places = [], [], [], [], [], []
    for level in range(-(-elev.min() // INTERVAL) * INTERVAL, elev.max() + 1, INTERVAL):
        sides = _crossings(grid, level)
        a, b = ((side[:, 0] * (BLOCK + 1) + side[:, 1]) * 3 + side[:, 2] for side in sides)
        for links, nodes in follow(a, b):
            at, step = np.divmod(np.array(nodes), 3)
            at = np.stack(np.divmod(at, BLOCK + 1), axis=1)
            start, end = grid[tuple(at.T)], grid[tuple((at + STEPS[step]).T)]
            places.append((at + corner + STEPS[step] * ((level - start) / (end - start))[:, None]) / POINTS_PER_DEGREE)
            ring = len(links) == len(nodes)
            # A side along a border of blocks has a triangle in each of them.
            border = ((step == 0) & (at[:, 1] % BLOCK == 0) | (step == 1) & (at[:, 0] % BLOCK == 0))[[0, -1]]
            name = (((level // INTERVAL + HALF) * SPAN + at[:, 0] + corner[0] + HALF) * SPAN + at[:, 1] + corner[1] + HALF) * 3 + step
            goes_on = not ring and border.any()
            levels.append(level)
            closed.append(ring)
            firsts.append(int(name[0]) if goes_on else None)
            lasts.append(int(name[-1]) if goes_on else None)
            sizes.append(len(nodes))
    place = np.concatenate(places) if places else np.zeros((0, 2))
    return pa.table({"level": pa.array(levels, pa.int32()), "closed": pa.array(closed, pa.bool_()), "first": pa.array(firsts, pa.int64()),
                     "last": pa.array(lasts, pa.int64()), "points": _points(place[:, 0], place[:, 1], sizes)})


def _whole_line(pieces: pa.Table) -> pa.Table:
    """One line from its pieces, which share their ends."""
    pieces = pieces.combine_chunks()
    first, last = pieces.column("first").to_numpy(), pieces.column("last").to_numpy()
    column = pieces.column("points").chunk(0)
    offsets = column.offsets.to_numpy()
    place = np.stack([column.values.field(c).to_numpy() for c in ("lat", "lng")], axis=1)
    (links, nodes), = follow(first, last)
    parts = []
    for link, start in zip(links, nodes):
        part = place[offsets[link]:offsets[link + 1]]
        parts.append((part if first[link] == start else part[::-1])[:-1])
    closed = len(links) == len(nodes)
    if not closed:
        parts.append(part[-1:] if first[link] == start else part[:1])
    line = np.concatenate(parts)
    return pa.table({"level": pieces.column("level").slice(0, 1), "closed": [closed], "points": _points(line[:, 0], line[:, 1], [len(line)])})


def contour_lines(heights: DataFrame) -> DataFrame:
    """(level, closed, n_points, points): the longest possible lines at every multiple of 100 m.

    ``heights`` has one row per grid point: lat_idx, lng_idx and elev.
    """
    squares = with_edges(heights, ((0, 0), (-1, 0), (0, -1), (-1, -1)))
    found = stored_once(squares.groupBy("block_lat", "block_lng").applyInArrow(
        _block_lines, f"level INT, closed BOOLEAN, first LONG, last LONG, points {POINTS}"), "contour-pieces")
    pieces = found.where("first is not null")
    lines = connected_components(pieces.select(F.col("first").alias("u"), F.col("last").alias("v")))
    joined = pieces.join(lines.withColumnRenamed("node", "first"), "first").groupBy("label") \
        .applyInArrow(_whole_line, f"level INT, closed BOOLEAN, points {POINTS}")
    return found.where("first is null").select("level", "closed", "points").unionByName(joined) \
        .select("level", "closed", F.size("points").alias("n_points"), "points")
