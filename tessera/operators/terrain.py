"""Terrain on the exports' own 3-arc-second grid: heights and slopes.

A grid point is named by whole numbers (lat_idx, lng_idx), 1,200 to a degree. Its height is the highest elevation
among the samples that fall to it, cut to whole metres.

Slopes need each point's four neighbours. Points are gathered in square blocks of bounded size, and those on
a block's edge are also copied to the block beside it, so one shuffle of little more than the points themselves
serves all neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import truncate_metres

POINTS_PER_DEGREE = 1200
# Metres between neighbours along a meridian.
SPACING = 111195 / POINTS_PER_DEGREE
# Grid points per edge of a block.
BLOCK = 240
NO_HEIGHT = -32768


def grid_index(pixel: Column) -> Column:
    """The grid point nearest to a pixel: 25 pixels hold 3 points, and none lies half-way."""
    return F.floor((pixel * 6 + 25) / 50).cast("int")


def grid_heights(samples: DataFrame) -> DataFrame:
    """(lat_idx, lng_idx, elev): the height of every grid point that samples (lat_px, lng_px, elevation) fall to."""
    return samples.groupBy(grid_index(F.col("lat_px")).alias("lat_idx"), grid_index(F.col("lng_px")).alias("lng_idx")) \
        .agg(F.max(truncate_metres(F.col("elevation"))).alias("elev"))


def with_edges(heights: DataFrame, steps: tuple = ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))) -> DataFrame:
    """Add each point's block, and repeat the points that are ``steps`` away from another block for that one."""
    def block(up: int, aside: int) -> Column:
        return F.struct(F.floor((F.col("lat_idx") + up) / BLOCK).cast("int").alias("block_lat"),
                        F.floor((F.col("lng_idx") + aside) / BLOCK).cast("int").alias("block_lng"))

    blocks = F.array_distinct(F.array(*[block(*step) for step in steps]))
    return heights.select("lat_idx", "lng_idx", "elev", F.inline(blocks))


def _block_slopes(points: pa.Table) -> pa.Table:
    lat, lng, elev = (points.column(c).to_numpy().astype(np.int64) for c in ("lat_idx", "lng_idx", "elev"))
    first_lat, first_lng = (points.column(c)[0].as_py() * BLOCK - 1 for c in ("block_lat", "block_lng"))
    grid = np.full((BLOCK + 2, BLOCK + 2), NO_HEIGHT, np.int64)
    grid[lat - first_lat, lng - first_lng] = elev
    north, south, east, west = grid[2:, 1:-1], grid[:-2, 1:-1], grid[1:-1, 2:], grid[1:-1, :-2]
    known = np.logical_and.reduce([side != NO_HEIGHT for side in (grid[1:-1, 1:-1], north, south, east, west)])
    row, column = np.nonzero(known)
    at = row + first_lat + 1
    up = (north - south)[known] / (2 * SPACING)
    aside = (east - west)[known] / (2 * SPACING * np.cos(np.radians(at / POINTS_PER_DEGREE)))
    return pa.table({
        "lat_idx": at.astype(np.int32), "lng_idx": (column + first_lng + 1).astype(np.int32),
        "elev": grid[1:-1, 1:-1][known].astype(np.int32), "slope": np.degrees(np.arctan(np.hypot(up, aside)))})


def slope_map(heights: DataFrame) -> DataFrame:
    """The slope in degrees at every grid point whose four neighbours have heights too."""
    return with_edges(heights).groupBy("block_lat", "block_lng") \
        .applyInArrow(_block_slopes, "lat_idx INT, lng_idx INT, elev INT, slope DOUBLE")
