"""The elevation at requested coordinates, from the nearest readable pixel stored in the tile.

Requests of a pixel share their answer, so each tile is searched once for each of its requested positions, at most
62,500. The search keeps an index per tile: for every column of pixels, the nearest readable one from each row. A
position then looks at the 250 columns instead of at all cells. Stored tiles are searched where they lie
unless they are requested, and the answers are joined back to the requests, whose hot pixels
adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import ELEV_MAX, ELEV_MIN, TILE_SIZE, tile_offset
from tessera.operators.membership import key_bitmap, may_hold

TILE = ["tile_lat", "tile_lng"]
POSITION = [*TILE, "off_lat", "off_lng"]
# Distance and elevation in one number: the squared distance above, the drop from the highest valid elevation below.
DROP_BITS = 14


def column_index(off_lat: np.ndarray, off_lng: np.ndarray, elev: np.ndarray) -> np.ndarray:
    """For each pixel the nearest readable one of its column of equal ``off_lng``, as squared distance and drop."""
    drop = np.full((TILE_SIZE, TILE_SIZE), 1 << DROP_BITS, np.int64)
    np.minimum.at(drop, (off_lat, off_lng), int(ELEV_MAX) - elev)
    index = np.full((TILE_SIZE, TILE_SIZE), np.iinfo(np.int64).max >> 1)
    for rows in (range(TILE_SIZE), range(TILE_SIZE - 1, -1, -1)):
        last, last_drop = np.full(TILE_SIZE, -(1 << 20)), np.zeros(TILE_SIZE, np.int64)
        for row in rows:
            here = drop[row] < 1 << DROP_BITS
            last[here], last_drop[here] = row, drop[row][here]
            index[row] = np.minimum(index[row], ((row - last) ** 2 << DROP_BITS) + last_drop)
    return index


def nearest_elevations(index: np.ndarray, off_lat: np.ndarray, off_lng: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elevation and distance of the readable pixel nearest to each position; of equally near ones the highest."""
    best = np.zeros(len(off_lat), np.int64)
    for at in range(0, len(best), 4096):
        part = slice(at, at + 4096)
        aside = (off_lng[part, None] - np.arange(TILE_SIZE)) ** 2
        best[part] = (index[off_lat[part]] + (aside << DROP_BITS)).min(axis=1)
    return int(ELEV_MAX) - (best & ((1 << DROP_BITS) - 1)), np.sqrt(best >> DROP_BITS)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cells, wanted = batch.column("cells")[row].values, batch.column("wanted")[row].values
            cells = cells.filter(cells.field("elev").is_valid())
            lat, lng, elev = (cells.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("off_lat", "off_lng", "elev"))
            valid = (elev >= ELEV_MIN) & (elev <= ELEV_MAX)
            if not valid.any():
                continue
            at_lat, at_lng = (wanted.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("off_lat", "off_lng"))
            found, distance = nearest_elevations(column_index(lat[valid], lng[valid], elev[valid]), at_lat, at_lng)
            origin = [pa.array(np.full(len(found), batch.column(c)[row].as_py(), np.int32)) for c in TILE]
            yield pa.RecordBatch.from_arrays(
                [*origin, *(pa.array(x.astype(np.int32)) for x in (at_lat, at_lng, found)), pa.array(distance)],
                [*POSITION, "elev", "distance_px"])


def elevation_at_requests(parsed: DataFrame, tiles: DataFrame) -> DataFrame:
    """Each parsed request with the elevation nearest to it in its stored tile and the distance in pixels."""
    located = parsed.select("request_id", *TILE, tile_offset(F.col("lat_px")).alias("off_lat"), tile_offset(F.col("lng_px")).alias("off_lng"))
    wanted = located.where(F.col("tile_lat").isNotNull()).select(*POSITION).distinct() \
        .groupBy(*TILE).agg(F.collect_list(F.struct("off_lat", "off_lng")).alias("wanted"))
    asked = tiles.where(may_hold(key_bitmap(located.where(F.col("tile_lat").isNotNull()), TILE), TILE))
    found = asked.join(wanted, TILE).select(*TILE, "cells", "wanted") \
        .mapInArrow(_search, "tile_lat INT, tile_lng INT, off_lat INT, off_lng INT, elev INT, distance_px DOUBLE")
    return located.join(found, POSITION, "left").select("request_id", *TILE, "elev", "distance_px")
