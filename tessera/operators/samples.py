"""Snapping valid points to the pixel grid and placing them in tiles.

Snapping happens after the validity filter and before de-duplication; the
elevation stays an untruncated double until after de-duplication, so 120.0
and 120.9 on one pixel are two distinct samples (and 120 and 120.0 are one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import (
    degree_text,
    pair_key,
    snap_pixel,
    tile_offset,
    tile_origin,
    truncate_metres,
)


def snap_to_grid(points: DataFrame) -> DataFrame:
    """Replace lat and lng in degrees by lat_px and lng_px on the 1/10,000-degree grid."""
    keep = [c for c in points.columns if c not in ("lat", "lng", "elevation")]
    return points.select(
        *keep,
        snap_pixel(F.col("lat")).alias("lat_px"),
        snap_pixel(F.col("lng")).alias("lng_px"),
        F.col("elevation"),
    )


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per distinct (lat_px, lng_px, elevation), comparing the double exactly.

    Partial aggregation on the map side collapses repeated lines before the
    shuffle; the key includes the elevation, so a pixel with many competing
    elevations is spread over many reducers.
    """
    return samples.select("lat_px", "lng_px", "elevation").distinct()


def truncate_elevation(samples: DataFrame) -> DataFrame:
    """Replace the elevation double by ``elev``, truncated toward zero; keeps every row."""
    keep = [c for c in samples.columns if c != "elevation"]
    return samples.select(*keep, truncate_metres(F.col("elevation")).alias("elev"))


def assign_tiles(df: DataFrame) -> DataFrame:
    """Add tile_lat and tile_lng, the tile origin of each pixel, truncated toward zero.

    Negative tiles are mirrored and tile 0 spans pixels -249..249, as the
    tile builder always did; so +p and -p share a cell of tile 0.
    """
    return df.withColumns({
        "tile_lat": tile_origin(F.col("lat_px")),
        "tile_lng": tile_origin(F.col("lng_px")),
    })


def tile_offsets(df: DataFrame) -> DataFrame:
    """Add off_lat and off_lng, each pixel's absolute distance from its tile origin (0..249)."""
    return df.withColumns({
        "off_lat": tile_offset(F.col("lat_px")),
        "off_lng": tile_offset(F.col("lng_px")),
    })


def format_keys(df: DataFrame) -> DataFrame:
    """Add the store's text keys: pixel, block (tile in pixels), tile (in degrees) and cell."""
    return df.withColumns({
        "pixel_key": pair_key(F.col("lat_px"), F.col("lng_px")),
        "block_key": pair_key(F.col("tile_lat"), F.col("tile_lng")),
        "tile_key": F.concat_ws(",", degree_text(F.col("tile_lat")), degree_text(F.col("tile_lng"))),
        "cell_key": pair_key(F.col("off_lat"), F.col("off_lng")),
    })
