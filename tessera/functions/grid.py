"""Grid arithmetic: pixels, tiles, offsets and the text keys of the tile store.

The map uses a plain latitude/longitude raster of 1/10,000 degree pixels.
Tiles are 250 x 250 pixels. Three rounding rules meet here and must not be
mixed up:

* degrees snap to the *nearest* pixel, ties toward positive infinity
  (:func:`snap_pixel`);
* tile origins and whole degrees truncate *toward zero*
  (:func:`tile_origin`, :func:`whole_degrees`), so negative tiles are mirrored
  and tile 0 spans pixels -249..249;
* offsets are the absolute distance from the origin (:func:`tile_offset`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid constants of the map: 10,000 pixels per degree, 250-pixel tiles.
PIXELS_PER_DEGREE = 10000
TILE_SIZE = 250
PIXELS_PER_TILE = TILE_SIZE * TILE_SIZE

# Inclusive validity ranges of an elevation sample: degrees, degrees, metres.
LAT_MIN, LAT_MAX = -90.0, 90.0
LNG_MIN, LNG_MAX = -180.0, 180.0
ELEV_MIN, ELEV_MAX = -500.0, 9000.0


def snap_pixel(degrees: Column) -> Column:
    """Nearest pixel of a coordinate in degrees, ties toward positive infinity.

    ``v - floor(v)`` is exact for every coordinate on the globe, so the test
    ``>= 0.5`` decides ties exactly (neither ``round`` nor ``bround`` does).
    """
    v = degrees * F.lit(float(PIXELS_PER_DEGREE))
    fl = F.floor(v)
    return (fl + F.when(v - fl >= 0.5, 1).otherwise(0)).cast("int")


def tile_origin(pixel: Column) -> Column:
    """Origin of the tile holding a pixel, truncated toward zero: -12085 gives -12000."""
    return pixel - pixel % F.lit(TILE_SIZE)


def tile_offset(pixel: Column) -> Column:
    """Absolute distance of a pixel from its tile origin, 0..249."""
    return F.abs(pixel % F.lit(TILE_SIZE))


def whole_degrees(pixel: Column) -> Column:
    """Pixel to whole degrees, truncated toward zero: -12238 gives -1."""
    return truncating_div(pixel, PIXELS_PER_DEGREE)


def truncating_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero."""
    # (v - v % d) is an exact multiple of d, so the quotient is a whole number.
    return ((value - value % F.lit(divisor)) / F.lit(divisor)).cast("int")


def degree_text(pixel: Column) -> Column:
    """Pixel coordinate written in degrees: the shortest decimal of ``pixel / 10000``.

    Spark prints a double in its shortest round-trip form with at least one
    fractional digit, which is the store's key format: 432750 gives
    ``43.275``, 0 gives ``0.0`` and -250 gives ``-0.025``.
    """
    return (pixel.cast("double") / F.lit(float(PIXELS_PER_DEGREE))).cast("string")


def pair_key(first: Column, second: Column) -> Column:
    """Two values joined by ',', latitude first."""
    return F.concat_ws(",", first.cast("string"), second.cast("string"))


def tile_key(tile_lat: Column, tile_lng: Column) -> Column:
    """Row key of a tile in the store, e.g. ``43.275,-1.2``."""
    return F.concat_ws(",", degree_text(tile_lat), degree_text(tile_lng))


def in_valid_range(lat: Column, lng: Column, elevation: Column) -> Column:
    """True when a point lies inside the inclusive validity ranges."""
    return (lat.between(LAT_MIN, LAT_MAX)
            & lng.between(LNG_MIN, LNG_MAX)
            & elevation.between(ELEV_MIN, ELEV_MAX))


def on_globe(lat: Column, lng: Column) -> Column:
    """True when a coordinate lies inside the latitude and longitude ranges."""
    return lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)


def truncate_metres(elevation: Column) -> Column:
    """Elevation truncated toward zero to whole metres: -10.7 gives -10."""
    return elevation.cast("int")
