"""Column expressions shared by the operators: number reading, grid arithmetic, colours."""
from tessera.functions.grid import (
    PIXELS_PER_DEGREE,
    TILE_SIZE,
    degree_text,
    in_valid_range,
    on_globe,
    pair_key,
    snap_pixel,
    tile_key,
    tile_offset,
    tile_origin,
    truncate_metres,
    whole_degrees,
)
from tessera.functions.numbers import (
    read_cleaned_decimal,
    read_int_prefix,
    read_request_number,
    strip_non_numeric,
)

__all__ = [
    "PIXELS_PER_DEGREE",
    "TILE_SIZE",
    "degree_text",
    "in_valid_range",
    "on_globe",
    "pair_key",
    "read_cleaned_decimal",
    "read_int_prefix",
    "read_request_number",
    "snap_pixel",
    "strip_non_numeric",
    "tile_key",
    "tile_offset",
    "tile_origin",
    "truncate_metres",
    "whole_degrees",
]
