"""Cells and sparse tiles: resolving competing samples and packing tiles.

A *cell* is one (tile, offset) position; a *tile* row holds all of a tile's
cells sorted by off_lat then off_lng. When several samples land on one cell
(competing elevations in one pixel, overlapping files, or the mirrored pixels
+p and -p of tile 0) the cell keeps the **highest** truncated elevation,
which is repeatable and always one of the candidates.

Plan shape, chosen for skewed input (one file or one tile may hold a large
share of all lines): cells are a max-aggregation keyed by the full cell key
(tile and offset), partially aggregated on the map side, so a hot tile is
spread over every reducer and repeated lines collapse before the shuffle.
Packing is a second, much smaller shuffle keyed by tile; a tile never holds
more than 62,500 cells, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import PIXELS_PER_TILE, TILE_SIZE, pair_key, tile_key, truncate_metres
from tessera.operators.cleaning import valid_points
from tessera.operators.copies import dealt
from tessera.operators.samples import assign_tiles, snap_to_grid, tile_offsets

TILE_KEYS = ["tile_lat", "tile_lng"]
CELL_KEYS = ["tile_lat", "tile_lng", "off_lat", "off_lng"]
TILE_COLUMNS = ["tile_lat", "tile_lng", "tile_key", "n_cells", "cells"]


def placed_samples(points: DataFrame) -> DataFrame:
    """Valid points snapped to pixels and placed in tiles, with truncated ``elev``."""
    snapped = tile_offsets(assign_tiles(snap_to_grid(points)))
    return snapped.withColumn("elev", truncate_metres(F.col("elevation")))


def resolve_cells(placed: DataFrame) -> DataFrame:
    """One row per cell receiving a sample, holding the highest truncated elevation."""
    return placed.groupBy(*CELL_KEYS).agg(F.max("elev").alias("elev"))


def pack_tiles(cells: DataFrame, *counts: Column) -> DataFrame:
    """One sparse row per tile: its cells as (off_lat, off_lng, elev) sorted by offsets.

    ``counts`` are further aggregates over a tile's cells; their columns come last.
    """
    packed = cells.groupBy(*TILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("off_lat", "off_lng", "elev"))).alias("cells"), *counts)
    return packed.select(
        "tile_lat", "tile_lng",
        tile_key(F.col("tile_lat"), F.col("tile_lng")).alias("tile_key"),
        F.size("cells").alias("n_cells"),
        "cells",
        *packed.columns[3:],
    )


def unpack_tiles(tiles: DataFrame) -> DataFrame:
    """The cells of packed tiles, one row per cell."""
    return tiles.select("tile_lat", "tile_lng", F.inline("cells"))


def overview_squares(placed: DataFrame, factor: int = 10) -> DataFrame:
    """The cells of tiles ``factor`` times coarser: each square holds its highest elevation.

    Coarse origins also lie toward zero from their tiles, so an overview tile at zero is mirrored like the tiles
    below it. Samples go straight to their square: the highest of its cells is the highest of its samples.
    """
    def coarse(axis: str) -> tuple[Column, Column]:
        tile = F.col(f"tile_{axis}")
        origin = tile - tile % F.lit(TILE_SIZE * factor)
        return origin.alias(f"tile_{axis}"), F.floor((F.abs(tile - origin) + F.col(f"off_{axis}")) / factor).cast("int").alias(f"off_{axis}")

    return placed.groupBy(*coarse("lat"), *coarse("lng")).agg(F.max("elev").alias("elev")).select(*CELL_KEYS, "elev")


def prefer_fresh(fresh: DataFrame, old: DataFrame) -> DataFrame:
    """All positions of both cell tables: the fresh elevation where there is one, even if lower, else the old.

    ``from_old`` tells which. Repeated old positions keep the highest. One map-side-combined aggregation merges both.
    """
    nothing = F.lit(None).cast("int")
    both = fresh.select(*CELL_KEYS, F.col("elev").alias("fresh"), nothing.alias("old")) \
        .unionByName(old.select(*CELL_KEYS, nothing.alias("fresh"), F.col("elev").alias("old")))
    merged = both.groupBy(*CELL_KEYS).agg(F.max("fresh").alias("fresh"), F.max("old").alias("old"))
    return merged.select(*CELL_KEYS, F.coalesce("fresh", "old").alias("elev"), F.col("fresh").isNull().alias("from_old"))


def conflicting_cells(placed: DataFrame, n_rows: int = 0) -> DataFrame:
    """Cells whose samples disagree on the whole-metre elevation, with the range of values.

    ``n_rows`` is the number of samples, or a little more: large inputs are dealt by cell first, to as many
    tasks as they need, so that no task holds more of them than fit its memory.
    """
    values = dealt(placed.select(*CELL_KEYS, "elev"), n_rows, *CELL_KEYS).distinct()
    per_cell = values.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("elev").alias("elev_min"),
        F.max("elev").alias("elev_max"),
    )
    return per_cell.where(F.col("n_values") >= 2)


def mirrored_cell_collisions(placed: DataFrame) -> DataFrame:
    """Cells fed by more than one distinct pixel (only in tiles straddling lat or lng zero)."""
    pixels = placed.select(*CELL_KEYS, "lat_px", "lng_px").distinct()
    per_cell = pixels.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n_pixels"))
    return per_cell.where(F.col("n_pixels") >= 2)


def elevation_histogram(cells: DataFrame, band_width: int = 100) -> DataFrame:
    """Number of cells per elevation band of ``band_width`` metres (bands round down)."""
    band = (F.floor(F.col("elev") / F.lit(band_width)) * F.lit(band_width)).cast("int")
    return cells.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_cells"))


def tile_coverage_stats(placed_lines: DataFrame) -> DataFrame:
    """Per tile: valid points, distinct samples, cells, fill share and cell elevation range.

    ``placed_lines`` are placed samples with their ``line_id``, repeats
    included. Each level of the chain is a map-side-combined aggregation
    over the previous level's output, so every shuffle is smaller than the
    one before and no tile is handled by a single task until it is reduced
    to at most 62,500 cells.
    """
    per_line = placed_lines.select("line_id", *CELL_KEYS, "lat_px", "lng_px", "elevation", "elev").distinct()
    per_sample = per_line.groupBy(*CELL_KEYS, "lat_px", "lng_px", "elevation").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("elev").alias("elev"))
    per_cell = per_sample.groupBy(*CELL_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_samples"),
        F.max("elev").alias("elev"))
    per_tile = per_cell.groupBy(*TILE_KEYS).agg(
        F.sum("n_lines").cast("bigint").alias("n_samples"),
        F.sum("n_samples").cast("bigint").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_cells"),
        F.min("elev").alias("elev_min"),
        F.max("elev").alias("elev_max"))
    return per_tile.select(
        "tile_lat", "tile_lng", "n_samples", "n_distinct", "n_cells",
        (F.col("n_cells").cast("double") / F.lit(float(PIXELS_PER_TILE))).alias("fill"),
        "elev_min", "elev_max")


def samples_per_tile(placed_lines: DataFrame) -> DataFrame:
    """Number of valid points (distinct line_ids) per tile."""
    per_line = placed_lines.select("line_id", *TILE_KEYS).distinct()
    return per_line.groupBy(*TILE_KEYS).agg(F.count(F.lit(1)).alias("n_samples"))


def top_sampled_tiles(placed_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k tiles receiving the most valid points, ranked 1..k (ties by tile origin)."""
    return rank_top(samples_per_tile(placed_lines), "n_samples", k)


def rank_top(df: DataFrame, count_col: str, k: int) -> DataFrame:
    """First k rows by ``count_col`` descending, then tile_lat and tile_lng ascending, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of k rows
    per partition, never a global sort.
    """
    ordering = [F.col(count_col).desc(), F.col("tile_lat").asc(), F.col("tile_lng").asc()]
    top = df.orderBy(*ordering).limit(k)
    # At most k rows reach this window, so a single partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
    return ranked.select("rank", *df.columns)


def export_store_rows(tiles: DataFrame) -> DataFrame:
    """Tiles in the key-value store's layout: text row key and (qualifier, value) cells.

    Entries are sorted by qualifier compared as byte strings, as the store
    orders columns ('0,10' precedes '0,2').
    """
    return tiles.select(
        "tile_key",
        F.sort_array(F.transform("cells", lambda c: _entry(c))).alias("cells"))


def _entry(c):
    return F.struct(
        pair_key(c["off_lat"], c["off_lng"]).alias("qualifier"),
        c["elev"].cast("string").alias("value"))


# Percentile accuracy of the quantile sketch: the position error is at most
# n / 10,000, a tenth of the 0.001 * n tolerance of the ramp tuning.
QUANTILE_ACCURACY = 10000
RAMP_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_elevation_quantiles(cells: DataFrame, percentiles=RAMP_PERCENTILES) -> DataFrame:
    """Approximate percentiles of cell elevations, one row per percentile (NULL without cells)."""
    ps = [float(p) for p in percentiles]
    est = cells.agg(F.percentile_approx("elev", ps, QUANTILE_ACCURACY).alias("q"))
    return est.select(F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("i", "p"), "q").select(
        "p", F.get(F.col("q"), F.col("i")).cast("int").alias("elev"))


def tiles_from_lines(lines: DataFrame) -> DataFrame:
    """Packed tiles of a table of raw lines (a ``value`` column): clean, filter, place, resolve, pack.

    Repeated lines never change a cell's maximum, so no per-line
    de-duplication is needed before the cell aggregation.
    """
    return pack_tiles(resolve_cells(placed_samples(valid_points(lines, keep=[]))))
