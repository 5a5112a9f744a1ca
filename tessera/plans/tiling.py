"""Jobs that place samples in tiles, resolve cells and pack sparse tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cleaning, prominence, regions, samples, terrain, tiles, voids
from tessera.plans.profiling import placed_lines
from tessera.sources.tables import dem_lines


def _per_line(spark: SparkSession, tables: str) -> DataFrame:
    """Valid points placed in tiles, one row per distinct line_id."""
    placed = placed_lines(spark, tables, keep=["line_id"])
    return cleaning.distinct_lines(placed, dem_lines(spark, tables))


def assign_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct valid line's pixel and tile origin."""
    return _per_line(spark, tables).select("line_id", "lat_px", "lng_px", "tile_lat", "tile_lng")


def tile_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct valid line's tile origin and offsets."""
    return _per_line(spark, tables).select("line_id", "tile_lat", "tile_lng", "off_lat", "off_lng")


def format_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct valid line's text keys: pixel, block, tile and cell."""
    keyed = samples.format_keys(_per_line(spark, tables))
    return keyed.select("line_id", "pixel_key", "block_key", "tile_key", "cell_key")


def cells(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved cells of all lines (repeated lines never change a maximum, so no de-duplication)."""
    return tiles.resolve_cells(placed_lines(spark, tables, keep=[]))


def resolve_cells(spark: SparkSession, tables: str) -> DataFrame:
    """One row per cell with its highest truncated elevation."""
    return cells(spark, tables)


def pack_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """One sparse row per tile."""
    return tiles.pack_tiles(cells(spark, tables))


def conflicting_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Cells whose samples disagree on the whole-metre elevation."""
    return tiles.conflicting_cells(placed_lines(spark, tables, keep=[]), dem_lines(spark, tables).count())


def mirrored_cell_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Cells fed by more than one distinct pixel."""
    return tiles.mirrored_cell_collisions(placed_lines(spark, tables, keep=[]))


def elevation_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Cells per 100 m elevation band."""
    return tiles.elevation_histogram(cells(spark, tables))


def approx_elevation_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate percentiles of cell elevations."""
    return tiles.approx_elevation_quantiles(cells(spark, tables))


def tile_coverage_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per tile: samples, distinct samples, cells, fill and elevation range."""
    return tiles.tile_coverage_stats(placed_lines(spark, tables, keep=["line_id"]))


def top_sampled_tiles(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k tiles receiving the most valid points."""
    return tiles.top_sampled_tiles(placed_lines(spark, tables, keep=["line_id"]), k=k)


def export_store_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Freshly built tiles in the key-value store's layout."""
    return tiles.export_store_rows(pack_tiles(spark, tables))


def built_tiles(lines: DataFrame) -> DataFrame:
    """Packed tiles of a lines table (all columns of the tile table)."""
    return tiles.tiles_from_lines(lines)


def tiles_of(spark: SparkSession, tables: str) -> DataFrame:
    """Packed tiles of the given tables' lines."""
    return built_tiles(dem_lines(spark, tables))


def coverage_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Built tiles grouped into connected areas of coverage."""
    return regions.coverage_regions(cells(spark, tables).select("tile_lat", "tile_lng"))


def grid_heights(spark: SparkSession, tables: str) -> DataFrame:
    """The height of every 3-arc-second grid point that the lines cover."""
    return terrain.grid_heights(samples.snap_to_grid(cleaning.valid_points(dem_lines(spark, tables), keep=[])))


def slope_map(spark: SparkSession, tables: str) -> DataFrame:
    """The slope at every 3-arc-second grid point whose neighbours are covered too."""
    return terrain.slope_map(grid_heights(spark, tables))


def summit_prominence(spark: SparkSession, tables: str) -> DataFrame:
    """The terrain's summits, and how far each rises above the pass to higher ground."""
    return prominence.summit_prominence(grid_heights(spark, tables))


def void_fill_model(spark: SparkSession, tables: str) -> DataFrame:
    """Elevation estimates for empty pixels of covered tiles, from nearby samples."""
    return voids.fill_voids(placed_lines(spark, tables, keep=[]))
