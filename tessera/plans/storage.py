"""Jobs that write tables: the tile table, the lines table, quarantines, reports and images.

Each job writes under a destination folder. When no destination is given
the job takes a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Tables are versioned: a job adds a version and
never removes a file. Every job returns the written table read back, so its
result is what a later job would see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import ELEV_MAX, ELEV_MIN
from tessera.operators import cleaning, contours, height_files, lookup, render, tiles
from tessera.plans import profiling, serving, tiling
from tessera.session import stored_once, work_folder
from tessera.sources import height_files as height_folder
from tessera.sources import lines as lines_table
from tessera.sources import tile_table, versions
from tessera.sources.tables import dem_lines

# Default cut between the existing tile table and the newly arrived lines.
DEFAULT_CUTOFF = "2026-05-01 00:00:00"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as a new version at ``path`` and return the current version read back.

    Nothing at ``path`` is removed: rerunning a job adds a newer version.
    """
    versions.write_version(df, path, full=True)
    return versions.read_current(df.sparkSession, path, df.schema)


def _dest(spark: SparkSession, dest: str | None, name: str) -> str:
    return dest or work_folder(spark, name)


def write_tiles(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Build tiles from the lines, store them as a tile table, and read them back."""
    path = _dest(spark, dest, "tiles")
    tile_table.write_tiles(tiling.tiles_of(spark, tables), path)
    return tile_table.read_tiles(spark, path)


def build_tiles(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Build tiles from all lines and replace the whole tile table at ``dest`` with them."""
    path = _dest(spark, dest, "tiles")
    tile_table.refresh_tiles(tiling.tiles_of(spark, tables), path)
    return tile_table.read_tiles(spark, path)


def refresh_tiles(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Replace an existing tile table (here: seeded from the raw store) with a fresh build."""
    path = _dest(spark, dest, "tiles")
    earlier = tiles.pack_tiles(serving.stored_cells(spark, tables).where(F.col("elev").isNotNull())
                                      .select("tile_lat", "tile_lng", "off_lat", "off_lng", "elev"))
    tile_table.write_tiles(earlier, path)
    tile_table.refresh_tiles(tiling.tiles_of(spark, tables), path)
    return tile_table.read_tiles(spark, path)


def incremental_tile_update(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF,
                            dest: str | None = None) -> DataFrame:
    """Build tiles from lines before ``cutoff``, then fold in the lines from ``cutoff`` on."""
    path = _dest(spark, dest, "tiles")
    lines = dem_lines(spark, tables)
    cut = F.lit(cutoff).cast("timestamp")
    tile_table.write_tiles(tiling.built_tiles(lines.where(F.col("arrived_at") < cut)), path)
    fold_new_lines(spark, path, lines.where(F.col("arrived_at") >= cut))
    return tile_table.read_tiles(spark, path)


def retract_lines(spark: SparkSession, path: str, lines: DataFrame, source: str) -> None:
    """Take one source's lines back out of the tile table at ``path``, built from ``lines``.

    The tiles that its valid points reach are built anew from all other lines. A highest elevation cannot be undone
    from the stored cells, so these lines are read again, but nothing outside those tiles is shuffled.
    """
    def placed(kept: Column) -> DataFrame:
        return tiles.placed_samples(cleaning.valid_points(lines.where(kept), keep=[]))

    reached = stored_once(placed(F.col("source") == source).select("tile_lat", "tile_lng").distinct(), "reached-tiles")
    others = placed(F.col("source") != source).join(reached, ["tile_lat", "tile_lng"], "left_semi")
    tile_table.replace_tiles(spark, path, reached, tiles.pack_tiles(tiles.resolve_cells(others)))


def retract_source(spark: SparkSession, tables: str, source: str = "lidar/coastal_block_07.txt",
                   dest: str | None = None) -> DataFrame:
    """Build the tile table from all lines, then take one export file back out of it."""
    path = _dest(spark, dest, "tiles")
    tile_table.write_tiles(tiling.tiles_of(spark, tables), path)
    retract_lines(spark, path, dem_lines(spark, tables), source)
    return tile_table.read_tiles(spark, path)


def compact_tile_table(spark: SparkSession, tables: str, rounds: int = 3) -> DataFrame:
    """Build the tile table in several rounds of arriving lines, then store each tile once and drop the old versions."""
    table = versions.RunTable(spark, "tiles")
    lines = dem_lines(spark, tables)
    first, last = lines.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    step = ((last or 0) - (first or 0)) // (rounds + 1) + 1
    nth = F.floor((F.unix_micros("arrived_at") - (first or 0)) / step)
    tile_table.write_tiles(tiling.built_tiles(lines.where(nth == 0)), table.path)
    for later in range(1, rounds + 1):
        fold_new_lines(spark, table.path, lines.where(nth == later))
    tile_table.compact_tiles(spark, table.path)
    table.drop_superseded()
    return tile_table.read_tiles(spark, table.path)


def merge_tile_store(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Merge the readable cells of the old store under a fresh build and write the result as the tile table."""
    path = _dest(spark, dest, "tiles")
    old = serving.stored_cells(spark, tables).where(F.col("elev").between(int(ELEV_MIN), int(ELEV_MAX)))
    merged = tiles.prefer_fresh(tiling.cells(spark, tables), old)
    packed = tiles.pack_tiles(merged, F.count_if("from_old").cast("int").alias("n_old"))
    tile_table.write_tiles(packed, path)
    written = versions.read_current(spark, path, f"{tile_table.TILE_TABLE_SCHEMA}, n_old INT", tile_table.BLOCK_COLUMNS)
    return written.select("tile_lat", "tile_lng", "tile_key", "n_cells", "n_old", "cells")


def build_overview_tiles(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Build tiles ten times coarser, one for each slot of the map view, and write them with their images."""
    packed = tiles.pack_tiles(tiles.overview_squares(profiling.placed_lines(spark, tables, keep=[])))
    images = render.with_images(packed.drop("tile_key"))
    return publish(images.withColumnsRenamed({"tile_lat": "over_lat", "tile_lng": "over_lng"}), _dest(spark, dest, "overview-tiles"))


def fold_new_lines(spark: SparkSession, path: str, new_lines: DataFrame) -> None:
    """Fold newly arrived lines into the tile table at ``path``, rewriting only reached tiles."""
    # The update uses the new cells several times, so they are computed once.
    new_cells = stored_once(tiles.resolve_cells(tiles.placed_samples(
        cleaning.valid_points(new_lines, keep=[]))), "new-cells")
    tile_table.update_tiles(spark, path, new_cells)


def ingest_dem_lines(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Load the raw lines into the lines table (each line_id once) and read the table back."""
    path = _dest(spark, dest, "lines")
    lines_table.ingest_lines(spark, dem_lines(spark, tables), path)
    return lines_table.read_lines(spark, path)


def quarantine_rejected_lines(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write every rejected line with its reason to a quarantine table."""
    return publish(profiling.quarantine_rejected_lines(spark, tables), _dest(spark, dest, "rejected-lines"))


def invalid_requests(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write requests with unreadable or off-globe coordinates to a quarantine table."""
    return publish(serving.invalid_request_rows(spark, tables), _dest(spark, dest, "invalid-requests"))


def validate_tile_store(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write every problem of the raw tile store to a quarantine table."""
    return publish(serving.validate_tile_store(spark, tables), _dest(spark, dest, "store-problems"))


def profile_dataset(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write the dataset profile as a one-row report table."""
    return publish(profiling.profile_dataset(spark, tables), _dest(spark, dest, "profile"))


def export_store_rows(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write freshly built tiles in the key-value store's row layout."""
    return publish(tiling.export_store_rows(spark, tables), _dest(spark, dest, "store-rows"))


def render_tiles(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Render every valid stored tile and write the images as a table of origin and PNG."""
    return publish(serving.tile_images(spark, tables), _dest(spark, dest, "tile-images"))


def prerender_hot_tiles(spark: SparkSession, tables: str, k: int = 100, dest: str | None = None) -> DataFrame:
    """Render the k most requested stored tiles into an image cache table."""
    per_tile = serving.requests_per_tile(spark, tables).where(F.col("found"))
    top = lookup.top_requested_tiles(per_tile, k)
    images = serving.images_for(serving.stored_tiles(spark, tables), top)
    ranked = top.join(images, ["tile_lat", "tile_lng"]).select("rank", "tile_lat", "tile_lng", "n_requests", "png")
    return publish(ranked, _dest(spark, dest, "image-cache"))


def publish_changed_images(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Build tiles from all lines and write the images of those that look different from the stored ones."""
    changed = render.changed_images(serving.stored_tiles(spark, tables), tiles.pack_tiles(tiling.cells(spark, tables)))
    return publish(changed, _dest(spark, dest, "changed-images"))


def export_height_files(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write the terrain as one-degree height files into a new folder and read them back."""
    folder = _dest(spark, dest, "height-files")
    height_folder.write_files(height_files.height_squares(tiling.grid_heights(spark, tables)), folder)
    return height_folder.read_files(spark, folder)


def contour_lines(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write the map's contour lines, one for every 100 m of height, as a table of whole lines."""
    return publish(contours.contour_lines(tiling.grid_heights(spark, tables)), _dest(spark, dest, "contours"))
