"""The tile table: packed tiles stored as Parquet, laid out for single-tile reads.

Layout: a versioned table (see :mod:`tessera.sources.versions`) whose
versions are partitioned by one-degree blocks (``lat_band``, ``lng_band`` =
tile origin in whole degrees, truncated toward zero); a block is written as
one file per half-degree square, or several where a square holds much data,
each sorted by (tile_lat, tile_lng). A read of one tile opens one block and
skips row groups by statistics. One directory per block (not per tile: the
globe has about 100 million tile positions but only 65,341 one-degree blocks)
keeps the file count proportional to the data.

Building or refreshing writes a full version; an incremental update writes a
partial version holding only the tiles its new cells reach. Readers take each
tile from the newest version that has it. A partial version removes a tile by
holding it without cells. No write ever deletes a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import truncating_div
from tessera.operators.tiles import CELL_KEYS, TILE_COLUMNS, pack_tiles, unpack_tiles
from tessera.sources import versions
from tessera.sources.paths import path_exists

BLOCK_COLUMNS = ["lat_band", "lng_band"]
TILE_SCHEMA = ("tile_lat INT, tile_lng INT, tile_key STRING, n_cells INT, "
               "cells ARRAY<STRUCT<off_lat: INT, off_lng: INT, elev: INT>>")
TILE_TABLE_SCHEMA = TILE_SCHEMA + ", lat_band INT, lng_band INT"
# Pixels per block edge: one degree.
BLOCK_PIXELS = 10000
# Pixels per edge of the square that one task writes, unless it holds much data: at most 20 x 20 tiles.
FILE_PIXELS = 5000


def with_blocks(tiles: DataFrame) -> DataFrame:
    """Add the partition columns lat_band and lng_band of each tile."""
    return tiles.withColumns({
        "lat_band": truncating_div(F.col("tile_lat"), BLOCK_PIXELS),
        "lng_band": truncating_div(F.col("tile_lng"), BLOCK_PIXELS),
    })


def _layout(tiles: DataFrame) -> DataFrame:
    squares = {f"_square_{c}": F.floor(F.col(f"tile_{c}") / FILE_PIXELS) for c in ("lat", "lng")}
    # Unlike a repartition, this lets adaptive execution divide a task that would get too many bytes.
    return with_blocks(tiles).withColumns(squares).hint("rebalance", *BLOCK_COLUMNS, *squares).drop(*squares) \
        .sortWithinPartitions(*BLOCK_COLUMNS, "tile_lat", "tile_lng")


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Store packed tiles as the tile table at ``path`` (a new full version).

    Further columns are stored too; readers of the tile table leave them out.
    """
    versions.write_version(_layout(tiles), path, BLOCK_COLUMNS, full=True)


def refresh_tiles(tiles: DataFrame, path: str) -> None:
    """Replace the whole tile table with ``tiles``, creating it when absent.

    The new rows are a full version, so no earlier tile is visible after the
    job, including tiles the new rows lack. A failure part way leaves an
    incomplete version that readers ignore; rerunning the job leaves exactly
    the full result.
    """
    write_tiles(tiles, path)


def _copies(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """Tiles in some of the table's folders, with the version each was written in."""
    return spark.read.schema(f"{TILE_TABLE_SCHEMA}, {versions.VERSION} INT").option("basePath", path).parquet(*folders)


def _table(spark: SparkSession, path: str, blocks: DataFrame | None = None) -> DataFrame:
    """Every tile's newest copy; only the blocks named in ``blocks`` are read, where given."""
    live = versions.live_versions(spark, path)
    if not live:
        return spark.createDataFrame([], TILE_SCHEMA)
    copies = _copies(spark, path, [f"{path}/{versions.VERSION}={v}" for v in live])
    if blocks is not None:
        # There are at most 65,341 blocks, so their keys go to every task and other blocks are never read.
        copies = copies.join(F.broadcast(blocks), BLOCK_COLUMNS, "left_semi")
    if len(live) > 1:
        newest = copies.where(F.col(versions.VERSION) > live[0]).groupBy("tile_lat", "tile_lng") \
            .agg(F.max(versions.VERSION).alias("newest"))
        copies = copies.join(newest, ["tile_lat", "tile_lng"], "left") \
            .where(F.col(versions.VERSION) == F.coalesce("newest", versions.VERSION))
    return copies.where("n_cells > 0").select(*TILE_COLUMNS)


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The whole tile table, in the tile table's columns."""
    return _table(spark, path)


def read_tile(spark: SparkSession, path: str, tile_lat: int, tile_lng: int) -> DataFrame:
    """Zero or one tile by origin: lists and reads its block alone, skipping row groups by statistics."""
    block = f"lat_band={int(tile_lat / BLOCK_PIXELS)}/lng_band={int(tile_lng / BLOCK_PIXELS)}"
    folders = [f"{path}/{versions.VERSION}={v}/{block}" for v in versions.live_versions(spark, path)]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], TILE_SCHEMA)
    copies = _copies(spark, path, folders).where(
        (F.col("tile_lat") == int(tile_lat)) & (F.col("tile_lng") == int(tile_lng)))
    return copies.orderBy(F.desc(versions.VERSION)).limit(1).where("n_cells > 0").select(*TILE_COLUMNS)


def merge_cells(tiles: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Tiles with new cells folded in: a touched cell keeps the higher elevation."""
    old = unpack_tiles(tiles)
    merged = old.unionByName(new_cells.select(*CELL_KEYS, "elev")) \
        .groupBy(*CELL_KEYS).agg(F.max("elev").alias("elev"))
    return pack_tiles(merged)


def update_tiles(spark: SparkSession, path: str, new_cells: DataFrame) -> None:
    """Fold new cells into the tile table, rewriting only the tiles the new cells reach.

    Blocks without new cells are not read. Reached tiles go into a new partial
    version; all others stay in the files they are in. Merging by maximum
    makes a rerun with the same cells change nothing. :func:`compact_tiles`
    folds many partial versions into one.
    """
    if not versions.table_exists(spark, path):
        write_tiles(pack_tiles(new_cells.select(*CELL_KEYS, "elev")), path)
        return
    cells = with_blocks(new_cells.select(*CELL_KEYS, "elev"))
    reached = cells.select("tile_lat", "tile_lng").distinct()
    old_tiles = _table(spark, path, cells.select(*BLOCK_COLUMNS).distinct()) \
        .join(reached, ["tile_lat", "tile_lng"], "left_semi")
    versions.write_version(_layout(merge_cells(old_tiles, cells)), path, BLOCK_COLUMNS, full=False)


def replace_tiles(spark: SparkSession, path: str, reached: DataFrame, tiles: DataFrame) -> None:
    """Give the ``reached`` tiles (tile_lat, tile_lng) of the table the content they have in ``tiles``, or remove them.

    Only tiles that change are written, to a new partial version. Other tiles stay in the files they are in.
    """
    keys = ["tile_lat", "tile_lng"]
    old = _table(spark, path, with_blocks(reached).select(*BLOCK_COLUMNS).distinct()).join(reached, keys, "left_semi")
    both = old.select(*keys, F.col("tile_key").alias("old_key"), F.col("cells").alias("old_cells")) \
        .join(tiles.select(*TILE_COLUMNS), keys, "full_outer")
    changed = both.where(~F.col("cells").eqNullSafe(F.col("old_cells"))).select(
        *keys, F.coalesce("tile_key", "old_key").alias("tile_key"), F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        F.coalesce("cells", F.slice("old_cells", 1, 0)).alias("cells"))
    versions.write_version(_layout(changed), path, BLOCK_COLUMNS, full=False)


def compact_tiles(spark: SparkSession, path: str) -> None:
    """Fold the partial versions of many updates into one full version, so that reads list fewer folders."""
    write_tiles(read_tiles(spark, path), path)
