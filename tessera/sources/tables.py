"""Readers for the service's tables stored as Parquet in one folder.

Every table is read with its Parquet schema; column pruning and filter
pushdown reach the scan because callers only ever add projections and
predicates on top of these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's own tables.
DEM_LINES = "dem_lines"
TILE_STORE = "tile_store"
VIEWPORTS = "viewports"
PAN_MOVES = "pan_moves"
MAP_REQUESTS = "map_requests"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dem_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw elevation export lines: line_id, source, line_no, arrived_at, value."""
    return read_table(spark, tables_dir, DEM_LINES)


def tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value tile store as rows: tile_key, written_at, cells(qualifier, value)."""
    return read_table(spark, tables_dir, TILE_STORE)


def viewports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map sessions: viewport_id, opened_at, lat0, lng0."""
    return read_table(spark, tables_dir, VIEWPORTS)


def pan_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pan button clicks: move_id, viewport_id, seq, moved_at, received_at, direction."""
    return read_table(spark, tables_dir, PAN_MOVES)


def map_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile request log: request_id, viewport_id, requested_at, latitude, longitude."""
    return read_table(spark, tables_dir, MAP_REQUESTS)
