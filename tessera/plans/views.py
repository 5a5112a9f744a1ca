"""Jobs over map sessions: initial views, pans, and the images they show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import lookup, viewport
from tessera.plans.serving import attach_images, stored_keys, stored_tiles
from tessera.sources.tables import map_requests, pan_moves, viewports


def clean_moves(spark: SparkSession, tables: str) -> DataFrame:
    """The pan log with directions cleaned and repeats and unknown directions removed."""
    return viewport.clean_moves(pan_moves(spark, tables))


def viewport_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's 80 slot coordinates on load."""
    return viewport.viewport_requests(viewports(spark, tables))


def pan_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The slot coordinates each pan newly exposes."""
    return viewport.pan_requests(viewports(spark, tables), clean_moves(spark, tables))


def final_viewport_origin(spark: SparkSession, tables: str) -> DataFrame:
    """Where each session's view ended after all its pans."""
    return viewport.final_viewport_origin(viewports(spark, tables), clean_moves(spark, tables))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One line per session: moves kept and dropped, requests and their time span."""
    return viewport.session_summary(viewports(spark, tables), pan_moves(spark, tables),
                                    map_requests(spark, tables))


def locate_slots(slots: DataFrame) -> DataFrame:
    """Add tile keys to rows with slot coordinates lat and lng."""
    return slots.withColumns(lookup.locate(F.col("lat"), F.col("lng"))).drop("lat_px", "lng_px")


def viewport_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Initial view slots with their tile keys and whether the store holds them."""
    return lookup.mark_found(locate_slots(viewport_requests(spark, tables)), stored_keys(spark, tables))


def render_viewports(spark: SparkSession, tables: str) -> DataFrame:
    """The image shown in each slot of each session's initial view."""
    slots = locate_slots(viewport_requests(spark, tables))
    return attach_images(slots, stored_tiles(spark, tables)).select(
        "viewport_id", "slot_row", "slot_col", "lat", "lng", "tile_lat", "tile_lng", "found", "png")


def viewport_slot_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per session: slots, slots showing stored data, and distinct tiles shown."""
    slots = viewport_slots(spark, tables)
    found_tile = F.when(F.col("found"), F.struct("tile_lat", "tile_lng"))
    return slots.groupBy("viewport_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_slots"),
        F.sum(F.col("found").cast("int")).cast("int").alias("n_found"),
        F.count_distinct(found_tile).cast("int").alias("n_tiles"))


def pan_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Exposed pan slots with their tile keys and whether the store holds them."""
    return lookup.mark_found(locate_slots(pan_requests(spark, tables)), stored_keys(spark, tables))


def pan_and_render(spark: SparkSession, tables: str) -> DataFrame:
    """The images each pan newly exposes at the edge of the view."""
    slots = locate_slots(pan_requests(spark, tables))
    return attach_images(slots, stored_tiles(spark, tables)).select(
        "viewport_id", "move_id", "seq", "slot_row", "slot_col", "lat", "lng",
        "tile_lat", "tile_lng", "found", "png")


def pan_edge_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, the share of exposed pan slots the store can show."""
    per_session = pan_slots(spark, tables).groupBy("viewport_id").agg(
        F.count(F.lit(1)).alias("n_exposed"),
        F.sum(F.col("found").cast("int")).cast("bigint").alias("n_found"))
    return per_session.withColumn(
        "hit_rate", F.col("n_found").cast("double") / F.col("n_exposed").cast("double"))
