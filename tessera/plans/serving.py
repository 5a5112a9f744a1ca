"""Jobs over the tile store and the request log: parsing, lookups, demand and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cache, lookup, nearest, render, store
from tessera.operators.membership import key_bitmap, may_hold
from tessera.plans.tiling import cells as fresh_cells
from tessera.sources.tables import map_requests, tile_store

# The map's default view origin lies in this tile; it is the hottest tile.
DEFAULT_TILE = (432750, -12000)
# Box around the map's default view, in degrees (lat_min, lat_max, lng_min, lng_max).
DEFAULT_BOX = (43.0, 45.5, -1.5, 1.5)


def stored_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Typed cells of the raw tile store."""
    return store.parse_tile_store(tile_store(spark, tables))


def stored_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored tile with its cells in one row."""
    return store.stored_tiles(tile_store(spark, tables))


def stored_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct origins of valid stored tiles."""
    return store.stored_tile_keys(tile_store(spark, tables))


def parse_tile_store(spark: SparkSession, tables: str) -> DataFrame:
    """Typed cells of the raw tile store, read as the tile server reads them."""
    return stored_cells(spark, tables)


def validate_tile_store(spark: SparkSession, tables: str) -> DataFrame:
    """Every bad key, qualifier or value of the raw tile store."""
    return store.validate_tile_store(tile_store(spark, tables))


def get_tile(spark: SparkSession, tables: str, tile_lat: int = DEFAULT_TILE[0],
             tile_lng: int = DEFAULT_TILE[1]) -> DataFrame:
    """The raw store row of one tile origin."""
    return store.get_tile(tile_store(spark, tables), tile_lat, tile_lng)


def get_tiles_in_box(spark: SparkSession, tables: str, box: tuple[float, float, float, float] = DEFAULT_BOX
                     ) -> DataFrame:
    """Stored tiles whose origin lies in a latitude and longitude box."""
    return store.get_tiles_in_box(stored_cells(spark, tables), *box)


def tile_store_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh build against the stored tiles, tile by tile."""
    return store.tile_store_diff(fresh_cells(spark, tables), stored_cells(spark, tables))


def lookups(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct request resolved against the store, with extra request columns ``keep``."""
    return lookup.lookup_tiles(map_requests(spark, tables), stored_keys(spark, tables), keep)


def lookup_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct request's tile keys and whether the store holds the tile."""
    return lookups(spark, tables)


def requests_per_tile(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and sessions per requested tile."""
    return lookup.requests_per_tile(lookup.parse_requests(map_requests(spark, tables)), stored_keys(spark, tables))


def top_requested_tiles(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k most requested tiles."""
    return lookup.top_requested_tiles(requests_per_tile(spark, tables), k)


def missing_requested_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Requested tiles the store lacks."""
    return lookup.missing_requested_tiles(requests_per_tile(spark, tables))


def tile_hit_rate_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of requests the store could answer."""
    return lookup.tile_hit_rate_by_day(lookups(spark, tables, keep=("requested_at",)))


def invalid_request_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with unreadable or off-globe coordinates, with the reason."""
    return lookup.invalid_requests(lookup.parse_requests(
        map_requests(spark, tables), keep=("requested_at", "latitude", "longitude")))


def approx_distinct_viewers_per_tile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct sessions per requested tile."""
    return lookup.approx_distinct_viewers_per_tile(lookup.parse_requests(map_requests(spark, tables)))


def approx_top_requested_tiles(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k most requested tiles, without reading the store."""
    return lookup.approx_top_requested_tiles(lookup.parse_requests(map_requests(spark, tables)), k)


def colorize(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored cell with its colour."""
    return render.colorize(stored_cells(spark, tables)).select(
        "tile_key", "off_lat", "off_lng", "elev", "r", "g", "b", "a")


def colour_legend(spark: SparkSession, tables: str) -> DataFrame:
    """The colour of every stored elevation value."""
    return render.colour_legend(stored_cells(spark, tables))


def densify_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored tile at all 62,500 positions."""
    return render.densify_tiles(stored_tiles(spark, tables))


def raster_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored tile's pixels as RGBA at their image positions."""
    return render.raster_layout(densify_tiles(spark, tables))


def tile_images(spark: SparkSession, tables: str) -> DataFrame:
    """One PNG per valid stored tile."""
    return render.render_tiles(stored_tiles(spark, tables))


def images_for(tiles: DataFrame, wanted: DataFrame) -> DataFrame:
    """PNGs of the stored tiles named in ``wanted`` (tile_lat, tile_lng), each rendered once.

    Tiles are picked where they lie, so no stored cell is shuffled; a few others may be rendered too.
    """
    keys = ["tile_lat", "tile_lng"]
    return render.render_tiles(tiles.where(may_hold(key_bitmap(wanted.dropna(subset=keys), keys), keys)))


def attach_images(rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``found`` and ``png`` to rows with tile keys: the stored tile's image, or the background image.

    Each distinct stored tile is rendered once and joined back; the image of a
    miss is one constant. Every stored tile has an image, so this one join also
    tells hits from misses. Adaptive execution splits its hot tiles (most views
    show the same few) over several tasks.
    """
    joined = rows.join(images_for(tiles, rows), ["tile_lat", "tile_lng"], "left")
    return joined.withColumns({
        "found": F.col("png").isNotNull(),
        "png": F.coalesce("png", F.lit(render.background_png()))})


def serve_tile_requests(spark: SparkSession, tables: str) -> DataFrame:
    """For each distinct request, the image the tile server should return."""
    rows = lookup.parse_requests(map_requests(spark, tables)).select("request_id", "tile_lat", "tile_lng")
    return attach_images(rows, stored_tiles(spark, tables)).select(
        "request_id", "tile_lat", "tile_lng", "found", "png")


def elevation_at_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The elevation at every requested coordinate, from the nearest readable pixel of its stored tile."""
    return nearest.elevation_at_requests(lookup.parse_requests(map_requests(spark, tables)), stored_tiles(spark, tables))


def stale_stored_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Stored tiles that newer valid lines would change, with the newest arrival and the late line count."""
    from tessera.plans.profiling import placed_lines
    return store.stale_stored_tiles(placed_lines(spark, tables, keep=["line_id", "arrived_at"]),
                                    tile_store(spark, tables))


def cache_size_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Hits of image caches of growing size, had they served the logged requests for stored tiles."""
    return cache.cache_size_curve(lookups(spark, tables, keep=("requested_at",)).where("found"))
