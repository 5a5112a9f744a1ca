"""Resolving tile requests to tiles, and demand statistics over the request log.

A request names a coordinate in degrees as text. It resolves to the tile that
the tile builder would have put that coordinate in: snap to the nearest pixel
(ties up), then truncate toward zero to a multiple of 250. Coordinates that do
not read as numbers or lie off the globe resolve to NULL keys and are misses.

The store side of a lookup is the set of distinct stored tile origins, which
is bounded by the number of tiles on the globe and usually far smaller than
the request log; the join is a plain equi-join so adaptive execution can turn
it into a broadcast once the real size is known, and split hot tiles (the
default view gets most requests) with its skew-join handling otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import on_globe, snap_pixel, tile_key, tile_origin
from tessera.functions.numbers import read_trimmed_request_number, trim_space
from tessera.functions.time import utc_day
from tessera.operators.tiles import rank_top
from tessera.operators.copies import drop_copies

LOOKUP_COLUMNS = ["request_id", "viewport_id", "lat", "lng", "lat_px", "lng_px", "tile_lat", "tile_lng", "found"]


def locate(lat: Column, lng: Column) -> dict[str, Column]:
    """Pixel and tile keys of a coordinate; all NULL unless both are on the globe."""
    ok = F.coalesce(on_globe(lat, lng), F.lit(False))
    lat_px = F.when(ok, snap_pixel(lat))
    lng_px = F.when(ok, snap_pixel(lng))
    return {
        "lat_px": lat_px,
        "lng_px": lng_px,
        "tile_lat": F.when(ok, tile_origin(snap_pixel(lat))),
        "tile_lng": F.when(ok, tile_origin(snap_pixel(lng))),
    }


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct request_id with its coordinate read and located.

    ``keep`` names extra request columns to carry (requested_at, the raw
    texts); only those travel through the de-duplicating shuffle.
    """
    # The coordinates come out of a generator so that later predicates on the
    # tile keys cannot be inlined down to the text and re-run its parsing.
    texts = requests.select("request_id", "viewport_id", *keep,
                            trim_space(F.col("latitude")).alias("_lat_text"),
                            trim_space(F.col("longitude")).alias("_lng_text"))
    coords = F.struct(read_trimmed_request_number(F.col("_lat_text")).alias("lat"),
                      read_trimmed_request_number(F.col("_lng_text")).alias("lng"))
    parsed = texts.select("request_id", "viewport_id", *keep, F.inline(F.array(coords)))
    located = parsed.withColumns(locate(F.col("lat"), F.col("lng")))
    # Repeated log rows are exact copies.
    return drop_copies(located, requests.count())


def mark_found(df: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add ``found``: the row's tile keys name a stored tile (NULL keys never match)."""
    hits = stored_keys.select("tile_lat", "tile_lng").withColumn("found", F.lit(True))
    joined = df.join(hits, ["tile_lat", "tile_lng"], "left")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def lookup_tiles(requests: DataFrame, stored_keys: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct request with its pixel, tile keys and whether the store holds the tile."""
    located = mark_found(parse_requests(requests, keep), stored_keys)
    return located.select(*LOOKUP_COLUMNS, *keep)


def requests_per_tile(parsed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Requests and distinct sessions per requested tile, and whether it is stored.

    The distinct-session count is a two-level aggregation (tile and session,
    then tile), both combined on the map side, so a hot tile never lands
    whole in one task. Only the counted tiles are looked up in the store.
    """
    keyed = parsed.where(F.col("tile_lat").isNotNull() & F.col("tile_lng").isNotNull())
    per_session = keyed.groupBy("tile_lat", "tile_lng", "viewport_id").agg(F.count(F.lit(1)).alias("n"))
    per_tile = per_session.groupBy("tile_lat", "tile_lng").agg(
        F.sum("n").cast("bigint").alias("n_requests"),
        F.count("viewport_id").alias("n_viewports"))
    return mark_found(per_tile, stored_keys)


def top_requested_tiles(per_tile: DataFrame, k: int = 100) -> DataFrame:
    """The k most requested tiles, ranked 1..k (ties by tile origin)."""
    return rank_top(per_tile.select("tile_lat", "tile_lng", "n_requests", "found"), "n_requests", k)


def missing_requested_tiles(per_tile: DataFrame) -> DataFrame:
    """Requested tiles the store lacks, with their demand."""
    return per_tile.where(~F.col("found")).select(
        "tile_lat", "tile_lng", tile_key(F.col("tile_lat"), F.col("tile_lng")).alias("tile_key"),
        "n_requests", "n_viewports")


def tile_hit_rate_by_day(lookups: DataFrame) -> DataFrame:
    """Per UTC day: requests, requests with valid keys, requests found, and the hit rate."""
    valid = F.col("tile_lat").isNotNull() & F.col("tile_lng").isNotNull()
    daily = lookups.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(valid.cast("int")).cast("bigint").alias("n_valid"),
        F.sum(F.col("found").cast("int")).cast("bigint").alias("n_found"))
    return daily.withColumn("hit_rate", F.when(
        F.col("n_valid") > 0, F.col("n_found").cast("double") / F.col("n_valid").cast("double")))


def invalid_requests(parsed: DataFrame) -> DataFrame:
    """Requests whose coordinate cannot be read or lies off the globe, with the reason."""
    invalid = parsed.where(F.col("tile_lat").isNull() | F.col("tile_lng").isNull())
    reason = F.when(F.col("lat").isNull() | F.col("lng").isNull(), "unreadable").otherwise("out_of_range")
    return invalid.select("request_id", "viewport_id", "requested_at", "latitude", "longitude",
                          reason.alias("reason"))


# The distinct-session sketch has 2^14 registers, a relative standard deviation
# of 0.8%: a 5% error bound is six standard deviations away.
VIEWER_SKETCH_BITS = 14


def approx_distinct_viewers_per_tile(parsed: DataFrame) -> DataFrame:
    """Per requested tile: exact request count and an estimated distinct session count.

    One map-side-combined aggregation with a sketch per tile; no distinct set of
    sessions is ever shuffled. A sketch grows with its sessions up to a fixed
    size, as most tiles have few and a task may see every tile.
    """
    keyed = parsed.where(F.col("tile_lat").isNotNull() & F.col("tile_lng").isNotNull())
    return keyed.groupBy("tile_lat", "tile_lng").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("viewport_id", VIEWER_SKETCH_BITS)).alias("n_viewports_est"))


def approx_top_requested_tiles(parsed: DataFrame, k: int = 100) -> DataFrame:
    """The k most requested tiles without reading the store.

    Request counts per tile are combined on the map side, so the shuffle
    carries at most one row per tile and map task; the top k then comes from
    a per-partition top-k merge rather than a sort. Counts are exact, which
    is within any error allowance.
    """
    keyed = parsed.where(F.col("tile_lat").isNotNull() & F.col("tile_lng").isNotNull())
    per_tile = keyed.groupBy("tile_lat", "tile_lng").agg(F.count(F.lit(1)).alias("n_requests_est"))
    ordering = [F.col("n_requests_est").desc(), F.col("tile_lat").asc(), F.col("tile_lng").asc()]
    return per_tile.orderBy(*ordering).limit(k).select("tile_lat", "tile_lng", "n_requests_est")
