"""Reading and checking the key-value tile store as the tile server reads it.

A store row is keyed by the tile origin in degrees (``43.275,-1.2``) and holds
one (qualifier, value) entry per pixel: the qualifier is ``off_lat,off_lng``
and the value the elevation in metres as text. The readings here are those of
the tile server:

* a key is valid when it is two decimal numbers joined by ',' whose values
  times 10,000, rounded to the nearest integer, are multiples of 250;
* a qualifier is valid when it is exactly ``A,B`` with A and B in 0..249,
  plain decimal without sign or leading zeros;
* a value reads like ``parseInt``: leading white space, optional sign, the
  longest run of digits; no digit gives NULL.

Everything is a per-row expression over the store rows; cells are exploded
only for rows whose key is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import ELEV_MAX, ELEV_MIN, TILE_SIZE, snap_pixel
from tessera.functions.numbers import read_int_prefix
from tessera.operators.membership import key_bitmap, may_hold

# A decimal number in a row key: optional '-', digits, optional fraction.
KEY_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
KEY_PATTERN = rf"^{KEY_NUMBER},{KEY_NUMBER}\z"
# An offset 0..249 in plain decimal without leading zeros; a qualifier is two of them.
OFFSET = r"(2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
QUALIFIER_PATTERN = rf"^{OFFSET},{OFFSET}\z"

# Degrees beyond this are no place on any map, and their pixels would not fit an integer.
KEY_LIMIT = 100_000

STORED_CELL_COLUMNS = ["tile_key", "tile_lat", "tile_lng", "off_lat", "off_lng", "elev"]


def key_origin(tile_key: Column) -> tuple[Column, Column]:
    """The (lat, lng) pixel origins a row key names, NULL when it is not two decimals of sensible size."""
    parts = F.split(tile_key, ",", -1)
    well_formed = tile_key.rlike(KEY_PATTERN)

    def origin(part: int) -> Column:
        degrees = F.get(parts, part).try_cast("double")
        return F.when(well_formed & (F.abs(degrees) <= KEY_LIMIT), snap_pixel(degrees))

    return origin(0), origin(1)


def with_key_origin(store: DataFrame) -> DataFrame:
    """Add tile_lat, tile_lng (NULL unless the key is a valid tile origin) and ``key_valid``."""
    lat, lng = key_origin(F.col("tile_key"))
    with_origin = store.withColumns({"key_lat": lat, "key_lng": lng})
    valid = (F.col("key_lat").isNotNull() & (F.col("key_lat") % TILE_SIZE == 0)
             & (F.col("key_lng") % TILE_SIZE == 0))
    return with_origin.withColumns({
        "key_valid": F.coalesce(valid, F.lit(False)),
        "tile_lat": F.when(valid, F.col("key_lat")),
        "tile_lng": F.when(valid, F.col("key_lng")),
    }).drop("key_lat", "key_lng")


def qualifier_offsets(qualifier: Column) -> tuple[Column, Column, Column]:
    """(valid, off_lat, off_lng) of a qualifier; the offsets mean something only where it is valid."""
    valid = F.coalesce(qualifier.rlike(QUALIFIER_PATTERN), F.lit(False))
    return valid, *(F.substring_index(qualifier, ",", side).try_cast("int") for side in (1, -1))


def store_entries(store: DataFrame) -> DataFrame:
    """One row per entry of every row with a valid key, with raw and read fields."""
    keyed = with_key_origin(store.select("tile_key", "cells")).where(F.col("key_valid"))
    entries = keyed.select("tile_key", "tile_lat", "tile_lng", F.inline("cells"))
    valid, a, b = qualifier_offsets(F.col("qualifier"))
    # Read each entry once inside a generator, so later filters on the readings
    # are not inlined back into the text and evaluated twice.
    readings = F.struct(valid.alias("qualifier_valid"), a.alias("off_lat"), b.alias("off_lng"),
                        read_int_prefix(F.col("value")).alias("elev"))
    return entries.select("tile_key", "tile_lat", "tile_lng", "qualifier", "value", F.inline(F.array(readings)))


def parse_tile_store(store: DataFrame) -> DataFrame:
    """Stored cells: one row per entry with a valid key and a valid qualifier."""
    return store_entries(store).where(F.col("qualifier_valid")).select(*STORED_CELL_COLUMNS)


def stored_tiles(store: DataFrame) -> DataFrame:
    """(tile_lat, tile_lng, cells): the readable-as-written cells of each stored tile, possibly none.

    Cells are read inside their row, which stays where it is. Only rows whose
    origin several rows name are gathered, to join their cells in one row; a
    bitmap of these few origins, made from the keys alone, tells them apart.
    """
    def cell(entry: Column) -> Column:
        valid, a, b = qualifier_offsets(entry["qualifier"])
        return F.when(valid, F.struct(a.alias("off_lat"), b.alias("off_lng"),
                                      read_int_prefix(entry["value"]).alias("elev")))

    origin = ["tile_lat", "tile_lng"]
    keyed = with_key_origin(store.select("tile_key", "cells")).where(F.col("key_valid"))
    shared = may_hold(key_bitmap(keyed.groupBy(*origin).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), origin), origin)
    tiles = keyed.select(*origin, F.filter(F.transform("cells", cell), lambda c: c.isNotNull()).alias("cells"))
    several = tiles.where(shared).groupBy(*origin).agg(F.flatten(F.collect_list("cells")).alias("cells"))
    return tiles.where(~shared).unionByName(several)


def stored_tile_keys(store: DataFrame) -> DataFrame:
    """Distinct origins of valid stored tiles: a valid key and at least one valid qualifier.

    Decided row by row with a short-circuiting ``exists`` over the cells, so
    no cell is exploded or shuffled; only one key pair per store row travels.
    Keys are made distinct as one combined column: a join on the two origins then
    deals them anew, which lets adaptive execution split its hot tiles.
    """
    keyed = with_key_origin(store.select("tile_key", "cells")).where(F.col("key_valid"))
    has_cell = F.exists("cells", lambda c: qualifier_offsets(c["qualifier"])[0])
    return keyed.where(has_cell).select(F.struct("tile_lat", "tile_lng").alias("origin")).distinct().select("origin.*")


def validate_tile_store(store: DataFrame) -> DataFrame:
    """Every problem of the store: invalid keys, qualifiers, unreadable or implausible values."""
    keyed = with_key_origin(store.select("tile_key", "cells"))
    bad_keys = keyed.where(~F.col("key_valid")).select(
        "tile_key", F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("string").alias("value"), F.lit("key_invalid").alias("problem"))
    entries = store_entries(store)
    elev = F.col("elev")
    problem = (F.when(~F.col("qualifier_valid"), "qualifier_invalid")
               .when(elev.isNull(), "value_unreadable")
               .when((elev < int(ELEV_MIN)) | (elev > int(ELEV_MAX)), "value_out_of_range"))
    bad_cells = entries.select("tile_key", "qualifier", "value", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())
    return bad_keys.unionByName(bad_cells)


def get_tile(store: DataFrame, tile_lat: int, tile_lng: int) -> DataFrame:
    """Store rows whose key names the given origin in pixels (normally zero or one row).

    The keys that spell this origin, a handful at most, are found from the key column alone; the
    whole rows are then read by key, which skips all other row groups.
    """
    lat, lng = key_origin(F.col("tile_key"))
    spelled = store.select("tile_key").where((lat == F.lit(int(tile_lat))) & (lng == F.lit(int(tile_lng)))).collect()
    return store.where(F.col("tile_key").isin([row["tile_key"] for row in spelled])) \
        .select("tile_key", "written_at", "cells")


def get_tiles_in_box(stored_cells: DataFrame, lat_min: float, lat_max: float,
                     lng_min: float, lng_max: float) -> DataFrame:
    """Stored tiles whose origin in degrees lies inside an inclusive box, with their cell counts."""
    lat_deg = F.col("tile_lat").cast("double") / F.lit(10000.0)
    lng_deg = F.col("tile_lng").cast("double") / F.lit(10000.0)
    inside = (lat_deg >= F.lit(float(lat_min))) & (lat_deg <= F.lit(float(lat_max))) \
        & (lng_deg >= F.lit(float(lng_min))) & (lng_deg <= F.lit(float(lng_max)))
    return stored_cells.where(inside).groupBy("tile_key", "tile_lat", "tile_lng").agg(
        F.count(F.lit(1)).alias("n_cells"))


def tile_store_diff(fresh_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Tile-by-tile comparison of freshly built cells with stored cells.

    A full outer join on the whole cell key (so a hot tile is spread over
    many reducers), then a map-side-combined count per tile. Where several
    store keys name one origin, a position counts once per key on the stored
    side, and differs unless all its stored values equal the fresh one.
    """
    keys = ["tile_lat", "tile_lng", "off_lat", "off_lng"]
    fresh = fresh_cells.select(*keys, F.col("elev").alias("fresh_elev"), F.lit(True).alias("in_fresh"))
    stored = stored_cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_here"), F.count("elev").alias("n_read"),
        F.min("elev").alias("lowest"), F.max("elev").alias("highest"))
    both = fresh.join(stored, keys, "full_outer")
    in_fresh = F.coalesce(F.col("in_fresh"), F.lit(False))
    same = in_fresh & (F.col("n_read") == F.col("n_here")) \
        & (F.col("lowest") == F.col("fresh_elev")) & (F.col("highest") == F.col("fresh_elev"))
    differs = ~F.coalesce(same, F.lit(False))
    per_tile = both.groupBy("tile_lat", "tile_lng").agg(
        F.sum(in_fresh.cast("int")).cast("bigint").alias("n_fresh"),
        F.coalesce(F.sum("n_here"), F.lit(0)).cast("bigint").alias("n_stored"),
        F.sum(differs.cast("int")).cast("bigint").alias("n_differ"))
    status = (F.when(F.col("n_stored") == 0, "added")
              .when(F.col("n_fresh") == 0, "removed")
              .when(F.col("n_differ") == 0, "same")
              .otherwise("changed"))
    return per_tile.select("tile_lat", "tile_lng", status.alias("status"), "n_fresh", "n_stored", "n_differ")


def stale_stored_tiles(placed_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Stored tiles that valid lines reached after the tile was written.

    ``placed_lines`` are valid points placed in tiles, with ``line_id`` and
    ``arrived_at``. Per stored tile (valid key): its written_at, the latest
    arrival among lines reaching it, and how many distinct lines arrived after
    it was written; only tiles with at least one such line are listed. Lines
    are counted per tile with map-side combining after a de-duplication on
    line_id. The count is keyed by one combined column, not by the join's own,
    so the join may split a hot tile over several tasks.
    """
    stored = with_key_origin(store.select("tile_key", "written_at")).where(F.col("key_valid")) \
        .select("tile_key", "tile_lat", "tile_lng", "written_at")
    per_line = placed_lines.select("line_id", "tile_lat", "tile_lng", "arrived_at").distinct()
    joined = per_line.join(stored, ["tile_lat", "tile_lng"])
    late = joined.where(F.col("arrived_at") > F.col("written_at"))
    tile = F.struct("tile_key", "tile_lat", "tile_lng", "written_at").alias("tile")
    return late.select(tile, "arrived_at").groupBy("tile").agg(
        F.max("arrived_at").alias("last_arrived_at"),
        F.count(F.lit(1)).alias("n_late_lines")).select("tile.*", "last_arrived_at", "n_late_lines")
