"""Connected areas of coverage: tiles grouped by eight-neighbour contact.

Connected components are computed with the alternating large-star /
small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii,
"Connected Components in MapReduce and Beyond", SoCC 2014), which needs a
logarithmic number of rounds of joins and aggregations, whatever the shape
or diameter of an area. Each round's edge set is checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor never replays
earlier rounds. Labels are the least tile of each area (least tile_lat, then
least tile_lng), encoded in one order-preserving long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import TILE_SIZE
from tessera.session import shared_folder

# Order-preserving encoding of a tile origin (pixels) into one long.
_LAT_SHIFT = 900000
_LNG_SHIFT = 1800000
_LNG_SPAN = 4000000
# Neighbours reached from a tile in one direction, so every contact is listed once.
_FORWARD = [(0, TILE_SIZE), (TILE_SIZE, -TILE_SIZE), (TILE_SIZE, 0), (TILE_SIZE, TILE_SIZE)]


def tile_id(tile_lat: Column, tile_lng: Column) -> Column:
    return (tile_lat.cast("long") + _LAT_SHIFT) * _LNG_SPAN + (tile_lng.cast("long") + _LNG_SHIFT)


def id_lat(node: Column) -> Column:
    return (F.floor(node / _LNG_SPAN) - _LAT_SHIFT).cast("int")


def id_lng(node: Column) -> Column:
    return (F.pmod(node, F.lit(_LNG_SPAN)) - _LNG_SHIFT).cast("int")


def contact_edges(tiles: DataFrame) -> DataFrame:
    """Edges (u, v) between tiles whose origins differ by at most one tile on each axis."""
    keys = tiles.select("tile_lat", "tile_lng").distinct()
    offsets = F.array(*[F.struct(F.lit(a).alias("d_lat"), F.lit(b).alias("d_lng")) for a, b in _FORWARD])
    probes = keys.select("tile_lat", "tile_lng", F.inline(offsets))
    probes = probes.select(
        tile_id(F.col("tile_lat"), F.col("tile_lng")).alias("u"),
        (F.col("tile_lat") + F.col("d_lat")).alias("n_lat"),
        (F.col("tile_lng") + F.col("d_lng")).alias("n_lng"))
    hits = probes.join(keys.withColumnRenamed("tile_lat", "n_lat").withColumnRenamed("tile_lng", "n_lng"),
                       ["n_lat", "n_lng"])
    return hits.select("u", tile_id(F.col("n_lat"), F.col("n_lng")).alias("v"))


def join_heavy(rows: DataFrame, keyed: DataFrame, key: str, weight: str, most: int) -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per ``key`` and the number of its rows in ``weight``.

    Keys with more than ``most`` rows go to every task, so their rows stay where they are and no task gets them all.
    With ``most`` a thousandth of all rows, such keys are at most a thousand.
    """
    heavy = F.broadcast(keyed.where(F.col(weight) > most))
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(keyed, key))


def _large_star(edges: DataFrame, most: int) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    larger = join_heavy(both.where(F.col("v") > F.col("u")), least, "u", "n", most)
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, most: int) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = oriented.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    members = join_heavy(oriented, least, "u", "n", most)
    spokes = members.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .union(least.select("u", F.col("m").alias("v")))
    return spokes.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node with an edge to the least node of its component: (node, label)."""
    shared_folder(edges.sparkSession)

    def fingerprint(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    before, after = None, fingerprint(current)
    while before != after:
        most = after[0] // 500
        current = _small_star(_large_star(current, most).checkpoint(), most).checkpoint()
        before, after = after, fingerprint(current)
    # After convergence every component is a star around its least node.
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")) \
        .union(current.select(F.col("v").alias("node"), F.col("v").alias("label"))) \
        .groupBy("node").agg(F.min("label").alias("label"))


def coverage_regions(tiles: DataFrame) -> DataFrame:
    """Each tile with its region's least tile and the region's tile count."""
    keys = tiles.select("tile_lat", "tile_lng").distinct() \
        .withColumn("node", tile_id(F.col("tile_lat"), F.col("tile_lng")))
    labels = connected_components(contact_edges(keys))
    labelled = keys.join(labels, "node", "left") \
        .withColumn("label", F.coalesce(F.col("label"), F.col("node")))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_tiles"))
    return join_heavy(labelled, sizes, "label", "n_tiles", keys.count() // 1000).select(
        "tile_lat", "tile_lng",
        id_lat(F.col("label")).alias("region_lat"), id_lng(F.col("label")).alias("region_lng"),
        "n_tiles")
