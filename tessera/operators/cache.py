"""How many requests an image cache of each size would answer.

A cache that drops what was requested longest ago answers a request exactly when fewer different tiles than it holds
were requested since the same tile's last request. All sizes thus follow from one number per request, its distance.

With requests numbered in order of time, the distance of a request at ``at`` whose tile was last requested at ``before``
is the number of requests in between, less those whose tile was requested in between already: pairs (before, at) that
lie inside this one. Those pairs are the earlier ones with a later ``before``. They are counted in blocks of requests:
pairs that start in the same block, pairs that end in the same block, and, from the number of pairs per two blocks, all
others. So no task holds more than a block of requests, however popular a tile is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored_once

# Requests per block. Pairs of blocks stay fewer than requests up to the square of this number.
BLOCK = 1 << 20
TILE = ["tile_lat", "tile_lng"]


def larger_before(values: np.ndarray) -> np.ndarray:
    """For every value, how many of those before it are larger."""
    ranks = np.unique(values, return_inverse=True)[1]
    found = np.zeros(len(ranks), np.int64)
    order = np.arange(len(ranks))
    # Two ranks part at the highest bit in which they differ. Until then they share a run, in the order given.
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        run, upper = ranks[order] >> (bit + 1), (ranks[order] >> bit) & 1
        seen = np.concatenate([[0], np.cumsum(upper)])
        lower = upper == 0
        found[order[lower]] += (seen[:-1] - seen[np.searchsorted(run, run)])[lower]
        order = order[np.argsort(ranks[order] >> bit, kind="stable")]
    return found


def in_order(requests: DataFrame) -> DataFrame:
    """(tile_lat, tile_lng, at): requests numbered from 0 by ``requested_at``, then ``request_id``."""
    ordered = stored_once(requests.orderBy("requested_at", "request_id").select(*TILE, F.monotonically_increasing_id().alias("id")), "requests")
    # The id holds the number of the sorted partition and the row's place in it.
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return ordered.withColumn("part", part).join(F.broadcast(starts), "part").select(*TILE, (F.col("start") + place).alias("at"))


def with_last_request(numbered: DataFrame, block: int = BLOCK) -> DataFrame:
    """(at, before): each request and the last one before it for the same tile, null for a tile's first."""
    placed = numbered.withColumn("block", F.floor(F.col("at") / block))
    inside = placed.select("at", F.lag("at").over(Window.partitionBy(*TILE, "block").orderBy("at")).alias("before")).where("before is not null")
    ends = placed.groupBy(*TILE, "block").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    return inside.unionByName(ends.select("at", F.lag("last").over(Window.partitionBy(*TILE).orderBy("block")).alias("before")))


def distances(repeats: DataFrame, block: int = BLOCK) -> DataFrame:
    """(width, n): how many (at, before) pairs have a distance that takes ``width`` binary digits."""
    def same_start(pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("at")
        return pairs.select(["at", "before", "late"]).append_column("inner", pa.array(larger_before(pairs.column("before").to_numpy())))

    def later_starts(counts: pa.Table) -> pa.Table:
        late = counts.column("late")[0].as_py()
        n = np.zeros(late + 2, np.int64)
        n[counts.column("early").to_numpy()] = counts.column("n").to_numpy()
        return pa.table({"late": np.full(late + 1, late), "early": np.arange(late + 1), "n": n[::-1].cumsum()[::-1][1:]})

    def same_end(pairs: pa.Table, others: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("at")
        at, before, inner = (pairs.column(c).to_numpy() for c in ("at", "before", "inner"))
        if not len(at):
            return pa.table({"width": np.zeros(0, np.int32), "n": np.zeros(0, np.int64)})
        early = before // block
        elsewhere = np.zeros(at[0] // block + 1, np.int64)
        elsewhere[others.column("early").to_numpy()] = others.column("n").to_numpy()
        distance = at - before - 1 - inner - larger_before(early) - elsewhere[early]
        n = np.bincount(np.frexp(distance.astype(np.float64))[1])
        return pa.table({"width": np.arange(len(n), dtype=np.int32), "n": n})

    placed = repeats.withColumn("late", F.floor(F.col("at") / block)).withColumn("early", F.floor(F.col("before") / block))
    inner = placed.groupBy("early").applyInArrow(same_start, "at long, before long, late long, inner long")
    per_blocks = placed.groupBy("late", "early").agg(F.count(F.lit(1)).alias("n"))
    earlier_ends = Window.partitionBy("early").orderBy("late").rowsBetween(Window.unboundedPreceding, -1)
    others = per_blocks.groupBy("late").applyInArrow(later_starts, "late long, early long, n long") \
        .select("late", "early", F.coalesce(F.sum("n").over(earlier_ends), F.lit(0)).alias("n"))
    return inner.groupBy("late").cogroup(others.groupBy("late")).applyInArrow(same_end, "width int, n long") \
        .groupBy("width").agg(F.sum("n").alias("n"))


def cache_size_curve(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """Hits of caches of 1, 2, 4, ... tiles, up to one that holds all tiles of ``requests``.

    ``requests`` has one row per request: request_id, requested_at, tile_lat and tile_lng. Without any, there is no row.
    """
    pairs = stored_once(with_last_request(in_order(requests), block), "request-pairs")
    n_requests, n_repeats = pairs.agg(F.count("at"), F.count("before")).first()
    n_sizes = (n_requests - n_repeats - 1).bit_length() + 1 if n_requests else 0
    hits = F.coalesce(F.sum("n").over(Window.orderBy("width")), F.lit(0))
    return requests.sparkSession.range(n_sizes).select(F.col("id").cast("int").alias("width")) \
        .join(distances(pairs.where("before is not null"), block), "width", "left") \
        .select(F.expr("shiftleft(1L, width)").alias("cache_tiles"), F.lit(n_requests).cast("long").alias("n_requests"), hits.alias("n_hits")) \
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_requests"))
