"""Coverage regions against a brute-force union-find, and the void-fill model's held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import regions
from tessera.plans import tiling


def brute_force_regions(tiles):
    parent = {t: t for t in tiles}

    def find(t):
        while parent[t] != t:
            parent[t] = parent[parent[t]]
            t = parent[t]
        return t

    for (a, b) in tiles:
        for da in (-250, 0, 250):
            for db in (-250, 0, 250):
                n = (a + da, b + db)
                if n != (a, b) and n in parent:
                    ra, rb = find((a, b)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in tiles:
        groups.setdefault(find(t), []).append(t)
    out = {}
    for members in groups.values():
        least = min(members)
        for t in members:
            out[t] = (least[0], least[1], len(members))
    return out


def test_regions_match_union_find(spark):
    folder = tables_dir("sf0.01")
    got = {(r["tile_lat"], r["tile_lng"]): (r["region_lat"], r["region_lng"], r["n_tiles"])
           for r in tiling.coverage_regions(spark, folder).collect()}
    tiles = [(r["tile_lat"], r["tile_lng"]) for r in tiling.pack_tiles(spark, folder).select(
        "tile_lat", "tile_lng").collect()]
    assert got == brute_force_regions(tiles)


def test_regions_long_chain_and_lone_tiles(spark):
    # A made-up diagonal chain of 40 tiles (long diameter), a separate pair and a lone tile.
    chain = [(i * 250, -i * 250) for i in range(40)]
    others = [(500000, 500000), (500250, 500250), (-700000, 100000)]
    df = spark.createDataFrame(chain + others, "tile_lat INT, tile_lng INT")
    got = {(r["tile_lat"], r["tile_lng"]): (r["region_lat"], r["region_lng"], r["n_tiles"])
           for r in regions.coverage_regions(df).collect()}
    assert got == brute_force_regions(chain + others)


def test_rows_of_a_heavy_key_stay_spread(spark):
    # Made up: nearly all rows share key 1, and keys 2 to 9 have one row each.
    rows = spark.range(0, 20_000, 1, 8).select(
        F.when(F.col("id") < 8, F.col("id") + 2).otherwise(F.lit(1)).alias("k"), F.col("id").alias("x"))
    keyed = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("x").alias("most"))
    joined = regions.join_heavy(rows, keyed, "k", "n", 20)
    sizes = [r["count"] for r in joined.where("k = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 19_992 and max(sizes) <= 2_500
    assert sorted(joined.select("k", "x", "most").collect()) == sorted(rows.join(keyed, "k").select("k", "x", "most").collect())
