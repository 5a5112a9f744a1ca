"""Jobs that change, merge and coarsen tile tables, and those that read terrain off the samples."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from test_storage import fresh_path
from tessera.operators import footprints, nearest, terrain, tiles
from tessera.operators.membership import key_bitmap, likely_members, may_hold
from tessera.plans import profiling, serving, sql, storage, tiling
from tessera.sources import tile_table, versions
from tessera.sources.tables import dem_lines

CELLS = "tile_lat INT, tile_lng INT, off_lat INT, off_lng INT, elev INT"
CASES = [
    (storage.retract_source, sql.RETRACT_SOURCE), (storage.merge_tile_store, sql.MERGE_TILE_STORE),
    (storage.compact_tile_table, sql.PACK_TILES), (serving.elevation_at_requests, sql.ELEVATION_AT_REQUESTS),
    (tiling.slope_map, sql.SLOPE_MAP), (profiling.swapped_axis_files, sql.SWAPPED_AXIS_FILES),
    (lambda spark, folder: storage.build_overview_tiles(spark, folder).drop("png"), sql.OVERVIEW_TILES),
]
NAMES = ["retract_source", "merge_tile_store", "compact_tile_table", "elevation_at_requests", "slope_map",
         "swapped_axis_files", "build_overview_tiles"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=NAMES)
def test_matches_sql(spark, scale, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement)


def test_retracting_writes_only_changed_tiles_and_removes_empty_ones(spark):
    # Made-up lines: "bad" alone feeds one tile, shares a second, repeats a third without raising it, and misses a fourth.
    rows = [("good", "0.01,0.01,50"), ("bad", "0.01,0.01,90"), ("bad", "1.01,1.01,10"), ("good", "2.01,2.01,70"),
            ("bad", "2.01,2.01,60"), ("good", "3.01,3.01,5")]
    lines = spark.createDataFrame(rows, "source string, value string")
    path = fresh_path("tiles")
    tile_table.write_tiles(tiles.tiles_from_lines(lines), path)
    storage.retract_lines(spark, path, lines, "bad")
    left = {(r["tile_lat"], r["tile_lng"]): [c["elev"] for c in r["cells"]] for r in tile_table.read_tiles(spark, path).collect()}
    assert left == {(0, 0): [50], (20000, 20000): [70], (30000, 30000): [5]}
    assert tile_table.read_tile(spark, path, 10000, 10000).count() == 0
    written = spark.read.parquet(os.path.join(path, "version=2"))
    assert spark_rows(written.select("tile_lat", "n_cells")) == [(0, 1), (10000, 0)]
    for source in ("bad", "unknown"):
        storage.retract_lines(spark, path, lines, source)
    assert {r["version"] for r in spark.read.option("basePath", path).parquet(f"{path}/version=*/lat_band=*").select("version").collect()} == {1, 2}
    # A removed tile may come back, and compaction leaves no trace of removals.
    tile_table.update_tiles(spark, path, spark.createDataFrame([(10000, 10000, 1, 1, 3)], CELLS))
    tile_table.compact_tiles(spark, path)
    assert tile_table.read_tiles(spark, path).count() == 4


def test_old_versions_go_and_updates_go_on(spark, monkeypatch):
    made = []
    monkeypatch.setattr(versions, "RunTable", lambda *a, kind=versions.RunTable: made.append(kind(*a)) or made[0])
    folder = tables_dir("sf0.001")
    before = spark_rows(storage.compact_tile_table(spark, folder, rounds=4))
    path = made[0].path
    assert [(done, full) for _, done, full in versions.versions(spark, path)] == [(True, True)]
    # A newer version that was cut off part way changes nothing, and neither does cleaning up again.
    os.makedirs(os.path.join(path.removeprefix("file:"), "version=99", "lat_band=43"))
    made[0].drop_superseded()
    assert spark_rows(tile_table.read_tiles(spark, path)) == before
    storage.fold_new_lines(spark, path, dem_lines(spark, folder))
    assert spark_rows(tile_table.read_tiles(spark, path)) == before


def test_fresh_cells_win_and_merging_twice_changes_nothing(spark):
    # Made-up cells: the old store is higher at one shared position and alone at another.
    fresh = spark.createDataFrame([(0, 0, 1, 1, 5), (250, 0, 0, 0, -3)], CELLS)
    old = spark.createDataFrame([(0, 0, 1, 1, 900), (0, 0, 2, 2, 7), (0, 0, 2, 2, 8)], CELLS)
    once = tiles.prefer_fresh(fresh, old)
    assert spark_rows(once) == [(0, 0, 1, 1, 5, False), (0, 0, 2, 2, 8, True), (250, 0, 0, 0, -3, False)]
    assert spark_rows(tiles.prefer_fresh(once, old).drop("from_old")) == spark_rows(once.drop("from_old"))


def test_nearest_elevation_equals_looking_at_all_cells():
    random = np.random.default_rng(4)
    for n in (1, 7, 900):
        lat, lng = random.integers(250, size=(2, n))
        elev = random.integers(-500, 9001, size=n)
        at_lat, at_lng = random.integers(250, size=(2, 300))
        found, distance = nearest.nearest_elevations(nearest.column_index(lat, lng, elev), at_lat, at_lng)
        for a, b, e, d in zip(at_lat, at_lng, found, distance):
            assert (d ** 2, -e) == pytest.approx(min(zip((lat - a) ** 2 + (lng - b) ** 2, -elev)))


def test_slopes_across_block_edges(spark):
    # Made-up heights on a plane that rises 10 m a point to the north, over the corner of four blocks at the equator.
    heights = spark.range(36).select(
        (F.floor(F.col("id") / 6) - 3).cast("int").alias("lat_idx"), (F.col("id") % 6 - 3).cast("int").alias("lng_idx"),
        (F.floor(F.col("id") / 6) * 10).cast("int").alias("elev"))
    rows = terrain.slope_map(heights).collect()
    assert {(r["lat_idx"], r["lng_idx"]) for r in rows} == {(i, j) for i in range(-2, 2) for j in range(-2, 2)}
    assert all(r["slope"] == pytest.approx(np.degrees(np.arctan(10 / terrain.SPACING))) for r in rows)


def test_popular_squares_do_not_pair_all_files(spark):
    # Made-up files: thousands in one square are one footprint; one file has its axes exchanged.
    lines = spark.range(3000).select(F.concat(F.lit("f"), "id").alias("source"), F.lit("43.5,1.5,7").alias("value")) \
        .union(spark.createDataFrame([("swapped", "1.5,43.5,7"), ("far", "-60,100,7"), ("none", "x")], "source string, value string"))
    found = {r["source"]: tuple(r)[1:] for r in footprints.swapped_axis_files(lines).collect()}
    assert found["f7"] == (2999, 1, False) and found["swapped"] == (0, 3000, True)
    assert found["far"] == found["none"] == (0, 0, False) and len(found) == 3003


def test_bitmap_misses_no_key(spark):
    keys = spark.range(0, 30_000, 3).select("id", F.lit("x").alias("kind"))
    for wanted in (keys, keys.limit(5), keys.limit(0)):
        bitmap = key_bitmap(wanted, ["id", "kind"])
        ids = {r["id"] for r in wanted.collect()}
        kept = {r["id"] for r in spark.range(30_000).withColumn("kind", F.lit("x")).where(may_hold(bitmap, ["id", "kind"])).collect()}
        assert ids <= kept and len(kept - ids) < 0.15 * 30_000


def test_large_key_sets_stay_out_of_the_plan(spark):
    rows = spark.range(300_000).select("id", F.lit("x").alias("kind"))
    for n in (50_000, 5, 0):
        wanted = spark.range(n).select((F.col("id") * 3).alias("id"), F.lit("x").alias("kind"))
        found = likely_members(rows, wanted, ["id", "kind"])
        assert found.columns == rows.columns and len(found._jdf.queryExecution().toString()) < 50_000
        kept = {r["id"] for r in found.collect()}
        assert {3 * i for i in range(n)} <= kept and len(kept) - n < 0.01 * 300_000
