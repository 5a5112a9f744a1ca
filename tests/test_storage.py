"""Writing and reading the tile table and the lines table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from tessera.operators.tiles import pack_tiles
from tessera.plans import sql, storage, tiling
from tessera.sources import lines as lines_table
from tessera.sources import tile_table
from tessera.sources.tables import dem_lines


def fresh_path(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tessera-store-"), name)


def test_write_tiles_round_trip(spark):
    folder = tables_dir("sf0.01")
    written = storage.write_tiles(spark, folder, dest=fresh_path("tiles"))
    assert_same_rows(written, folder, sql.PACK_TILES)


def test_single_tile_read_prunes(spark):
    folder = tables_dir("sf0.01")
    path = fresh_path("tiles")
    storage.write_tiles(spark, folder, dest=path)
    one = tile_table.read_tile(spark, path, 432750, -12000)
    rows = one.collect()
    assert len(rows) == 1 and rows[0]["tile_key"] == "43.275,-1.2"
    # Only the files of the tile's block are read, one per half-degree square.
    assert 1 <= len(one.inputFiles()) <= 4 and all("lat_band=43/lng_band=-1/" in f for f in one.inputFiles())
    assert tile_table.read_tile(spark, path, 500000, 500000).count() == 0


def test_refresh_leaves_no_stale_tile(spark):
    folder = tables_dir("sf0.01")
    path = fresh_path("tiles")
    refreshed = storage.refresh_tiles(spark, folder, dest=path)
    assert_same_rows(refreshed, folder, sql.PACK_TILES)
    # Refreshing again with a subset removes every tile the subset lacks.
    north = tiling.tiles_of(spark, folder).where(F.col("tile_lat") > 0)
    tile_table.refresh_tiles(north, path)
    back = tile_table.read_tiles(spark, path)
    assert back.where(F.col("tile_lat") <= 0).count() == 0
    assert back.count() == north.count()


def test_build_tiles_creates_destination(spark):
    folder = tables_dir("odd")
    built = storage.build_tiles(spark, folder, dest=fresh_path("tiles"))
    assert_same_rows(built, folder, sql.PACK_TILES)


def test_incremental_update_equals_full_build(spark):
    folder = tables_dir("sf0.01")
    path = fresh_path("tiles")
    updated = storage.incremental_tile_update(spark, folder, dest=path)
    assert_same_rows(updated, folder, sql.PACK_TILES)
    # A rerun with the same cutoff changes nothing.
    before = spark_rows(updated)
    lines = dem_lines(spark, folder)
    storage.fold_new_lines(spark, path, lines.where(F.col("arrived_at") >= F.lit(storage.DEFAULT_CUTOFF)
                                                    .cast("timestamp")))
    assert spark_rows(tile_table.read_tiles(spark, path)) == before


def test_incremental_update_extremes(spark):
    folder = tables_dir("sf0.001")
    early = storage.incremental_tile_update(spark, folder, cutoff="2000-01-01 00:00:00", dest=fresh_path("t"))
    assert_same_rows(early, folder, sql.PACK_TILES)
    late = storage.incremental_tile_update(spark, folder, cutoff="2100-01-01 00:00:00", dest=fresh_path("t"))
    assert_same_rows(late, folder, sql.PACK_TILES)


def test_ingest_is_exactly_once(spark):
    folder = tables_dir("odd")
    path = fresh_path("lines")
    lines = dem_lines(spark, folder)
    # A stop part way: only the first half of the arrivals got stored.
    first = lines.where(F.col("line_id") % 2 == 0)
    lines_table.ingest_lines(spark, first, path)
    lines_table.ingest_lines(spark, lines, path)
    lines_table.ingest_lines(spark, lines, path)
    stored = lines_table.read_lines(spark, path)
    assert_same_rows(stored, folder,
                     "SELECT DISTINCT line_id, source, line_no, arrived_at, value FROM dem_lines")


def test_scan_lines_numbers_every_line(spark, tmp_path):
    # Made-up export files for the test, including blank lines and all three line ends.
    (tmp_path / "a.txt").write_bytes(b"lat,lng,elevation\n43.1,-1.2,100\n\n43.2,-1.2,101\r\n")
    (tmp_path / "b.txt").write_bytes(b"1,2,3\r4,5,6\r\r\n7,8,9")
    rows = sorted((r["source"].rsplit("/", 1)[1], r["line_no"], r["value"])
                  for r in lines_table.scan_lines(spark, str(tmp_path)).collect())
    assert rows == [("a.txt", 1, "lat,lng,elevation"), ("a.txt", 2, "43.1,-1.2,100"), ("a.txt", 3, ""),
                    ("a.txt", 4, "43.2,-1.2,101"), ("b.txt", 1, "1,2,3"), ("b.txt", 2, "4,5,6"), ("b.txt", 3, ""), ("b.txt", 4, "7,8,9")]


def test_one_sorted_file_per_square_of_a_block(spark):
    folder = tables_dir("sf0.01")
    path = fresh_path("tiles")
    storage.write_tiles(spark, folder, dest=path)
    version = os.path.join(path, "version=1")
    blocks = [d for d in os.listdir(version) if d.startswith("lat_band=")]
    assert blocks
    for lat_dir in blocks:
        for lng_dir in os.listdir(os.path.join(version, lat_dir)):
            files = [f for f in os.listdir(os.path.join(version, lat_dir, lng_dir)) if f.endswith(".parquet")]
            seen = set()
            for file in files:
                rows = pq.read_table(os.path.join(version, lat_dir, lng_dir, file), columns=["tile_lat", "tile_lng"],
                                     partitioning=None).to_pylist()
                tiles = [(r["tile_lat"], r["tile_lng"]) for r in rows]
                squares = {(lat // 5000, lng // 5000) for lat, lng in tiles}
                assert tiles == sorted(tiles) and not squares & seen
                seen |= squares


def test_updates_add_versions_and_never_remove_files(spark):
    folder = tables_dir("sf0.001")
    path = fresh_path("tiles")
    storage.incremental_tile_update(spark, folder, dest=path)
    before = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    storage.build_tiles(spark, folder, dest=path)
    after = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    assert before < after
    assert_same_rows(tile_table.read_tiles(spark, path), folder, sql.PACK_TILES)


def test_scan_lines_numbers_lines_across_file_splits(spark, tmp_path):
    # A made-up export file large enough to be read as several splits.
    texts = [f"{40 + i / 10000:.4f},{-1 - i / 10000:.4f},{i % 900}" for i in range(6000)]
    (tmp_path / "big.txt").write_text("\n".join(texts) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        scanned = lines_table.scan_lines(spark, str(tmp_path / "big.txt"))
        assert spark.read.text(str(tmp_path / "big.txt")).rdd.getNumPartitions() > 4
        rows = sorted((r["line_no"], r["value"]) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == [(i + 1, t) for i, t in enumerate(texts)]


def test_single_tile_read_sees_the_newest_version(spark):
    folder = tables_dir("sf0.001")
    path = fresh_path("tiles")
    storage.incremental_tile_update(spark, folder, dest=path)
    full = tiling.tiles_of(spark, folder).where(
        (F.col("tile_lat") == 432750) & (F.col("tile_lng") == -12000)).collect()
    one = tile_table.read_tile(spark, path, 432750, -12000).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in full]
    # A made-up cell raising one elevation of the tile: the partial version wins for that block.
    raised = spark.createDataFrame([(432750, -12000, 0, 0, 8999)],
                                   "tile_lat INT, tile_lng INT, off_lat INT, off_lng INT, elev INT")
    tile_table.update_tiles(spark, path, raised)
    cells = tile_table.read_tile(spark, path, 432750, -12000).first()["cells"]
    assert (0, 0, 8999) in [tuple(c) for c in cells]


def test_updates_write_only_the_tiles_they_reach(spark):
    # Made-up cells: three tiles of one block and one of another.
    schema = "tile_lat INT, tile_lng INT, off_lat INT, off_lng INT, elev INT"
    path = fresh_path("tiles")
    first = [(0, 0, 1, 1, 5), (250, 0, 1, 1, 5), (-9750, 0, 1, 1, 5), (500000, 0, 1, 1, 5)]
    tile_table.update_tiles(spark, path, spark.createDataFrame(first, schema))
    for elev in (7, 6):
        tile_table.update_tiles(spark, path, spark.createDataFrame([(250, 0, 1, 1, elev), (250, 250, 0, 0, 1)], schema))
    for version in (2, 3):
        written = spark.read.parquet(os.path.join(path, f"version={version}")).select("tile_lat", "tile_lng")
        assert spark_rows(written) == [(250, 0), (250, 250)]
    stored = {(r["tile_lat"], r["tile_lng"]): [tuple(c) for c in r["cells"]]
              for r in tile_table.read_tiles(spark, path).collect()}
    assert stored == {(0, 0): [(1, 1, 5)], (250, 0): [(1, 1, 7)], (250, 250): [(0, 0, 1)],
                      (-9750, 0): [(1, 1, 5)], (500000, 0): [(1, 1, 5)]}
    assert tile_table.read_tile(spark, path, 250, 0).first()["cells"][0]["elev"] == 7
    tile_table.compact_tiles(spark, path)
    assert tile_table.read_tiles(spark, path).count() == 5


def test_files_are_ingested_once_across_a_stop(spark, tmp_path):
    # Made-up export files; the second arrives after the first run.
    files, table = tmp_path / "exports", fresh_path("lines")
    files.mkdir()
    (files / "a.txt").write_text("lat,lng,elevation\n43.1,-1.2,100\n43.1,-1.2,100\n")
    lines_table.ingest_files(spark, str(files), table)
    (files / "b.txt").write_text("1,2,3\n\n")
    for _ in range(2):
        lines_table.ingest_files(spark, str(files), table)
    stored = [(r["source"].rsplit("/", 1)[1], r["line_no"], r["value"])
              for r in lines_table.read_file_lines(spark, table).collect()]
    assert sorted(stored) == [("a.txt", 1, "lat,lng,elevation"), ("a.txt", 2, "43.1,-1.2,100"),
                              ("a.txt", 3, "43.1,-1.2,100"), ("b.txt", 1, "1,2,3"), ("b.txt", 2, "")]


def test_busy_square_is_written_by_several_tasks(spark):
    """A square with more data than a task should read is divided, and stays one file where it holds little."""
    cells = spark.range(0, 400_000, 1, 8).selectExpr(
        "cast(id % 40 as int) * 250 tile_lat", "0 tile_lng", "cast(id div 40 div 250 as int) off_lat",
        "cast(id div 40 % 250 as int) off_lng", "cast(hash(id) % 4000 as int) elev")
    tiles = pack_tiles(cells.repartition(8, "tile_lat")).where("tile_lat < 5000")
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for size, few in (("100k", False), ("64m", True)):
            spark.conf.set(name, size)
            path = fresh_path("tiles")
            tile_table.write_tiles(tiles, path)
            back = tile_table.read_tiles(spark, path)
            assert (len(back.inputFiles()) == 1) == few
            assert sorted(back.select("tile_lat", "n_cells").collect()) == [(250 * i, 10_000) for i in range(20)]
    finally:
        spark.conf.set(name, before)


def test_update_of_a_busy_square_is_written_by_several_tasks(spark):
    cells = spark.range(0, 200_000, 1, 8).selectExpr(
        "cast(id % 20 as int) * 250 tile_lat", "0 tile_lng", "cast(id div 20 div 250 as int) off_lat",
        "cast(id div 20 % 250 as int) off_lng", "cast(hash(id) % 4000 as int) elev")
    names = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    path = fresh_path("tiles")
    tile_table.write_tiles(pack_tiles(cells.where("off_lat = 0")), path)
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        tile_table.update_tiles(spark, path, cells)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    back = tile_table.read_tiles(spark, path)
    assert len([f for f in back.inputFiles() if "version=2" in f]) > 1
    assert sorted(back.select("tile_lat", "n_cells").collect()) == [(250 * i, 10_000) for i in range(20)]
