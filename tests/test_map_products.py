"""Height files, changed images and cache sizes, compared with plain versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import spark_rows, tables_dir
from test_storage import fresh_path
from tessera.operators import cache, height_files
from tessera.plans import serving, storage, tiling
from tessera.sources import height_files as folder_of_files

CELL_ROWS = "tile_lat INT, tile_lng INT, cells ARRAY<STRUCT<off_lat: INT, off_lng: INT, elev: INT>>"
HEIGHTS = "lat_idx INT, lng_idx INT, elev INT"
REQUESTS = "request_id LONG, requested_at LONG, tile_lat INT, tile_lng INT"


def plain_curve(tiles: list) -> list[tuple]:
    """Run a cache of every size over the requested tiles."""
    sizes = [1 << k for k in range((len(set(tiles)) - 1).bit_length() + 1)] if tiles else []
    rows = []
    for size in sizes:
        held, hits = [], 0
        for tile in tiles:
            if tile in held:
                held.remove(tile)
                hits += 1
            held = [*held, tile][-size:]
        rows.append((size, len(tiles), hits, round(hits / len(tiles), 9)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cache_curve_of_the_request_log(spark, scale):
    folder = tables_dir(scale)
    found = serving.lookups(spark, folder, keep=("requested_at",)).where("found").orderBy("requested_at", "request_id").collect()
    curve = [tuple(r) for r in serving.cache_size_curve(spark, folder).orderBy("cache_tiles").collect()]
    assert found and [(*r[:3], round(r[3], 9)) for r in curve] == plain_curve([(r["tile_lat"], r["tile_lng"]) for r in found])


@pytest.mark.parametrize("n,tiles,block", [(0, 1, 8), (1, 1, 8), (9, 1, 4), (400, 3, 16), (900, 120, 32), (300, 10_000, 7)])
def test_cache_curve_across_blocks(spark, n, tiles, block):
    # Made-up requests, a third of them for one tile, several at the same time.
    random = np.random.default_rng(n)
    asked = np.where(random.uniform(size=n) < 0.3, 0, random.integers(tiles, size=n)).tolist()
    rows = [(i, i // 3, tile, -tile) for i, tile in enumerate(asked)]
    curve = cache.cache_size_curve(spark.createDataFrame(rows[::-1], REQUESTS), block)
    assert spark_rows(curve) == sorted(plain_curve(asked), key=repr)


def test_larger_values_before():
    values = np.random.default_rng(1).integers(40, size=300)
    assert cache.larger_before(values).tolist() == [int((values[:i] > v).sum()) for i, v in enumerate(values)]


def test_height_files_hold_every_point(spark):
    folder, path = tables_dir("odd"), fresh_path("heights")
    expected = {}
    for i, j, elev in (tuple(r) for r in tiling.grid_heights(spark, folder).collect()):
        for south in {i // 1200, (i - 1) // 1200} & set(range(-90, 90)):
            for west in {j // 1200, (j - 1) // 1200} & set(range(-180, 180)):
                expected.setdefault(height_files.file_name(south, west), {})[1200 * (south + 1) - i, j - 1200 * west] = elev
    rows = storage.export_height_files(spark, folder, path).collect()
    assert {r["file_name"] for r in rows} == expected.keys() and {*os.listdir(path)} >= expected.keys()
    for row in rows:
        with open(os.path.join(path, row["file_name"]), "rb") as file:
            assert file.read() == row["content"]
        grid = np.frombuffer(row["content"], ">i2").reshape(1201, 1201)
        points = expected[row["file_name"]]
        assert row["n_points"] == len(points) == np.count_nonzero(grid != -32768)
        assert all(grid[at] == elev for at, elev in points.items())
    with pytest.raises(ValueError):
        storage.export_height_files(spark, folder, path)


def test_height_files_at_corners_and_poles(spark):
    # Made-up points: a corner of four squares, the north pole on the last meridian, and the south pole.
    points = spark.createDataFrame([(0, 0, 7), (108000, 216000, 8), (-108000, -216000, 9)], HEIGHTS)
    names = {r["file_name"] for r in height_files.height_squares(points).collect()}
    assert names == {"N00E000.hgt", "S01E000.hgt", "N00W001.hgt", "S01W001.hgt", "N89E179.hgt", "S90W180.hgt"}
    path = fresh_path("no-heights")
    assert folder_of_files.write_files(height_files.height_squares(points.limit(0)), path) == 0
    assert folder_of_files.read_files(spark, path).count() == 0
