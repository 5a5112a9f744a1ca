"""Hand-written edge lines through cleaning, snapping, tiling and profiling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import cleaning, profile, samples, tiles

# Made-up export lines covering rounding, mirroring, noise and rejection cases.
VALID = [
    ("43.29819,-1.20849,120", 432982, -12085, 120, 432750, -12000, 232, 85),
    ("(43.29819, -1.20849, 120 m)", 432982, -12085, 120, 432750, -12000, 232, 85),
    ("43.29819,-1.20849,120,extra", 432982, -12085, 120, 432750, -12000, 232, 85),
    ("43.29819,-1.20849,120.9", 432982, -12085, 120, 432750, -12000, 232, 85),
    ("43.29821,-1.20851,135", 432982, -12085, 135, 432750, -12000, 232, 85),
    ("90,180,9000", 900000, 1800000, 9000, 900000, 1800000, 0, 0),
    ("-90,-180,-500", -900000, -1800000, -500, -900000, -1800000, 0, 0),
    ("0.01,0.01,10", 100, 100, 10, 0, 0, 100, 100),
    ("-0.01,-0.01,20", -100, -100, 20, 0, 0, 100, 100),
    ("0.00005,-0.00005,-10.7", 1, 0, -10, 0, 0, 1, 0),
    ("0.0249,0.025,1", 249, 250, 1, 0, 250, 249, 0),
    ("-0.0249,-0.025,2", -249, -250, 2, 0, -250, 249, 0),
    ("33.9S,151.2E,1e2", 339000, 1512000, 12, 339000, 1512000, 0, 0),
    (".5,5.,+7", 5000, 50000, 7, 5000, 50000, 0, 0),
]
OUT_OF_RANGE = ["90.00001,0,0", "0,-180.00001,0", "0,0,9000.1", "0,0,-32768"]
MALFORMED = ["1.0E-4,0,0", "lat,lng,elevation", "1,2", "1,,3", "1.2.3,4,5", "NaN,1,2", ""]


def lines_frame(spark):
    texts = [v[0] for v in VALID] + OUT_OF_RANGE + MALFORMED
    at = dt.datetime(2026, 3, 2)
    rows = [(i + 1, "edge.txt", i + 1, at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id BIGINT, source STRING, line_no BIGINT, arrived_at TIMESTAMP, "
                                       "value STRING")


def test_counts_through_every_step(spark):
    lines = lines_frame(spark)
    points = cleaning.clean_points(lines)
    assert cleaning.drop_malformed(points).count() == 18
    valid = cleaning.filter_valid(points)
    assert valid.count() == 14
    snapped = samples.snap_to_grid(valid)
    assert samples.distinct_samples(snapped).count() == 12
    cells = tiles.resolve_cells(tiles.placed_samples(valid))
    assert cells.count() == 9
    assert cells.agg(F.sum("elev")).first()[0] == 8667
    assert tiles.pack_tiles(cells).count() == 8
    row = profile.profile(snapped).first()
    assert tuple(row) == (-90, 90, -180, 180, -500, 9000, 12)


def test_each_valid_line_lands_where_expected(spark):
    lines = lines_frame(spark)
    placed = tiles.placed_samples(cleaning.filter_valid(cleaning.clean_points(lines)))
    got = {r["line_id"]: (r["lat_px"], r["lng_px"], r["elev"], r["tile_lat"], r["tile_lng"],
                          r["off_lat"], r["off_lng"]) for r in placed.collect()}
    for i, expected in enumerate(VALID):
        assert got[i + 1] == expected[1:], expected[0]


def test_rejections_have_reasons(spark):
    lines = lines_frame(spark)
    reasons = {r["value"]: r["reason"] for r in cleaning.quarantine_rejected_lines(lines).collect()}
    assert reasons["90.00001,0,0"] == "lat_out_of_range"
    assert reasons["0,-180.00001,0"] == "lng_out_of_range"
    assert reasons["0,0,-32768"] == "elevation_out_of_range"
    assert reasons["1,2"] == "too_few_fields"
    assert reasons[""] == "too_few_fields"
    assert reasons["lat,lng,elevation"] == "unreadable_lat"
    assert reasons["1,,3"] == "unreadable_lng"
    assert reasons["NaN,1,2"] == "unreadable_lat"
    assert len(reasons) == len(OUT_OF_RANGE) + len(MALFORMED)


def test_empty_and_one_row_profiles(spark):
    lines = lines_frame(spark)
    empty = samples.snap_to_grid(cleaning.filter_valid(cleaning.clean_points(lines.where(F.lit(False)))))
    assert tuple(profile.profile(empty).first()) == (None, None, None, None, None, None, 0)
    one = samples.snap_to_grid(cleaning.filter_valid(cleaning.clean_points(lines.where(F.col("line_id") == 1))))
    assert tuple(profile.profile(one).first()) == (43, 43, -1, -1, 120, 120, 1)


def test_tile_keys(spark):
    df = spark.createDataFrame([(432982, -12085, 432750, -12000, 232, 85), (100, 100, 0, 0, 100, 100),
                                (-250, -250, -250, -250, 0, 0)],
                               "lat_px INT, lng_px INT, tile_lat INT, tile_lng INT, off_lat INT, off_lng INT")
    keys = [tuple(r) for r in samples.format_keys(df).select("pixel_key", "block_key", "tile_key", "cell_key")
            .collect()]
    assert keys == [("432982,-12085", "432750,-12000", "43.275,-1.2", "232,85"),
                    ("100,100", "0,0", "0.0,0.0", "100,100"),
                    ("-250,-250", "-250,-250", "-0.025,-0.025", "0,0")]


def test_pack_is_independent_of_order_and_repeats(spark):
    lines = lines_frame(spark)
    once = tiles.pack_tiles(tiles.resolve_cells(tiles.placed_samples(cleaning.valid_points(lines, keep=[]))))
    twice = lines.unionByName(lines).repartition(5)
    again = tiles.pack_tiles(tiles.resolve_cells(tiles.placed_samples(cleaning.valid_points(twice, keep=[]))))
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


def test_line_level_entry_points(spark):
    lines = lines_frame(spark)
    assert tuple(profile.profile_lines(lines).first()) == (-90, 90, -180, 180, -500, 9000, 12)
    built = tiles.tiles_from_lines(lines)
    assert built.count() == 8
    assert built.agg(F.sum("n_cells")).first()[0] == 9
