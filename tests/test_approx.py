"""Approximate and sampled results against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import lookup, monitoring, profile, samples
from tessera.plans import profiling, serving, tiling
from tessera.sources.tables import dem_lines, map_requests


def test_approx_profile_bounds_exact_and_count_close(spark):
    folder = tables_dir("sf0.1")
    exact = profiling.profile_dataset(spark, folder).first()
    approx = profiling.approx_profile(spark, folder).first()
    for c in ("lat_min", "lat_max", "lng_min", "lng_max", "elev_min", "elev_max"):
        assert approx[c] == exact[c]
    assert abs(approx["n_records_est"] - exact["n_records"]) <= 0.02 * exact["n_records"]


def test_approx_profile_small_input_is_exact(spark):
    folder = tables_dir("sf0.001")
    few = samples.snap_to_grid(profiling.cleaning.valid_points(
        dem_lines(spark, folder).where(F.col("line_id") < 600), keep=[]))
    exact = profile.profile(few).first()
    approx = profile.approx_profile(few).first()
    assert approx["n_records_est"] == exact["n_records"] < 1000


def test_approx_profile_empty_input(spark):
    folder = tables_dir("sf0.001")
    none = samples.snap_to_grid(profiling.cleaning.valid_points(
        dem_lines(spark, folder).where(F.col("line_id") < 0), keep=[]))
    row = profile.approx_profile(none).first()
    assert row["n_records_est"] == 0 and row["lat_min"] is None


def test_approx_distinct_viewers_within_bound(spark):
    folder = tables_dir("sf0.1")
    exact = {(r["tile_lat"], r["tile_lng"]): r for r in serving.requests_per_tile(spark, folder).collect()}
    approx = serving.approx_distinct_viewers_per_tile(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["tile_lat"], r["tile_lng"])]
        assert r["n_requests"] == e["n_requests"]
        assert abs(r["n_viewports_est"] - e["n_viewports"]) <= max(1, 0.05 * e["n_viewports"])


def test_approx_top_requested_tiles(spark):
    folder = tables_dir("sf0.1")
    exact = {(r["tile_lat"], r["tile_lng"]): r["n_requests"] for r in serving.requests_per_tile(spark, folder).collect()}
    n = sum(exact.values())
    approx = serving.approx_top_requested_tiles(spark, folder).collect()
    assert len(approx) <= 100
    for r in approx:
        assert abs(r["n_requests_est"] - exact[(r["tile_lat"], r["tile_lng"])]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    got = {(r["tile_lat"], r["tile_lng"]) for r in approx}
    for key, count in exact.items():
        if count > kth + 0.002 * n:
            assert key in got


def test_approx_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    elevs = sorted(r["elev"] for r in tiling.cells(spark, folder).select("elev").collect())
    n = len(elevs)
    for r in tiling.approx_elevation_quantiles(spark, folder).collect():
        lo = max(0, math.floor(r["p"] * n - 0.001 * n) - 1)
        hi = min(n - 1, math.ceil(r["p"] * n + 0.001 * n))
        assert elevs[lo] <= r["elev"] <= elevs[hi]


def test_sample_lines_is_reproducible_and_sized(spark):
    folder = tables_dir("sf0.1")
    lines = dem_lines(spark, folder)
    n = lines.select("line_id").distinct().count()
    first = monitoring.sample_lines(lines, 0.01, seed=5)
    ids = sorted(r["line_id"] for r in first.select("line_id").collect())
    assert len(ids) == len(set(ids))
    assert abs(len(ids) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    again = sorted(r["line_id"] for r in monitoring.sample_lines(lines.repartition(7), 0.01, seed=5)
                   .select("line_id").collect())
    assert ids == again
    other = sorted(r["line_id"] for r in monitoring.sample_lines(lines, 0.01, seed=6).select("line_id").collect())
    assert other != ids


def test_lookup_every_valid_point_finds_its_own_tile(spark):
    folder = tables_dir("sf0.01")
    built = tiling.pack_tiles(spark, folder).select("tile_lat", "tile_lng")
    points = profiling.filter_valid(spark, folder).select(
        F.col("line_id").alias("request_id"), F.lit(None).cast("bigint").alias("viewport_id"),
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.format_string("%.10f", "lat").alias("latitude"), F.format_string("%.10f", "lng").alias("longitude"))
    found = lookup.lookup_tiles(points, built)
    assert found.where(~F.col("found")).count() == 0
    assert found.count() == points.count() > 0
    assert map_requests(spark, folder).count() > 0


def test_approx_profile_on_odd_rows(spark):
    folder = tables_dir("odd")
    exact = profiling.profile_dataset(spark, folder).first()
    approx = profiling.approx_profile(spark, folder).first()
    assert tuple(approx)[:6] == tuple(exact)[:6]
    assert abs(approx["n_records_est"] - exact["n_records"]) <= max(0.02 * exact["n_records"], 0)
