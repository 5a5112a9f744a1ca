"""Store, request and session jobs against their SQL statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, tables_dir
from tessera.plans import serving, sql, views

CASES = [
    ("parse_tile_store", serving.parse_tile_store, sql.PARSE_TILE_STORE),
    ("validate_tile_store", serving.validate_tile_store, sql.VALIDATE_TILE_STORE),
    ("get_tile", serving.get_tile, sql.GET_TILE),
    ("get_tiles_in_box", serving.get_tiles_in_box, sql.GET_TILES_IN_BOX),
    ("tile_store_diff", serving.tile_store_diff, sql.TILE_STORE_DIFF),
    ("stale_stored_tiles", serving.stale_stored_tiles, sql.STALE_STORED_TILES),
    ("colorize", serving.colorize, sql.COLORIZE),
    ("colour_legend", serving.colour_legend, sql.COLOUR_LEGEND),
    ("lookup_tiles", serving.lookup_tiles, sql.LOOKUP_TILES),
    ("requests_per_tile", serving.requests_per_tile, sql.REQUESTS_PER_TILE),
    ("top_requested_tiles", serving.top_requested_tiles, sql.TOP_REQUESTED_TILES),
    ("missing_requested_tiles", serving.missing_requested_tiles, sql.MISSING_REQUESTED_TILES),
    ("tile_hit_rate_by_day", serving.tile_hit_rate_by_day, sql.TILE_HIT_RATE_BY_DAY),
    ("invalid_requests", serving.invalid_request_rows, sql.INVALID_REQUESTS),
    ("clean_moves", views.clean_moves, sql.CLEAN_MOVES),
    ("viewport_requests", views.viewport_requests, sql.VIEWPORT_REQUESTS),
    ("pan_requests", views.pan_requests, sql.PAN_REQUESTS),
    ("final_viewport_origin", views.final_viewport_origin, sql.FINAL_VIEWPORT_ORIGIN),
    ("session_summary", views.session_summary, sql.SESSION_SUMMARY),
    ("viewport_slot_coverage", views.viewport_slot_coverage, sql.VIEWPORT_SLOT_COVERAGE),
    ("pan_edge_hit_rate", views.pan_edge_hit_rate, sql.PAN_EDGE_HIT_RATE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement)
