"""Jobs over inputs derived from the shared sample tables, against independently computed figures.

The inputs below are made up for the test: export lines, requests, sessions
and pans are generated from ``lineitem`` and ``events`` with arithmetic that
spreads points over three regions and adds noisy and invalid lines. The
expected figures were computed separately with plain SQL on two engines.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import cleaning, lookup, profile, samples, tiles, viewport

LINES_SQL = """
WITH seed AS (
  SELECT l_orderkey * 8 + l_linenumber AS k, l_partkey AS p FROM lineitem
), units AS (
  SELECT k,
    CASE k % 5 WHEN 0 THEN    -6000 + (k * 7919) % 12007
               WHEN 1 THEN -3390000 + (k * 7919) % 5003
               ELSE         4327500 + (k * 7919) % 17489 END AS lat_u,
    CASE k % 5 WHEN 0 THEN    -6000 + (k * 104729) % 12011
               WHEN 1 THEN 15120000 + (k * 104729) % 5009
               ELSE         -122400 + (k * 104729) % 22003 END AS lng_u,
    -5000 + (k * 613) % 95003 + CASE WHEN p % 4 = 0 THEN p % 25 ELSE 0 END AS elev_u
  FROM seed
), txt AS (
  SELECT k,
    CAST(CAST(lat_u AS DECIMAL(12, 0)) * 0.00001 AS STRING) AS a,
    CAST(CAST(lng_u AS DECIMAL(12, 0)) * 0.00001 AS STRING) AS b,
    CAST(CAST(elev_u AS DECIMAL(12, 0)) * 0.1 AS STRING) AS e
  FROM units
)
SELECT monotonically_increasing_id() AS line_id, CASE k % 101
  WHEN 0 THEN 'lat,lng,elevation'
  WHEN 1 THEN a || ',' || b
  WHEN 2 THEN '(' || a || ', ' || b || ', ' || e || ' m)'
  WHEN 3 THEN a || ',' || b || ',' || e || ',extra'
  WHEN 4 THEN a || ',' || b || ',-32768'
  WHEN 5 THEN '90.00001,' || b || ',' || e
  WHEN 6 THEN a || ',-180.00001,' || e
  ELSE a || ',' || b || ',' || e END AS value
FROM txt
"""

REQUESTS_SQL = """
SELECT event_id AS request_id,
  CAST(CASE WHEN event_id % 4 = 0 THEN -9000 + (event_id * 7919) % 18013
            ELSE 4325000 + (event_id * 7919) % 25013 END AS DOUBLE) / 100000 AS lat,
  CAST(CASE WHEN event_id % 4 = 0 THEN -9000 + (event_id * 104729) % 18041
            ELSE -126000 + (event_id * 104729) % 30011 END AS DOUBLE) / 100000 AS lng
FROM events
"""

VIEWPORTS_SQL = """
SELECT DISTINCT user_id AS viewport_id,
  CAST(4329819 - (user_id % 5) * 2500 AS DOUBLE) / 100000 AS lat0,
  CAST(-120849 - (user_id % 7) * 2500 AS DOUBLE) / 100000 AS lng0
FROM events
"""

MOVES_SQL = """
SELECT event_id AS move_id, user_id AS viewport_id, event_id AS seq,
  CASE event_type WHEN 'click' THEN 'left' WHEN 'view' THEN 'right'
                  WHEN 'signup' THEN 'up' ELSE 'down' END AS direction
FROM events WHERE event_type <> 'error'
"""


@pytest.fixture(scope="module")
def derived(spark):
    folder = tables_dir("sf0.01")
    for name in ("lineitem", "events"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(name)
    return {name: spark.sql(text) for name, text in
            [("lines", LINES_SQL), ("requests", REQUESTS_SQL), ("viewports", VIEWPORTS_SQL), ("moves", MOVES_SQL)]}


def test_cleaning_profile_and_tiles(derived):
    lines = derived["lines"]
    assert lines.count() == 60000
    points = cleaning.clean_points(lines.withColumns({"source": F.lit("derived"), "line_no": F.col("line_id")}))
    assert cleaning.drop_malformed(points).count() == 58812
    valid = cleaning.filter_valid(points)
    assert valid.count() == 57048
    snapped = samples.snap_to_grid(valid)
    assert samples.distinct_samples(snapped).count() == 48933
    bounds = profile.min_max(samples.truncate_elevation(samples.distinct_samples(snapped))).first()
    assert tuple(bounds) == (-339000, 434499, -12240, 1512501, -500, 8999)
    placed = tiles.placed_samples(cleaning.valid_points(lines, keep=[]))
    cells = tiles.resolve_cells(placed)
    assert cells.count() == 43445
    assert cells.agg(F.sum("elev")).first()[0] == 184419661
    assert tiles.conflicting_cells(placed).count() == 4219
    assert tiles.mirrored_cell_collisions(placed).count() == 15
    packed = tiles.pack_tiles(cells)
    assert packed.count() == 96
    hot = packed.where((F.col("tile_lat") == 432750) & (F.col("tile_lng") == -12000)).first()
    assert hot["tile_key"] == "43.275,-1.2" and hot["n_cells"] == 423


def test_requests_views_and_pans(derived):
    lines = derived["lines"]
    keys = tiles.resolve_cells(tiles.placed_samples(cleaning.valid_points(lines, keep=[]))) \
        .select("tile_lat", "tile_lng").distinct()
    requests = derived["requests"].withColumns(lookup.locate(F.col("lat"), F.col("lng")))
    found = lookup.mark_found(requests, keys)
    assert found.count() == 10000 and found.where("found").count() == 5660
    view = derived["viewports"].where(F.col("viewport_id") == 0)
    for step, hits in [(0.25, 1), (0.025, 63)]:
        slots = viewport.viewport_requests(view, step=step)
        located = lookup.mark_found(slots.withColumns(lookup.locate(F.col("lat"), F.col("lng"))), keys)
        assert located.count() == 80 and located.where("found").count() == hits
    pans = viewport.pan_requests(derived["viewports"], derived["moves"])
    assert derived["moves"].count() == 7986
    assert derived["moves"].select("viewport_id").distinct().count() == 150
    assert pans.count() == 71884
