"""The queries' results stated as plain SQL, as an independent check of the Spark jobs.

Each constant is a complete statement over views named after the tables
(``dem_lines``, ``tile_store``, ``viewports``, ``pan_moves``,
``map_requests``) in the DuckDB dialect. The tests run them with DuckDB on
the same Parquet files and compare the rows with the Spark jobs' output.
They spell the rules out directly (split, strip, read, snap, truncate) with
no shared code with the Spark side.
"""

from __future__ import annotations

# Raw lines, one per line_id, with their three fields read the way the export
# cleaner does: keep ASCII digits, '.' and '-', then read a plain decimal.
_PARSED = r"""
lines AS (
  SELECT DISTINCT line_id, source, line_no, arrived_at, value FROM dem_lines
), stripped AS (
  SELECT line_id, source, line_no, arrived_at, value,
    len(string_split(value, ',')) AS n_fields,
    regexp_replace(string_split(value, ',')[1], '[^0-9.\-]', '', 'g') AS f1,
    regexp_replace(string_split(value, ',')[2], '[^0-9.\-]', '', 'g') AS f2,
    regexp_replace(string_split(value, ',')[3], '[^0-9.\-]', '', 'g') AS f3
  FROM lines
), parsed AS (
  SELECT line_id, source, line_no, arrived_at, value, n_fields,
    CASE WHEN regexp_full_match(f1, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f1 AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(f2, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f2 AS DOUBLE) END AS lng,
    CASE WHEN regexp_full_match(f3, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f3 AS DOUBLE) END AS elevation
  FROM stripped
), valid AS (
  SELECT * FROM parsed
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND elevation BETWEEN -500 AND 9000
), snapped AS (
  SELECT line_id, source, line_no, arrived_at, elevation,
    CAST(floor(lat * 10000.0) + CASE WHEN lat * 10000.0 - floor(lat * 10000.0) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS lat_px,
    CAST(floor(lng * 10000.0) + CASE WHEN lng * 10000.0 - floor(lng * 10000.0) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS lng_px
  FROM valid
), placed AS (
  SELECT *, lat_px - lat_px % 250 AS tile_lat, lng_px - lng_px % 250 AS tile_lng,
    abs(lat_px % 250) AS off_lat, abs(lng_px % 250) AS off_lng,
    CAST(trunc(elevation) AS INTEGER) AS elev
  FROM snapped
), cells AS (
  SELECT tile_lat, tile_lng, off_lat, off_lng, max(elev) AS elev
  FROM placed GROUP BY ALL
)"""

CLEAN_POINTS = f"""WITH {_PARSED}
SELECT line_id, source, line_no, lat, lng, elevation FROM parsed"""

DROP_MALFORMED = f"""WITH {_PARSED}
SELECT line_id, source, line_no, lat, lng, elevation FROM parsed
WHERE lat IS NOT NULL AND lng IS NOT NULL AND elevation IS NOT NULL"""

FILTER_VALID = f"""WITH {_PARSED}
SELECT line_id, source, line_no, lat, lng, elevation FROM valid"""

_TAGGED = _PARSED + """, tagged AS (
  SELECT line_id, source, line_no, value,
    CASE WHEN value IS NULL THEN 'null_line'
         WHEN n_fields < 3 THEN 'too_few_fields'
         WHEN lat IS NULL THEN 'unreadable_lat'
         WHEN lng IS NULL THEN 'unreadable_lng'
         WHEN elevation IS NULL THEN 'unreadable_elevation'
         WHEN NOT lat BETWEEN -90 AND 90 THEN 'lat_out_of_range'
         WHEN NOT lng BETWEEN -180 AND 180 THEN 'lng_out_of_range'
         WHEN NOT elevation BETWEEN -500 AND 9000 THEN 'elevation_out_of_range'
    END AS reason
  FROM parsed
)"""

QUARANTINE_REJECTED_LINES = f"""WITH {_TAGGED}
SELECT line_id, source, line_no, value, reason FROM tagged WHERE reason IS NOT NULL"""

REJECT_SUMMARY_BY_SOURCE = f"""WITH {_TAGGED}
SELECT source, count(*) AS n_lines,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE reason = 'null_line') AS BIGINT) AS n_null_line,
  CAST(count(*) FILTER (WHERE reason = 'too_few_fields') AS BIGINT) AS n_too_few_fields,
  CAST(count(*) FILTER (WHERE reason LIKE 'unreadable_%') AS BIGINT) AS n_unreadable,
  CAST(count(*) FILTER (WHERE reason LIKE '%_out_of_range') AS BIGINT) AS n_out_of_range
FROM tagged GROUP BY source"""

VOID_REPORT = f"""WITH {_PARSED}, formed AS (
  SELECT * FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL AND elevation IS NOT NULL
)
SELECT s.source,
  CAST(count(f.line_id) FILTER (WHERE f.elevation = -32768) AS BIGINT) AS n_void,
  CAST(count(f.line_id) FILTER (WHERE f.elevation < -500 AND f.elevation <> -32768) AS BIGINT) AS n_too_low,
  CAST(count(f.line_id) FILTER (WHERE f.elevation > 9000) AS BIGINT) AS n_too_high,
  CAST(count(f.line_id) FILTER (WHERE NOT f.lat BETWEEN -90 AND 90 OR NOT f.lng BETWEEN -180 AND 180) AS BIGINT)
    AS n_bad_position
FROM (SELECT DISTINCT source FROM dem_lines) s LEFT JOIN formed f ON f.source = s.source
GROUP BY s.source"""

SNAP_TO_GRID = f"""WITH {_PARSED}
SELECT line_id, lat_px, lng_px, elevation FROM snapped"""

DISTINCT_SAMPLES = f"""WITH {_PARSED}
SELECT DISTINCT lat_px, lng_px, elevation FROM snapped"""

TRUNCATE_ELEVATION = f"""WITH {_PARSED}, d AS (SELECT DISTINCT lat_px, lng_px, elevation FROM snapped)
SELECT lat_px, lng_px, CAST(trunc(elevation) AS INTEGER) AS elev FROM d"""

MIN_MAX = f"""WITH {_PARSED}
SELECT min(lat_px) AS lat_px_min, max(lat_px) AS lat_px_max, min(lng_px) AS lng_px_min,
  max(lng_px) AS lng_px_max, min(CAST(trunc(elevation) AS INTEGER)) AS elev_min,
  max(CAST(trunc(elevation) AS INTEGER)) AS elev_max
FROM snapped"""

COUNT_SAMPLES = f"""WITH {_PARSED}
SELECT count(*) AS n_records FROM (SELECT DISTINCT lat_px, lng_px, elevation FROM snapped)"""

PROFILE_DATASET = f"""WITH {_PARSED}, d AS (SELECT DISTINCT lat_px, lng_px, elevation FROM snapped), b AS (
  SELECT min(lat_px) AS a, max(lat_px) AS b, min(lng_px) AS c, max(lng_px) AS d,
    min(CAST(trunc(elevation) AS INTEGER)) AS e, max(CAST(trunc(elevation) AS INTEGER)) AS f, count(*) AS n
  FROM d
)
SELECT CAST((a - a % 10000) / 10000 AS INTEGER) AS lat_min, CAST((b - b % 10000) / 10000 AS INTEGER) AS lat_max,
  CAST((c - c % 10000) / 10000 AS INTEGER) AS lng_min, CAST((d - d % 10000) / 10000 AS INTEGER) AS lng_max,
  e AS elev_min, f AS elev_max, n AS n_records
FROM b"""

PROFILE_BY_SOURCE = f"""WITH {_PARSED}, d AS (SELECT DISTINCT source, lat_px, lng_px, elevation FROM snapped), b AS (
  SELECT source, min(lat_px) AS a, max(lat_px) AS b, min(lng_px) AS c, max(lng_px) AS d,
    min(CAST(trunc(elevation) AS INTEGER)) AS e, max(CAST(trunc(elevation) AS INTEGER)) AS f, count(*) AS n
  FROM d GROUP BY source
)
SELECT s.source, CAST((a - a % 10000) / 10000 AS INTEGER) AS lat_min,
  CAST((b - b % 10000) / 10000 AS INTEGER) AS lat_max,
  CAST((c - c % 10000) / 10000 AS INTEGER) AS lng_min, CAST((d - d % 10000) / 10000 AS INTEGER) AS lng_max,
  e AS elev_min, f AS elev_max, coalesce(n, 0) AS n_records
FROM (SELECT DISTINCT source FROM dem_lines) s LEFT JOIN b ON b.source = s.source"""

LINES_BY_ARRIVAL_DAY = f"""WITH {_PARSED}
SELECT CAST(timezone('UTC', p.arrived_at) AS DATE) AS day, count(*) AS n_lines,
  CAST(count(*) FILTER (WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
                         AND elevation BETWEEN -500 AND 9000) AS BIGINT) AS n_valid,
  count(DISTINCT source) AS n_sources
FROM parsed p GROUP BY 1"""

REDELIVERED_LINES = """WITH lines AS (SELECT DISTINCT line_id, source, line_no, arrived_at, value FROM dem_lines)
SELECT source, line_no, count(*) AS n_line_ids, count(DISTINCT value) AS n_values,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM lines GROUP BY source, line_no HAVING count(*) >= 2"""

SOURCE_OVERLAP = f"""WITH {_PARSED}, px AS (
  SELECT source, lat_px, lng_px, max(CAST(trunc(elevation) AS INTEGER)) AS elev FROM snapped GROUP BY ALL
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared_pixels,
  CAST(count(*) FILTER (WHERE a.elev <> b.elev) AS BIGINT) AS n_disagree
FROM px a JOIN px b ON a.lat_px = b.lat_px AND a.lng_px = b.lng_px AND a.source < b.source
GROUP BY 1, 2"""

ASSIGN_TILES = f"""WITH {_PARSED}
SELECT line_id, lat_px, lng_px, tile_lat, tile_lng FROM placed"""

TILE_OFFSETS = f"""WITH {_PARSED}
SELECT line_id, tile_lat, tile_lng, off_lat, off_lng FROM placed"""

FORMAT_KEYS = f"""WITH {_PARSED}
SELECT line_id, CAST(lat_px AS VARCHAR) || ',' || CAST(lng_px AS VARCHAR) AS pixel_key,
  CAST(tile_lat AS VARCHAR) || ',' || CAST(tile_lng AS VARCHAR) AS block_key,
  CAST(CAST(tile_lat AS DOUBLE) / 10000 AS VARCHAR) || ',' || CAST(CAST(tile_lng AS DOUBLE) / 10000 AS VARCHAR)
    AS tile_key,
  CAST(off_lat AS VARCHAR) || ',' || CAST(off_lng AS VARCHAR) AS cell_key
FROM placed"""

RESOLVE_CELLS = f"""WITH {_PARSED}
SELECT tile_lat, tile_lng, off_lat, off_lng, elev FROM cells"""

PACK_TILES = f"""WITH {_PARSED}
SELECT tile_lat, tile_lng,
  CAST(CAST(tile_lat AS DOUBLE) / 10000 AS VARCHAR) || ',' || CAST(CAST(tile_lng AS DOUBLE) / 10000 AS VARCHAR)
    AS tile_key,
  CAST(count(*) AS INTEGER) AS n_cells,
  list({{'off_lat': off_lat, 'off_lng': off_lng, 'elev': elev}} ORDER BY off_lat, off_lng) AS cells
FROM cells GROUP BY tile_lat, tile_lng"""

CONFLICTING_CELLS = f"""WITH {_PARSED}
SELECT tile_lat, tile_lng, off_lat, off_lng, count(DISTINCT elev) AS n_values, min(elev) AS elev_min,
  max(elev) AS elev_max
FROM placed GROUP BY ALL HAVING count(DISTINCT elev) >= 2"""

MIRRORED_CELL_COLLISIONS = f"""WITH {_PARSED}
SELECT tile_lat, tile_lng, off_lat, off_lng, count(DISTINCT (lat_px, lng_px)) AS n_pixels
FROM placed GROUP BY ALL HAVING count(DISTINCT (lat_px, lng_px)) >= 2"""

ELEVATION_HISTOGRAM = f"""WITH {_PARSED}
SELECT CAST(floor(elev / 100.0) * 100 AS INTEGER) AS band, count(*) AS n_cells FROM cells GROUP BY 1"""

TILE_COVERAGE_STATS = f"""WITH {_PARSED}, per_tile AS (
  SELECT tile_lat, tile_lng, count(*) AS n_samples, count(DISTINCT (lat_px, lng_px, elevation)) AS n_distinct
  FROM placed GROUP BY ALL
), c AS (
  SELECT tile_lat, tile_lng, count(*) AS n_cells, min(elev) AS elev_min, max(elev) AS elev_max
  FROM cells GROUP BY ALL
)
SELECT t.tile_lat, t.tile_lng, n_samples, n_distinct, n_cells, n_cells / 62500.0 AS fill, elev_min, elev_max
FROM per_tile t JOIN c USING (tile_lat, tile_lng)"""

TOP_SAMPLED_TILES = f"""WITH {_PARSED}, per_tile AS (
  SELECT tile_lat, tile_lng, count(*) AS n_samples FROM placed GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n_samples DESC, tile_lat, tile_lng) AS INTEGER) AS rank,
  tile_lat, tile_lng, n_samples
FROM per_tile ORDER BY n_samples DESC, tile_lat, tile_lng LIMIT 20"""

EXPORT_STORE_ROWS = f"""WITH {_PARSED}, e AS (
  SELECT tile_lat, tile_lng, CAST(off_lat AS VARCHAR) || ',' || CAST(off_lng AS VARCHAR) AS qualifier,
    CAST(elev AS VARCHAR) AS value FROM cells
)
SELECT CAST(CAST(tile_lat AS DOUBLE) / 10000 AS VARCHAR) || ',' || CAST(CAST(tile_lng AS DOUBLE) / 10000 AS VARCHAR)
    AS tile_key,
  list({{'qualifier': qualifier, 'value': value}} ORDER BY qualifier COLLATE "C") AS cells
FROM e GROUP BY tile_lat, tile_lng"""

# Stored cells of the raw tile store, read as the tile server reads keys,
# qualifiers ('A,B' with A, B in 0..249) and values (leading integer).
_STORED = r"""
keyed AS (
  SELECT tile_key, cells,
    CASE WHEN regexp_full_match(tile_key, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(split_part(tile_key, ',', 1) AS DOUBLE) * 10000.0 END AS vlat,
    CASE WHEN regexp_full_match(tile_key, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(split_part(tile_key, ',', 2) AS DOUBLE) * 10000.0 END AS vlng
  FROM tile_store
), origins AS (
  SELECT tile_key, cells,
    CAST(floor(vlat) + CASE WHEN vlat - floor(vlat) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS klat,
    CAST(floor(vlng) + CASE WHEN vlng - floor(vlng) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS klng
  FROM keyed
), valid_keys AS (
  SELECT tile_key, cells, klat AS tile_lat, klng AS tile_lng FROM origins
  WHERE klat IS NOT NULL AND klat % 250 = 0 AND klng % 250 = 0
), entries AS (
  SELECT tile_key, tile_lat, tile_lng, e.qualifier AS qualifier, e.value AS value
  FROM (SELECT tile_key, tile_lat, tile_lng, unnest(cells) AS e FROM valid_keys)
), read_entries AS (
  SELECT *,
    coalesce(regexp_full_match(qualifier, '(0|[1-9][0-9]{0,2}),(0|[1-9][0-9]{0,2})')
      AND TRY_CAST(split_part(qualifier, ',', 1) AS INTEGER) < 250
      AND TRY_CAST(split_part(qualifier, ',', 2) AS INTEGER) < 250, false) AS qualifier_valid,
    TRY_CAST(nullif(regexp_extract(value, '^[ \t\n\r\f\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS elev
  FROM entries
), stored AS (
  SELECT tile_key, tile_lat, tile_lng,
    TRY_CAST(split_part(qualifier, ',', 1) AS INTEGER) AS off_lat,
    TRY_CAST(split_part(qualifier, ',', 2) AS INTEGER) AS off_lng, elev
  FROM read_entries WHERE qualifier_valid
), stored_keys AS (
  SELECT DISTINCT tile_lat, tile_lng FROM stored
)"""

PARSE_TILE_STORE = f"""WITH {_STORED}
SELECT tile_key, tile_lat, tile_lng, off_lat, off_lng, elev FROM stored"""

VALIDATE_TILE_STORE = f"""WITH {_STORED}
SELECT tile_key, NULL::VARCHAR AS qualifier, NULL::VARCHAR AS value, 'key_invalid' AS problem
FROM origins WHERE NOT coalesce(klat % 250 = 0 AND klng % 250 = 0, false)
UNION ALL
SELECT tile_key, qualifier, value,
  CASE WHEN NOT qualifier_valid THEN 'qualifier_invalid'
       WHEN elev IS NULL THEN 'value_unreadable'
       ELSE 'value_out_of_range' END AS problem
FROM read_entries
WHERE NOT qualifier_valid OR elev IS NULL OR elev < -500 OR elev > 9000"""

GET_TILE = f"""WITH {_STORED}
SELECT t.tile_key, t.written_at, t.cells FROM tile_store t JOIN origins o USING (tile_key)
WHERE o.klat = 432750 AND o.klng = -12000"""

GET_TILES_IN_BOX = f"""WITH {_STORED}
SELECT tile_key, tile_lat, tile_lng, count(*) AS n_cells FROM stored
WHERE tile_lat / 10000.0 BETWEEN 43.0 AND 45.5 AND tile_lng / 10000.0 BETWEEN -1.5 AND 1.5
GROUP BY ALL"""

TILE_STORE_DIFF = f"""WITH {_PARSED}, {_STORED}, both_sides AS (
  SELECT coalesce(f.tile_lat, s.tile_lat) AS tile_lat, coalesce(f.tile_lng, s.tile_lng) AS tile_lng,
    f.tile_lat IS NOT NULL AS in_fresh, s.tile_lat IS NOT NULL AS in_stored,
    f.elev AS fresh_elev, s.elev AS stored_elev
  FROM cells f FULL OUTER JOIN stored s
    ON f.tile_lat = s.tile_lat AND f.tile_lng = s.tile_lng AND f.off_lat = s.off_lat AND f.off_lng = s.off_lng
), per_tile AS (
  SELECT tile_lat, tile_lng, CAST(count(*) FILTER (WHERE in_fresh) AS BIGINT) AS n_fresh,
    CAST(count(*) FILTER (WHERE in_stored) AS BIGINT) AS n_stored,
    CAST(count(*) FILTER (WHERE NOT in_fresh OR NOT in_stored OR fresh_elev IS DISTINCT FROM stored_elev)
      AS BIGINT) AS n_differ
  FROM both_sides GROUP BY ALL
)
SELECT tile_lat, tile_lng,
  CASE WHEN n_stored = 0 THEN 'added' WHEN n_fresh = 0 THEN 'removed'
       WHEN n_differ = 0 THEN 'same' ELSE 'changed' END AS status, n_fresh, n_stored, n_differ
FROM per_tile"""

COLORIZE = f"""WITH {_STORED}, c AS (
  SELECT tile_key, off_lat, off_lng, elev, CAST(coalesce(elev, -160) AS DOUBLE) AS e FROM stored
)
SELECT tile_key, off_lat, off_lng, elev,
  CAST(least(255, greatest(0, round_even(4 + CAST(251 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS r,
  CAST(least(255, greatest(0, round_even(139 + CAST(116 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS g,
  CAST(least(255, greatest(0, round_even(154 + CAST(101 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS b,
  255 AS a
FROM c"""

COLOUR_LEGEND = f"""WITH {_STORED}, v AS (
  SELECT elev, count(*) AS n_cells FROM stored GROUP BY elev
  UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM stored WHERE elev IS NULL)
), c AS (SELECT elev, n_cells, CAST(coalesce(elev, -160) AS DOUBLE) AS e FROM v)
SELECT elev,
  CAST(least(255, greatest(0, round_even(4 + CAST(251 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS r,
  CAST(least(255, greatest(0, round_even(139 + CAST(116 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS g,
  CAST(least(255, greatest(0, round_even(154 + CAST(101 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS b,
  n_cells
FROM c"""

# Tile requests, one per request_id, read and located as the tile server does.
_LOOKUPS = _STORED + r""", requests AS (
  SELECT DISTINCT request_id, viewport_id, requested_at, latitude, longitude FROM map_requests
), trimmed AS (
  SELECT *, regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS tlat,
    regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS tlng
  FROM requests
), read_requests AS (
  SELECT request_id, viewport_id, requested_at, latitude, longitude,
    CASE WHEN regexp_full_match(tlat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(tlat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(tlng, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(tlng AS DOUBLE) END AS lng
  FROM trimmed
), located AS (
  SELECT *,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lat * 10000.0) + CASE WHEN lat * 10000.0 - floor(lat * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lat_px,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lng * 10000.0) + CASE WHEN lng * 10000.0 - floor(lng * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lng_px
  FROM read_requests
), lookups AS (
  SELECT l.request_id, l.viewport_id, l.lat, l.lng, l.lat_px, l.lng_px,
    l.lat_px - l.lat_px % 250 AS tile_lat, l.lng_px - l.lng_px % 250 AS tile_lng,
    k.tile_lat IS NOT NULL AS found, l.requested_at, l.latitude, l.longitude
  FROM located l LEFT JOIN stored_keys k
    ON k.tile_lat = l.lat_px - l.lat_px % 250 AND k.tile_lng = l.lng_px - l.lng_px % 250
), per_tile AS (
  SELECT tile_lat, tile_lng, count(*) AS n_requests, count(DISTINCT viewport_id) AS n_viewports,
    bool_or(found) AS found
  FROM lookups WHERE tile_lat IS NOT NULL GROUP BY ALL
)"""

LOOKUP_TILES = f"""WITH {_LOOKUPS}
SELECT request_id, viewport_id, lat, lng, lat_px, lng_px, tile_lat, tile_lng, found FROM lookups"""

REQUESTS_PER_TILE = f"""WITH {_LOOKUPS}
SELECT tile_lat, tile_lng, n_requests, n_viewports, found FROM per_tile"""

TOP_REQUESTED_TILES = f"""WITH {_LOOKUPS}
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, tile_lat, tile_lng) AS INTEGER) AS rank,
  tile_lat, tile_lng, n_requests, found
FROM per_tile ORDER BY n_requests DESC, tile_lat, tile_lng LIMIT 100"""

MISSING_REQUESTED_TILES = f"""WITH {_LOOKUPS}
SELECT tile_lat, tile_lng,
  CAST(CAST(tile_lat AS DOUBLE) / 10000 AS VARCHAR) || ',' || CAST(CAST(tile_lng AS DOUBLE) / 10000 AS VARCHAR)
    AS tile_key, n_requests, n_viewports
FROM per_tile WHERE NOT found"""

TILE_HIT_RATE_BY_DAY = f"""WITH {_LOOKUPS}, d AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests,
    CAST(count(*) FILTER (WHERE tile_lat IS NOT NULL) AS BIGINT) AS n_valid,
    CAST(count(*) FILTER (WHERE found) AS BIGINT) AS n_found
  FROM lookups GROUP BY 1
)
SELECT day, n_requests, n_valid, n_found,
  CASE WHEN n_valid > 0 THEN CAST(n_found AS DOUBLE) / n_valid END AS hit_rate FROM d"""

INVALID_REQUESTS = f"""WITH {_LOOKUPS}
SELECT request_id, viewport_id, requested_at, latitude, longitude,
  CASE WHEN lat IS NULL OR lng IS NULL THEN 'unreadable' ELSE 'out_of_range' END AS reason
FROM lookups WHERE tile_lat IS NULL"""

# Sessions, one per viewport_id, and moves with cleaned directions.
_SESSIONS = r"""
views AS (
  SELECT viewport_id, any_value(opened_at) AS opened_at, any_value(lat0) AS lat0, any_value(lng0) AS lng0
  FROM (SELECT DISTINCT * FROM viewports) GROUP BY viewport_id
), all_moves AS (
  SELECT DISTINCT move_id, viewport_id, seq, moved_at, received_at,
    lower(regexp_replace(direction, '^\s+|\s+$', '', 'g')) AS direction
  FROM pan_moves
), moves AS (
  SELECT * FROM all_moves WHERE direction IN ('left', 'right', 'up', 'down')
), stepped AS (
  SELECT m.*,
    sum(CASE direction WHEN 'down' THEN 1 WHEN 'up' THEN -1 ELSE 0 END)
      OVER (PARTITION BY viewport_id ORDER BY seq, move_id ROWS UNBOUNDED PRECEDING) AS d_lat,
    sum(CASE direction WHEN 'right' THEN 1 WHEN 'left' THEN -1 ELSE 0 END)
      OVER (PARTITION BY viewport_id ORDER BY seq, move_id ROWS UNBOUNDED PRECEDING) AS d_lng
  FROM moves m
), edges AS (
  SELECT s.*, r AS slot_row, 0 AS slot_col FROM stepped s, range(8) t(r) WHERE direction = 'left'
  UNION ALL SELECT s.*, r, 9 FROM stepped s, range(8) t(r) WHERE direction = 'right'
  UNION ALL SELECT s.*, 0, c FROM stepped s, range(10) t(c) WHERE direction = 'up'
  UNION ALL SELECT s.*, 7, c FROM stepped s, range(10) t(c) WHERE direction = 'down'
), pans AS (
  SELECT e.viewport_id, e.move_id, e.seq, CAST(e.slot_row AS INTEGER) AS slot_row,
    CAST(e.slot_col AS INTEGER) AS slot_col,
    v.lat0 + CAST(e.slot_row + e.d_lat AS DOUBLE) * 0.25 AS lat,
    v.lng0 + CAST(e.slot_col + e.d_lng AS DOUBLE) * 0.25 AS lng
  FROM edges e LEFT JOIN views v USING (viewport_id)
), slots AS (
  SELECT viewport_id, CAST(r AS INTEGER) AS slot_row, CAST(c AS INTEGER) AS slot_col,
    lat0 + CAST(r AS DOUBLE) * 0.25 AS lat, lng0 + CAST(c AS DOUBLE) * 0.25 AS lng
  FROM views, range(8) t1(r), range(10) t2(c)
)"""

CLEAN_MOVES = f"""WITH {_SESSIONS}
SELECT move_id, viewport_id, seq, moved_at, received_at, direction FROM moves"""

VIEWPORT_REQUESTS = f"""WITH {_SESSIONS}
SELECT viewport_id, slot_row, slot_col, lat, lng FROM slots"""

PAN_REQUESTS = f"""WITH {_SESSIONS}
SELECT viewport_id, move_id, seq, slot_row, slot_col, lat, lng FROM pans"""

FINAL_VIEWPORT_ORIGIN = f"""WITH {_SESSIONS}, net AS (
  SELECT viewport_id, count(*) AS n_moves,
    CAST(sum(CASE direction WHEN 'down' THEN 1 WHEN 'up' THEN -1 ELSE 0 END) AS BIGINT) AS d_lat,
    CAST(sum(CASE direction WHEN 'right' THEN 1 WHEN 'left' THEN -1 ELSE 0 END) AS BIGINT) AS d_lng
  FROM moves GROUP BY viewport_id
)
SELECT v.viewport_id, coalesce(n_moves, 0) AS n_moves, coalesce(d_lat, 0) AS d_lat, coalesce(d_lng, 0) AS d_lng,
  lat0 + CAST(coalesce(d_lat, 0) AS DOUBLE) * 0.25 AS lat, lng0 + CAST(coalesce(d_lng, 0) AS DOUBLE) * 0.25 AS lng
FROM views v LEFT JOIN net USING (viewport_id)"""

SESSION_SUMMARY = f"""WITH {_SESSIONS}, mv AS (
  SELECT viewport_id,
    CAST(count(*) FILTER (WHERE direction IN ('left', 'right', 'up', 'down')) AS BIGINT) AS n_moves,
    CAST(count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('left', 'right', 'up', 'down'))
      AS BIGINT) AS n_dropped_moves
  FROM all_moves GROUP BY viewport_id
), rq AS (
  SELECT viewport_id, count(*) AS n_requests, min(requested_at) AS first_request_at,
    max(requested_at) AS last_request_at
  FROM (SELECT DISTINCT request_id, viewport_id, requested_at FROM map_requests WHERE viewport_id IS NOT NULL)
  GROUP BY viewport_id
)
SELECT v.viewport_id, v.opened_at, coalesce(n_moves, 0) AS n_moves, coalesce(n_dropped_moves, 0) AS n_dropped_moves,
  coalesce(n_requests, 0) AS n_requests, first_request_at, last_request_at
FROM views v LEFT JOIN mv USING (viewport_id) LEFT JOIN rq USING (viewport_id)"""

_LOCATED_SLOTS = _STORED + ", " + _SESSIONS.strip() + r""", slot_keys AS (
  SELECT s.*,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lat * 10000.0) + CASE WHEN lat * 10000.0 - floor(lat * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lat_px,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lng * 10000.0) + CASE WHEN lng * 10000.0 - floor(lng * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lng_px
  FROM slots s
), located_slots AS (
  SELECT s.viewport_id, s.slot_row, s.slot_col, s.lat_px - s.lat_px % 250 AS tile_lat,
    s.lng_px - s.lng_px % 250 AS tile_lng, k.tile_lat IS NOT NULL AS found
  FROM slot_keys s LEFT JOIN stored_keys k
    ON k.tile_lat = s.lat_px - s.lat_px % 250 AND k.tile_lng = s.lng_px - s.lng_px % 250
), pan_keys AS (
  SELECT p.*,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lat * 10000.0) + CASE WHEN lat * 10000.0 - floor(lat * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lat_px,
    CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
      CAST(floor(lng * 10000.0) + CASE WHEN lng * 10000.0 - floor(lng * 10000.0) >= 0.5 THEN 1 ELSE 0 END
        AS INTEGER) END AS lng_px
  FROM pans p
), located_pans AS (
  SELECT p.viewport_id, k.tile_lat IS NOT NULL AS found
  FROM pan_keys p LEFT JOIN stored_keys k
    ON k.tile_lat = p.lat_px - p.lat_px % 250 AND k.tile_lng = p.lng_px - p.lng_px % 250
)"""

VIEWPORT_SLOT_COVERAGE = f"""WITH {_LOCATED_SLOTS}
SELECT viewport_id, CAST(count(*) AS INTEGER) AS n_slots, CAST(count(*) FILTER (WHERE found) AS INTEGER) AS n_found,
  CAST(count(DISTINCT CASE WHEN found THEN (tile_lat, tile_lng) END) AS INTEGER) AS n_tiles
FROM located_slots GROUP BY viewport_id"""

PAN_EDGE_HIT_RATE = f"""WITH {_LOCATED_SLOTS}
SELECT viewport_id, count(*) AS n_exposed, CAST(count(*) FILTER (WHERE found) AS BIGINT) AS n_found,
  CAST(count(*) FILTER (WHERE found) AS DOUBLE) / count(*) AS hit_rate
FROM located_pans GROUP BY viewport_id"""

INGEST_DEM_LINES = """SELECT DISTINCT line_id, source, line_no, arrived_at, value FROM dem_lines"""

# Every valid stored tile at all 62,500 positions, NULL where no readable cell exists.
_DENSE = _STORED + """, readable AS (
  SELECT tile_lat, tile_lng, off_lat, off_lng, max(elev) AS elev FROM stored WHERE elev IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT tile_lat, tile_lng, CAST(a AS INTEGER) AS off_lat, CAST(b AS INTEGER) AS off_lng
  FROM stored_keys, range(250) t1(a), range(250) t2(b)
), dense AS (
  SELECT g.tile_lat, g.tile_lng, g.off_lat, g.off_lng, r.elev
  FROM grid g LEFT JOIN readable r USING (tile_lat, tile_lng, off_lat, off_lng)
)"""

DENSIFY_TILES = f"""WITH {_DENSE}
SELECT tile_lat, tile_lng, off_lat, off_lng, elev FROM dense"""

RASTER_LAYOUT = f"""WITH {_DENSE}, c AS (
  SELECT *, CAST(coalesce(elev, -160) AS DOUBLE) AS e FROM dense
)
SELECT tile_lat, tile_lng, off_lat AS x, off_lng AS y, (off_lng * 250 + off_lat) * 4 AS byte_pos,
  CAST(least(255, greatest(0, round_even(4 + CAST(251 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS r,
  CAST(least(255, greatest(0, round_even(139 + CAST(116 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS g,
  CAST(least(255, greatest(0, round_even(154 + CAST(101 * (e + 160) AS DOUBLE) / 7590, 0))) AS INTEGER) AS b,
  255 AS a
FROM c"""

REQUESTS_PER_TILE_HOURLY = f"""WITH {_LOOKUPS}
SELECT tile_lat, tile_lng, date_trunc('hour', timezone('UTC', requested_at)) AS hour, count(*) AS n_requests
FROM lookups WHERE tile_lat IS NOT NULL GROUP BY ALL"""

STALE_STORED_TILES = f"""WITH {_PARSED}, {_STORED}, keys AS (
  SELECT tile_key, klat AS tile_lat, klng AS tile_lng, t.written_at
  FROM origins o JOIN tile_store t USING (tile_key)
  WHERE klat IS NOT NULL AND klat % 250 = 0 AND klng % 250 = 0
)
SELECT k.tile_key, k.tile_lat, k.tile_lng, k.written_at, max(p.arrived_at) AS last_arrived_at,
  count(*) AS n_late_lines
FROM placed p JOIN keys k USING (tile_lat, tile_lng)
WHERE p.arrived_at > k.written_at
GROUP BY ALL"""

_PACKED = """tile_lat, tile_lng,
  CAST(CAST(tile_lat AS DOUBLE) / 10000 AS VARCHAR) || ',' || CAST(CAST(tile_lng AS DOUBLE) / 10000 AS VARCHAR)
    AS tile_key,
  CAST(count(*) AS INTEGER) AS n_cells"""
_SORTED_CELLS = "list({'off_lat': off_lat, 'off_lng': off_lng, 'elev': elev} ORDER BY off_lat, off_lng) AS cells"

RETRACT_SOURCE = f"""WITH {_PARSED}, kept AS (
  SELECT tile_lat, tile_lng, off_lat, off_lng, max(elev) AS elev FROM placed
  WHERE source <> 'lidar/coastal_block_07.txt' GROUP BY ALL
)
SELECT {_PACKED}, {_SORTED_CELLS} FROM kept GROUP BY tile_lat, tile_lng"""

MERGE_TILE_STORE = f"""WITH {_PARSED}, {_STORED}, old AS (
  SELECT tile_lat, tile_lng, off_lat, off_lng, max(elev) AS elev FROM stored
  WHERE elev BETWEEN -500 AND 9000 GROUP BY ALL
), merged AS (
  SELECT *, false AS from_old FROM cells
  UNION ALL SELECT *, true FROM old ANTI JOIN cells USING (tile_lat, tile_lng, off_lat, off_lng)
)
SELECT {_PACKED}, CAST(count(*) FILTER (WHERE from_old) AS INTEGER) AS n_old, {_SORTED_CELLS}
FROM merged GROUP BY tile_lat, tile_lng"""

# Without the images, which the tests decode.
OVERVIEW_TILES = f"""WITH {_PARSED}, coarse AS (
  SELECT *, tile_lat - tile_lat % 2500 AS over_lat, tile_lng - tile_lng % 2500 AS over_lng FROM cells
), squares AS (
  SELECT over_lat, over_lng, (abs(tile_lat - over_lat) + off_lat) // 10 AS off_lat,
    (abs(tile_lng - over_lng) + off_lng) // 10 AS off_lng, max(elev) AS elev
  FROM coarse GROUP BY ALL
)
SELECT over_lat, over_lng, CAST(count(*) AS INTEGER) AS n_cells, {_SORTED_CELLS}
FROM squares GROUP BY over_lat, over_lng"""

ELEVATION_AT_REQUESTS = f"""WITH {_LOOKUPS}, asked AS (
  SELECT DISTINCT tile_lat, tile_lng, abs(lat_px % 250) AS a, abs(lng_px % 250) AS b FROM lookups WHERE found
), near AS (
  SELECT tile_lat, tile_lng, a, b,
    min({{'d': (a - off_lat) ** 2 + (b - off_lng) ** 2, 'drop': -elev}}) AS best
  FROM asked JOIN stored USING (tile_lat, tile_lng) WHERE elev BETWEEN -500 AND 9000 GROUP BY ALL
)
SELECT l.request_id, l.tile_lat, l.tile_lng, CAST(-best.drop AS INTEGER) AS elev, sqrt(best.d) AS distance_px
FROM lookups l LEFT JOIN near n ON l.tile_lat = n.tile_lat AND l.tile_lng = n.tile_lng
  AND abs(l.lat_px % 250) = a AND abs(l.lng_px % 250) = b"""

SLOPE_MAP = f"""WITH {_PARSED}, e AS (
  SELECT CAST(round(lat_px * 3 / 25.0) AS INTEGER) AS i, CAST(round(lng_px * 3 / 25.0) AS INTEGER) AS j, max(elev) AS elev
  FROM placed GROUP BY ALL
), s AS (
  SELECT e.i, e.j, e.elev, (n.elev - s.elev) / (2 * 111195 / 1200.0) AS dy,
    (r.elev - l.elev) / (2 * 111195 / 1200.0 * cos(radians(e.i / 1200.0))) AS dx
  FROM e JOIN e n ON n.i = e.i + 1 AND n.j = e.j JOIN e s ON s.i = e.i - 1 AND s.j = e.j
    JOIN e r ON r.i = e.i AND r.j = e.j + 1 JOIN e l ON l.i = e.i AND l.j = e.j - 1
)
SELECT i AS lat_idx, j AS lng_idx, elev, degrees(atan(sqrt(dx * dx + dy * dy))) AS slope FROM s"""

SWAPPED_AXIS_FILES = f"""WITH {_PARSED}, occupied AS (
  SELECT DISTINCT source, floor(lat) AS a, floor(lng) AS b FROM valid
), formed AS (
  SELECT DISTINCT source, floor(lat) AS a, floor(lng) AS b FROM parsed
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND elevation IS NOT NULL
), as_read AS (
  SELECT f.source, count(DISTINCT o.source) AS n FROM formed f
  JOIN occupied o ON o.source <> f.source AND o.a = f.a AND o.b = f.b GROUP BY 1
), swapped AS (
  SELECT f.source, count(DISTINCT o.source) AS n FROM formed f
  JOIN occupied o ON o.source <> f.source AND o.a = f.b AND o.b = f.a GROUP BY 1
)
SELECT source, coalesce(r.n, 0) AS n_files_as_read, coalesce(s.n, 0) AS n_files_swapped,
  coalesce(s.n, 0) > coalesce(r.n, 0) AS suspect
FROM (SELECT DISTINCT source FROM dem_lines) LEFT JOIN as_read r USING (source) LEFT JOIN swapped s USING (source)"""
