"""Jobs over the raw lines against their SQL statements, on a scale factor and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, tables_dir
from tessera.plans import profiling, sql, tiling

CASES = [
    ("clean_points", profiling.clean_points, sql.CLEAN_POINTS),
    ("drop_malformed", profiling.drop_malformed, sql.DROP_MALFORMED),
    ("filter_valid", profiling.filter_valid, sql.FILTER_VALID),
    ("quarantine_rejected_lines", profiling.quarantine_rejected_lines, sql.QUARANTINE_REJECTED_LINES),
    ("reject_summary_by_source", profiling.reject_summary_by_source, sql.REJECT_SUMMARY_BY_SOURCE),
    ("void_report", profiling.void_report, sql.VOID_REPORT),
    ("snap_to_grid", profiling.snap_to_grid, sql.SNAP_TO_GRID),
    ("distinct_samples", profiling.distinct_samples, sql.DISTINCT_SAMPLES),
    ("truncate_elevation", profiling.truncate_elevation, sql.TRUNCATE_ELEVATION),
    ("min_max", profiling.min_max, sql.MIN_MAX),
    ("count_samples", profiling.count_samples, sql.COUNT_SAMPLES),
    ("profile_dataset", profiling.profile_dataset, sql.PROFILE_DATASET),
    ("profile_by_source", profiling.profile_by_source, sql.PROFILE_BY_SOURCE),
    ("lines_by_arrival_day", profiling.lines_by_arrival_day, sql.LINES_BY_ARRIVAL_DAY),
    ("redelivered_lines", profiling.redelivered_lines, sql.REDELIVERED_LINES),
    ("source_overlap", profiling.source_overlap, sql.SOURCE_OVERLAP),
    ("assign_tiles", tiling.assign_tiles, sql.ASSIGN_TILES),
    ("tile_offsets", tiling.tile_offsets, sql.TILE_OFFSETS),
    ("format_keys", tiling.format_keys, sql.FORMAT_KEYS),
    ("resolve_cells", tiling.resolve_cells, sql.RESOLVE_CELLS),
    ("pack_tiles", tiling.pack_tiles, sql.PACK_TILES),
    ("conflicting_cells", tiling.conflicting_cells, sql.CONFLICTING_CELLS),
    ("mirrored_cell_collisions", tiling.mirrored_cell_collisions, sql.MIRRORED_CELL_COLLISIONS),
    ("elevation_histogram", tiling.elevation_histogram, sql.ELEVATION_HISTOGRAM),
    ("tile_coverage_stats", tiling.tile_coverage_stats, sql.TILE_COVERAGE_STATS),
    ("top_sampled_tiles", tiling.top_sampled_tiles, sql.TOP_SAMPLED_TILES),
    ("export_store_rows", tiling.export_store_rows, sql.EXPORT_STORE_ROWS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement)
