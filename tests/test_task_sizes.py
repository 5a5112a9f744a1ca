"""Large tables are dealt to as many tasks as they need, whatever the session's number of shuffle partitions."""

from __future__ import annotations

import pytest

from tessera.operators import cleaning, copies, lookup, tiles
from tessera.plans import profiling

N_LINES = 200


@pytest.fixture
def lines(spark, tmp_path, monkeypatch):
    """A folder with a lines table of more rows than ten tasks may hold, every line twice."""
    monkeypatch.setattr(copies, "TASK_ROWS", 2 * N_LINES // 20)
    rows = [(i, f"file{i % 3}", i, f"{i / 100},1.5,{i}") for i in range(N_LINES)] * 2
    spark.createDataFrame(rows, "line_id BIGINT, source STRING, line_no BIGINT, value STRING") \
        .write.parquet(f"{tmp_path}/dem_lines.parquet")
    return str(tmp_path)


def check_spread(df, n_rows):
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 20 and sum(sizes) == n_rows and max(sizes) < n_rows / 5


def test_clean_points(spark, lines):
    check_spread(profiling.clean_points(spark, lines), N_LINES)


def test_drop_malformed(spark, lines):
    check_spread(profiling.drop_malformed(spark, lines), N_LINES)


def test_filter_valid(spark, lines):
    check_spread(profiling.filter_valid(spark, lines), N_LINES)


def test_void_report(spark, lines):
    report = cleaning.void_report(spark.read.parquet(f"{lines}/dem_lines.parquet"))
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
    assert {tuple(row) for row in report.collect()} == {(f"file{i}", 0, 0, 0, 0) for i in range(3)}


@pytest.fixture(scope="module")
def million_lines(spark, tmp_path_factory):
    """A folder with a table of a million lines, more than one task should hold."""
    folder = tmp_path_factory.mktemp("million")
    spark.range(1_000_000).selectExpr("id line_id", "'file' source", "id line_no", "'1.5,2.5,10' value") \
        .write.parquet(f"{folder}/dem_lines.parquet")
    return str(folder)


def test_drop_malformed_deals_a_million_lines(spark, million_lines):
    assert "REPARTITION_BY_NUM" in profiling.drop_malformed(spark, million_lines)._jdf.queryExecution().toString()


def test_filter_valid_deals_a_million_lines(spark, million_lines):
    assert "REPARTITION_BY_NUM" in profiling.filter_valid(spark, million_lines)._jdf.queryExecution().toString()


def test_void_report_deals_a_million_lines(spark, million_lines):
    assert "REPARTITION_BY_NUM" in profiling.void_report(spark, million_lines)._jdf.queryExecution().toString()


def test_conflicting_cells(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_ROWS", 20)
    placed = spark.createDataFrame([(0, 0, i, 0, e) for i in range(200) for e in (5, 7)], "tile_lat INT, tile_lng INT, off_lat INT, off_lng INT, elev INT")
    found = tiles.conflicting_cells(placed, 400)
    check_spread(found, 200)
    assert {tuple(row)[4:] for row in found.collect()} == {(2, 5, 7)}


def test_viewer_sketches_stay_small(spark):
    """A tile that few sessions ask for must not cost a full sketch in every task."""
    requests = spark.range(1000).selectExpr("cast(id as int) * 250 tile_lat", "0 tile_lng", "id viewport_id")
    found = lookup.approx_distinct_viewers_per_tile(requests)
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row)[2:] for row in found.collect()} == {(1, 1)}
