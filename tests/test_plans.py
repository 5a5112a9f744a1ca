"""Plan shapes the jobs rely on at scale: pruned scans, single parsing, bounded shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import cleaning, lookup, store, tiles
from tessera.plans import profiling, serving, tiling
from tessera.sources.tables import dem_lines


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tile_build_reads_one_column_and_shuffles_twice(spark):
    plan = physical(tiling.pack_tiles(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<value:string>" in plan
    # Cells on the full cell key (map-side combined), then packing by tile.
    assert plan.count("Exchange hashpartitioning(tile_lat") == 2
    assert "partial_max" in plan and "partial_collect_list" in plan


def test_each_field_is_cleaned_once(spark):
    plan = physical(tiling.resolve_cells(spark, tables_dir("sf0.01")))
    assert plan.count("regexp_replace(") == 3
    assert plan.count("split(value") == 1


def test_profile_is_one_shuffle_then_a_single_row(spark):
    plan = physical(profiling.profile_dataset(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange SinglePartition" in plan


def test_filters_reach_the_scan(spark):
    lines = dem_lines(spark, tables_dir("sf0.01")).where(
        F.col("arrived_at") >= F.lit("2026-05-01 00:00:00").cast("timestamp"))
    plan = physical(tiles.resolve_cells(tiles.placed_samples(cleaning.valid_points(lines, keep=[]))))
    assert "PushedFilters: [IsNotNull(arrived_at), GreaterThanOrEqual(arrived_at" in plan
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in plan


def test_request_parsing_is_not_repeated_by_pushed_filters(spark):
    plan = physical(serving.requests_per_tile(spark, tables_dir("sf0.01")))
    # One read of each coordinate text, inside the generator that feeds every later filter.
    assert plan.count("regexp_replace(latitude") == 1
    assert plan.count("regexp_replace(longitude") == 1


def test_lookups_split_a_hot_tile(spark):
    # Made-up requests, four fifths of them in one tile; sizes are set so low that this counts as skewed.
    requests = spark.range(60_000).select(
        F.col("id").alias("request_id"), F.col("id").alias("viewport_id"),
        F.when(F.col("id") % 5 > 0, "43.3").otherwise((F.col("id") % 900 / 10).cast("string")).alias("latitude"),
        F.lit("1.0").alias("longitude"))
    stored = store.stored_tile_keys(spark.range(900).select(
        F.concat((F.col("id") / 10).cast("string"), F.lit(",1.0")).alias("tile_key"),
        F.expr("array(struct('1,1' as qualifier, '5' as value))").alias("cells")))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = lookup.lookup_tiles(requests, stored)
        found.collect()
        assert "skew=true" in physical(found)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
