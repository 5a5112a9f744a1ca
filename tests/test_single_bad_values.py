"""One bad value must give its own null, miss or report row and leave all other rows alone."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tessera.functions.numbers import read_request_number
from tessera.operators import profile, store
from tessera.plans import profiling
from tessera.streaming import jobs

STORE = "tile_key string, cells array<struct<qualifier:string,value:string>>"


def test_oversized_and_broken_store_keys_are_reported(spark):
    rows = [("999999999.0,0.0", [("0,0", "1")]), ("0.025,0.0", [("1,1", "5"), ("2,2\n", "6")]), ("0.05,0.0\n", [("1,1", "5")])]
    table = spark.createDataFrame(rows, STORE)
    found = {(r.tile_key, r.qualifier, r.problem) for r in store.validate_tile_store(table).collect()}
    assert found == {("999999999.0,0.0", None, "key_invalid"), ("0.05,0.0\n", None, "key_invalid"),
                     ("0.025,0.0", "2,2\n", "qualifier_invalid")}
    assert [(r.off_lat, r.elev) for r in store.parse_tile_store(table).collect()] == [(1, 5)]


def test_unreadable_request_text_gives_null(spark):
    texts = spark.createDataFrame([("1.5 ",), ("1.5 x",), (" 2.5 ",)], "text string")
    assert [r[0] for r in texts.select(read_request_number(F.col("text"))).collect()][1:] == [None, 2.5]


def test_two_store_keys_of_one_origin_count_fresh_cells_once(spark):
    fresh = spark.createDataFrame([(250, 0, 1, 1, 5)], "tile_lat int, tile_lng int, off_lat int, off_lng int, elev int")
    stored = fresh.union(fresh)
    row = store.tile_store_diff(fresh, stored).first()
    assert (row.n_fresh, row.n_stored, row.n_differ) == (1, 2, 0)


def test_approximate_profile_is_one_aggregate(spark):
    samples = spark.range(999).select(
        F.col("id").cast("int").alias("lat_px"), F.lit(1).alias("lng_px"), F.lit(1.5).alias("elevation"))
    assert profile.approx_profile(samples.union(samples)).first().n_records_est == 999


def test_quality_trend_adds_up_to_the_reject_summary(spark, odd):
    trend = profiling.source_quality_trend(spark, odd).groupBy("source").agg(
        F.sum("n_lines").alias("n"), F.sum("n_rejected").alias("bad"), F.max("reject_share").alias("share")).collect()
    summary = {r.source: (r.n_lines, r.n_lines - r.n_valid) for r in profiling.reject_summary_by_source(spark, odd).collect()}
    assert {r.source: (r.n, r.bad) for r in trend} == summary and all(0 <= r.share <= 1 for r in trend)


REQUESTS = "request_id long, viewport_id long, requested_at timestamp, latitude string, longitude string"


def requests(spark, first: int, texts: list[str]):
    rows = [(first + i, 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "request_id long, viewport_id long, latitude string").select(
        "request_id", "viewport_id", F.lit("2026-03-05 10:00:00").cast("timestamp").alias("requested_at"),
        "latitude", F.lit("1.0").alias("longitude"))


def test_quarantine_survives_batches_without_bad_requests(spark):
    work = tempfile.mkdtemp(prefix="tessera-quarantine-")
    for n, texts in enumerate((["43.0"], ["43.0", "undefined"], ["1.0"], ["NaN"])):
        requests(spark, 10 * n, texts).coalesce(1).write.parquet(f"{work}/in/part-{n}")
        stream = spark.readStream.schema(REQUESTS).parquet(f"{work}/in/*")
        jobs.quarantine_requests(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    assert sorted(r.request_id for r in jobs.read_quarantine(spark, f"{work}/out").collect()) == [11, 30]


def test_rows_of_a_half_committed_batch_are_not_stored_twice(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tessera-batch-"), "table")
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "id long, part int")
    rows.where("id = 1").write.partitionBy("part").parquet(f"{table}/batch=0")
    os.rename(f"{table}/batch=0/_SUCCESS", f"{table}/_left")
    jobs.append_unseen(spark, rows, table, ["id"], "part", 0)
    assert sorted(r.id for r in spark.read.schema("id long, part int").parquet(table).collect()) == [1, 2, 3]
