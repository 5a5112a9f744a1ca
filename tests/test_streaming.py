"""Continuous jobs: results after all input equal the batch jobs, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from tessera.plans import serving, sql
from tessera.sources import lines as lines_table
from tessera.sources import tile_table
from tessera.sources.tables import dem_lines, map_requests, pan_moves, viewports
from tessera.streaming import jobs


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tessera-stream-")


def drop_files(df, folder: str, order: str, parts: int, first: int, last: int) -> None:
    """Write parts first..last-1 of ``df`` cut by ``order`` into ``folder`` as separate files."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(first, last):
        ranked.where(F.col("_part") == p + 1).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def forget_last_commit(checkpoint: str) -> None:
    """Remove the newest batch commit so a restart replays that batch against the same sink."""
    commits = os.path.join(checkpoint, "commits")
    newest = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (newest, f".{newest}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def leave_last_batch_unfinished(table: str) -> None:
    """Make the newest batch of a table look like a write that was stopped after its files were in place."""
    newest = max((f for f in os.listdir(table) if f.startswith("batch=")), key=lambda f: int(f[6:]))
    os.remove(os.path.join(table, newest, "_SUCCESS"))


def test_ingest_and_tiles_survive_restart_and_replay(spark):
    folder = tables_dir("odd")
    work = scratch()
    landing, table, tiles = f"{work}/landing", f"{work}/lines", f"{work}/tiles"
    lines = dem_lines(spark, folder)
    drop_files(lines, landing, "arrived_at", 6, 0, 3)
    stream = jobs.file_stream(spark, f"{landing}/*", jobs.LINES_SCHEMA)
    run(jobs.ingest_lines(stream, table, f"{work}/ck-ingest"))
    run(jobs.build_tiles(stream, tiles, f"{work}/ck-tiles"))
    # The second half arrives after a stop; the last batch is replayed once more.
    drop_files(lines, landing, "arrived_at", 6, 3, 6)
    run(jobs.ingest_lines(stream, table, f"{work}/ck-ingest"))
    run(jobs.build_tiles(stream, tiles, f"{work}/ck-tiles"))
    forget_last_commit(f"{work}/ck-ingest")
    forget_last_commit(f"{work}/ck-tiles")
    run(jobs.ingest_lines(stream, table, f"{work}/ck-ingest"))
    run(jobs.build_tiles(stream, tiles, f"{work}/ck-tiles"))
    assert_same_rows(lines_table.read_lines(spark, table), folder, sql.INGEST_DEM_LINES)
    assert_same_rows(tile_table.read_tiles(spark, tiles), folder, sql.PACK_TILES)


def test_profile_and_reject_monitor(spark):
    folder = tables_dir("odd")
    work = scratch()
    drop_files(dem_lines(spark, folder), f"{work}/landing", "arrived_at", 4, 0, 4)
    stream = jobs.file_stream(spark, f"{work}/landing/*", jobs.LINES_SCHEMA)
    run(jobs.profile(stream, f"{work}/profile", f"{work}/ck-p", f"{work}/profile-store"))
    # Replaying the last batch must not count its samples twice.
    forget_last_commit(f"{work}/ck-p")
    run(jobs.profile(stream, f"{work}/profile", f"{work}/ck-p", f"{work}/profile-store"))
    run(jobs.reject_monitor(stream, f"{work}/rejects", f"{work}/ck-r", f"{work}/reject-store"))
    forget_last_commit(f"{work}/ck-r")
    run(jobs.reject_monitor(stream, f"{work}/rejects", f"{work}/ck-r", f"{work}/reject-store"))
    assert_same_rows(jobs.read_result(spark, f"{work}/profile", jobs.PROFILE_SCHEMA), folder, sql.PROFILE_DATASET)
    assert_same_rows(jobs.read_result(spark, f"{work}/rejects", jobs.REJECT_SUMMARY_SCHEMA), folder,
                     sql.REJECT_SUMMARY_BY_SOURCE)


def test_request_streams_count_late_rows(spark):
    folder = tables_dir("odd")
    work = scratch()
    # Deliver the log in reverse time order: every row after the first file is late.
    drop_files(map_requests(spark, folder), f"{work}/landing", F.col("requested_at").desc(), 4, 0, 4)
    stream = jobs.file_stream(spark, f"{work}/landing/*", jobs.REQUESTS_SCHEMA)
    keys = serving.stored_keys(spark, folder)
    for _ in range(2):
        run(jobs.requests_per_tile_hourly(stream, f"{work}/hourly", f"{work}/ck-h", f"{work}/store"))
        run(jobs.lookup_requests(stream, keys, f"{work}/lookups", f"{work}/ck-l"))
        # The second pass replays the last batch of each job.
        forget_last_commit(f"{work}/ck-h")
        forget_last_commit(f"{work}/ck-l")
        leave_last_batch_unfinished(f"{work}/hourly")
    assert_same_rows(jobs.read_hourly(spark, f"{work}/hourly"), folder, sql.REQUESTS_PER_TILE_HOURLY)
    assert_same_rows(jobs.read_lookups(spark, f"{work}/lookups"), folder, sql.LOOKUP_TILES)


def test_pan_stream_corrects_late_moves(spark):
    folder = tables_dir("odd")
    work = scratch()
    moves = pan_moves(spark, folder)
    # Moves arrive in storage order, which is not seq order; the last quarter arrives after a stop.
    drop_files(moves, f"{work}/landing", "received_at", 4, 0, 3)
    stream = jobs.file_stream(spark, f"{work}/landing/*", jobs.MOVES_SCHEMA)
    args = (viewports(spark, folder), f"{work}/pans", f"{work}/log", f"{work}/ck")
    run(jobs.pan_requests(stream, *args))
    drop_files(moves, f"{work}/landing", "received_at", 4, 3, 4)
    run(jobs.pan_requests(stream, *args))
    forget_last_commit(f"{work}/ck")
    run(jobs.pan_requests(stream, *args))
    result = jobs.read_pans(spark, f"{work}/pans")
    assert_same_rows(result, folder, sql.PAN_REQUESTS)
    assert spark_rows(result)


def test_request_quarantine_stream(spark):
    folder = tables_dir("odd")
    work = scratch()
    drop_files(map_requests(spark, folder), f"{work}/landing", "requested_at", 3, 0, 3)
    stream = jobs.file_stream(spark, f"{work}/landing/*", jobs.REQUESTS_SCHEMA)
    run(jobs.quarantine_requests(stream, f"{work}/quarantine", f"{work}/ck"))
    forget_last_commit(f"{work}/ck")
    run(jobs.quarantine_requests(stream, f"{work}/quarantine", f"{work}/ck"))
    assert_same_rows(jobs.read_quarantine(spark, f"{work}/quarantine"), folder, sql.INVALID_REQUESTS)
