"""Continuous versions of the batch jobs, as Structured Streaming queries.

Every job takes a streaming DataFrame (any source: a landing folder of files,
a message bus), writes its result table under a destination folder, keeps
its progress in a checkpoint folder, and returns the started query.

Exactly-once results survive restarts and lost executors because every sink
is idempotent per micro-batch: each batch's new rows go to a folder named
after the batch id and written once, counts are kept per batch and added up
when read, and replaced partitions or results are new versions of a versioned
table (see :mod:`tessera.sources.versions`). A micro-batch replayed after a failure
therefore leaves the same table, and no file is ever removed.

No job keeps streaming state. Repeated rows (loader copies, twice-logged
requests, redelivered moves) are exact copies, so each job de-duplicates
against its own stored table, reading only the arrival or request days,
one-degree blocks or session buckets a batch reaches. That also means no
watermark ever drops a late row: a late copy is still recognised and a
late original still counts, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.grid import truncating_div, whole_degrees
from tessera.functions.numbers import read_trimmed_request_number, trim_space
from tessera.functions.time import utc_day, utc_hour
from tessera.operators import cleaning, lookup, samples, tiles, viewport
from tessera.operators.copies import dealt, drop_copies
from tessera.session import stored_once
from tessera.sources import lines as lines_table
from tessera.sources import tile_table
from tessera.sources import versions
from tessera.sources.paths import path_exists
from tessera.sources.upsert import read_table, upsert_partitions

LINES_SCHEMA = "line_id BIGINT, source STRING, line_no BIGINT, arrived_at TIMESTAMP, value STRING"
MOVES_SCHEMA = ("move_id BIGINT, viewport_id BIGINT, seq BIGINT, moved_at TIMESTAMP, received_at TIMESTAMP, "
                "direction STRING")
REQUESTS_SCHEMA = ("request_id BIGINT, viewport_id BIGINT, requested_at TIMESTAMP, latitude STRING, "
                   "longitude STRING")


def file_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files dropped into ``path``, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


# Default trigger: process everything available, then stop (a scheduled run).
# Pass e.g. {"processingTime": "1 minute"} to keep a job running.
RUN_ONCE = {"availableNow": True}


def _start(df: DataFrame, handler, checkpoint: str, mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    return df.writeStream.outputMode(mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or RUN_ONCE)).start()


def ingest_lines(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving lines to the lines table, each line_id once, batch by batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines_table.ingest_lines(batch.sparkSession, batch, table)
    return _start(lines, handle, checkpoint, trigger=trigger)


def append_unseen(spark: SparkSession, rows: DataFrame, table: str, ids: list[str], part: str,
                  batch_id: int, reached: DataFrame | None = None) -> DataFrame:
    """Append the rows whose ids ``table`` does not hold yet; return the batch's new rows as stored.

    Repeated rows are exact copies, so a copy lies in the same ``part``
    (day, block or bucket) as its original: only the reached partitions of
    earlier batches are read. The batch's rows go to their own
    ``batch=<id>`` folder, written once, so a replayed batch adds nothing;
    what a failed attempt left in that folder counts as stored. ``reached``
    has the ``part`` of every row, where that is cheaper to tell than the rows.
    """
    fresh = rows
    if path_exists(spark, table):
        parts = (rows if reached is None else reached).select(part).distinct()
        earlier = _reached(spark, table, parts, part, rows.schema).select(*ids)
        fresh = rows.join(earlier, ids, "left_anti")
    # Each part is gathered before it is written, or every task would write a file for every part.
    versions.write_batch(fresh.hint("rebalance", part), table, batch_id, [part])
    return spark.read.schema(rows.schema).parquet(f"{table}/batch={batch_id}")


def _reached(spark: SparkSession, table: str, reached: DataFrame, part: str, schema: StructType) -> DataFrame:
    # The schema is given because a table whose batches had no rows yet holds no file to take it from. The keys of
    # the parts reached go to every task, so other parts are never read.
    return spark.read.schema(schema).parquet(table).join(F.broadcast(reached), part, "left_semi").select(*schema.names)


def append_counts(spark: SparkSession, counts: DataFrame, table: str, batch_id: int) -> None:
    """Store the counts of one batch's new rows, once; a table's counts are the sums over its batches.

    The same new rows give the same counts, so those that a failed attempt left behind are not written again.
    """
    folder = f"{table}/batch={batch_id}"
    if path_exists(spark, folder):
        counts = counts.subtract(spark.read.schema(counts.schema).parquet(folder))
    versions.write_batch(counts, table, batch_id)


SAMPLE_KEYS = ["lat_px", "lng_px", "elevation"]
PROFILE_SCHEMA = "lat_min INT, lat_max INT, lng_min INT, lng_max INT, elev_min INT, elev_max INT, n_records BIGINT"


def profile(lines: DataFrame, out: str, checkpoint: str, store: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the one-row dataset profile current; a sample seen before is never counted again.

    The distinct samples seen so far are kept under ``store``, partitioned
    by one-degree block (export files cover compact areas, so a batch reaches
    few blocks). New samples are those not stored there yet; each batch adds
    one row with their bounds and number, and the profile is made from those
    rows and written as a new version of ``out``.
    """
    samples_path, stats_path = f"{store}/samples", f"{store}/batch_stats"
    block = (truncating_div(F.col("lat_px"), tile_table.BLOCK_PIXELS).cast("bigint") * 100000
             + truncating_div(F.col("lng_px"), tile_table.BLOCK_PIXELS))
    bounds = [(name, which) for name in ("lat", "lng", "elev") for which in ("min", "max")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapped = samples.snap_to_grid(cleaning.valid_points(batch.select("value"), keep=[]))
        rows = dealt(snapped.select(*SAMPLE_KEYS), batch.count(), *SAMPLE_KEYS).distinct().withColumn("block", block)
        # Both the blocks reached and the new samples come from these rows, so lines are read once.
        rows = stored_once(rows, "batch-samples")
        new = append_unseen(spark, rows, samples_path, SAMPLE_KEYS, "block", batch_id)
        values = {"lat": F.col("lat_px"), "lng": F.col("lng_px"), "elev": F.col("elevation").cast("int")}
        stats = new.agg(*[getattr(F, which)(values[name]).alias(f"{name}_{which}") for name, which in bounds],
                        F.count(F.lit(1)).alias("n_records"))
        append_counts(spark, stats, stats_path, batch_id)
        totals = spark.read.schema(PROFILE_SCHEMA).parquet(stats_path).agg(
            *[getattr(F, which)(f"{name}_{which}").alias(f"{name}_{which}") for name, which in bounds],
            F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"))
        row = totals.select(
            *[whole_degrees(F.col(c)).alias(c) for c in ("lat_min", "lat_max", "lng_min", "lng_max")],
            "elev_min", "elev_max", "n_records")
        versions.write_version(row.coalesce(1), out, full=True)
    return _start(lines, handle, checkpoint, trigger=trigger)


def build_tiles(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the tile table: each batch's cells are folded into the blocks they reach.

    A cell keeps the maximum of everything seen, and a maximum can be taken
    batch by batch, so each micro-batch resolves its own lines to cells and
    merges them into the table. Replaying a batch merges the same cells
    again and changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The update uses the new cells several times, so they are computed once.
        cells = stored_once(tiles.resolve_cells(tiles.placed_samples(
            cleaning.valid_points(batch.select("value"), keep=[]))), "new-cells")
        tile_table.update_tiles(batch.sparkSession, table, cells)
    return _start(lines, handle, checkpoint, trigger=trigger)


REJECT_COUNTS = ("n_lines", "n_valid", "n_null_line", "n_too_few_fields", "n_unreadable", "n_out_of_range")
REJECT_SUMMARY_SCHEMA = "source STRING, " + ", ".join(f"{c} BIGINT" for c in REJECT_COUNTS)


def reject_monitor(lines: DataFrame, out: str, checkpoint: str, store: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep per-source line and rejection counts current; a loader copy is never counted twice.

    Tagged lines are kept under ``store`` by arrival day. Each batch adds the
    counts of its new lines per source, and the result is the sum over all
    batches, written as a new version of ``out``.
    """
    seen, per_batch = f"{store}/lines", f"{store}/counts"
    reason = F.col("reason")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = cleaning.with_reject_reason(batch.select("line_id", "source", "arrived_at", "value"),
                                             ["line_id", "source", "arrived_at"])
        day = utc_day(F.col("arrived_at")).alias("day")
        rows = dealt(tagged.select("line_id", "source", "reason", day), batch.count(), "line_id").distinct()
        new = append_unseen(spark, rows, seen, ["line_id"], "day", batch_id, batch.select(day))
        counts = new.groupBy("source").agg(
            F.count(F.lit(1)).alias("n_lines"),
            count_if(reason.isNull()).alias("n_valid"),
            count_if(reason == "null_line").alias("n_null_line"),
            count_if(reason == "too_few_fields").alias("n_too_few_fields"),
            count_if(reason.startswith("unreadable_")).alias("n_unreadable"),
            count_if(reason.endswith("_out_of_range")).alias("n_out_of_range"))
        append_counts(spark, counts, per_batch, batch_id)
        totals = spark.read.schema(REJECT_SUMMARY_SCHEMA).parquet(per_batch).groupBy("source").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in REJECT_COUNTS])
        versions.write_version(totals, out, full=True)
    return _start(lines, handle, checkpoint, trigger=trigger)


def _located_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    texts = requests.select("request_id", "viewport_id", "requested_at", *keep,
                            trim_space(F.col("latitude")).alias("_lat_text"),
                            trim_space(F.col("longitude")).alias("_lng_text"))
    coords = F.struct(read_trimmed_request_number(F.col("_lat_text")).alias("lat"),
                      read_trimmed_request_number(F.col("_lng_text")).alias("lng"))
    parsed = texts.select("request_id", "viewport_id", "requested_at", *keep, F.inline(F.array(coords)))
    return parsed.withColumns(lookup.locate(F.col("lat"), F.col("lng"))) \
        .withColumn("day", utc_day(F.col("requested_at")))


LOOKUP_SCHEMA = ("request_id BIGINT, viewport_id BIGINT, lat DOUBLE, lng DOUBLE, lat_px INT, lng_px INT, "
                 "tile_lat INT, tile_lng INT, found BOOLEAN")


def lookup_requests(requests: DataFrame, stored_keys: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Resolve each arriving request against the (static) store; a repeated request adds nothing.

    The output, in batch and request-day folders, is its own record of the
    requests already resolved; read it with :func:`read_lookups`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        located = lookup.mark_found(_located_requests(batch), stored_keys)
        rows = drop_copies(located.select(*lookup.LOOKUP_COLUMNS, "day"))
        append_unseen(batch.sparkSession, rows, out, ["request_id"], "day", batch_id)
    return _start(requests, handle, checkpoint, trigger=trigger)


def read_lookups(spark: SparkSession, out: str) -> DataFrame:
    """The resolved requests written by :func:`lookup_requests`."""
    return spark.read.schema(LOOKUP_SCHEMA).parquet(out).select(*lookup.LOOKUP_COLUMNS)


QUARANTINE_SCHEMA = ("request_id BIGINT, viewport_id BIGINT, requested_at TIMESTAMP, latitude STRING, "
                     "longitude STRING, reason STRING")


def quarantine_requests(requests: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Quarantine arriving requests whose coordinate cannot be read or lies off the globe.

    Each such request is stored once with its reason, in batch and
    request-day folders (read them with :func:`read_quarantine`).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        located = _located_requests(batch, keep=("latitude", "longitude"))
        rows = drop_copies(lookup.invalid_requests(located).withColumn("day", utc_day(F.col("requested_at"))))
        append_unseen(batch.sparkSession, rows, out, ["request_id"], "day", batch_id)
    return _start(requests, handle, checkpoint, trigger=trigger)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined requests written by :func:`quarantine_requests`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out).drop("batch", "day")


HOURLY_SCHEMA = "tile_lat INT, tile_lng INT, hour TIMESTAMP, n_requests BIGINT"


def requests_per_tile_hourly(requests: DataFrame, out: str, checkpoint: str, store: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Count requests per tile and UTC hour; late rows update their own hour's count.

    Located requests are kept under ``store`` by request day. Each batch adds
    the counts of its new requests to ``out``; :func:`read_hourly` adds them up.
    """
    seen = f"{store}/requests"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        located = _located_requests(batch).where(F.col("tile_lat").isNotNull() & F.col("tile_lng").isNotNull())
        rows = located.select("request_id", "tile_lat", "tile_lng",
                              utc_hour(F.col("requested_at")).alias("hour"), "day").distinct()
        new = append_unseen(spark, rows, seen, ["request_id"], "day", batch_id)
        counts = new.groupBy("tile_lat", "tile_lng", "hour").agg(F.count(F.lit(1)).alias("n_requests"))
        append_counts(spark, counts, out, batch_id)
    return _start(requests, handle, checkpoint, trigger=trigger)


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The hourly request counts written by :func:`requests_per_tile_hourly`."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(out).groupBy("tile_lat", "tile_lng", "hour").agg(
        F.sum("n_requests").alias("n_requests"))


# Buckets of the pan-request result, by session: a micro-batch rewrites only
# the buckets of the sessions it touches.
PAN_BUCKETS = 256
PAN_SCHEMA = ("viewport_id BIGINT, move_id BIGINT, seq BIGINT, slot_row INT, slot_col INT, lat DOUBLE, "
              "lng DOUBLE, bucket INT")


def pan_requests(moves: DataFrame, viewports: DataFrame, out: str, move_log: str, checkpoint: str,
                 buckets: int = PAN_BUCKETS, trigger: dict | None = None) -> StreamingQuery:
    """Turn arriving pans into exposed edge slots, re-placing later moves when a move arrives late.

    Cleaned moves are appended to a move log (each move_id once). For the
    sessions a batch touches, the edge slots are recomputed from the log in
    ``seq`` order, so a late move shifts every later move of its session;
    other sessions are not placed again. The result is stored in session
    buckets and only touched buckets are rewritten (read it with
    :func:`read_pans`).
    """
    bucket = F.pmod(F.xxhash64("viewport_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = viewport.clean_moves(batch).withColumn("bucket", bucket)
        new = append_unseen(spark, cleaned, move_log, ["move_id"], "bucket", batch_id)
        log = _reached(spark, move_log, new.select("bucket").distinct(), "bucket", cleaned.schema) \
            .join(new.select("viewport_id").distinct(), "viewport_id", "left_semi")
        # The update uses the slots several times, so they are placed once.
        slots = stored_once(viewport.pan_requests(viewports, log.drop("bucket")).withColumn("bucket", bucket), "new-pans")
        upsert_partitions(spark, out, slots, ["move_id", "slot_row", "slot_col"], ["bucket"])
    return _start(moves, handle, checkpoint, trigger=trigger)


def read_pans(spark: SparkSession, out: str) -> DataFrame:
    """The exposed pan slots written by :func:`pan_requests`."""
    return read_table(spark, out, PAN_SCHEMA, ["bucket"]).drop("bucket")


def read_result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest version of a whole-result table (the profile row, the per-source counts)."""
    return versions.read_current(spark, out, schema)
