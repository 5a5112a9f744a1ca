"""Raw elevation lines: reading export files and keeping the lines table.

Export files are plain text, one record per line, read with a fixed
one-column schema (no header handling, no inference). A line ends at a line
feed, a carriage return or both together, which are not part of its text.

The lines table is Parquet partitioned by UTC arrival day. Appending is
idempotent: rows whose line_id the table already holds are skipped, and the
check reads only the arrival days the incoming rows cover, so a rerun after
a stop (or a resent batch) stores each line exactly once without rescanning
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators.copies import dealt
from tessera.session import shared_folder
from tessera.sources.paths import path_exists

LINE_COLUMNS = ["line_id", "source", "line_no", "arrived_at", "value"]
LINES_TABLE_SCHEMA = "line_id BIGINT, source STRING, line_no BIGINT, arrived_at TIMESTAMP, value STRING, " \
                     "arrival_day DATE"


def scan_lines(spark: SparkSession, paths: list[str] | str, by_folder: bool = False) -> DataFrame:
    """One row per text line of the given files: source, 1-based line_no and value.

    ``source`` is the file's path or, with ``by_folder``, what the file's folder ``source=...`` says: the
    name under which the file was exported. Such a folder holds one file.

    Line numbers are positions within each file. A file may be split over
    several tasks; each row's position within its split comes from the scan
    order, and the lines of earlier splits of the same file are added from a
    small per-split count table, so no file is ever read by a single task
    just to number its lines.
    """
    files = spark.read.schema("value STRING, source STRING") if by_folder else spark.read
    raw = files.text(paths).select(
        (F.col("source") if by_folder else F.col("_metadata.file_path")).alias("source"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value"))
    # The row ids depend on the scan's task layout; materialise once so every
    # consumer below sees the same ids.
    shared_folder(spark)
    raw = raw.checkpoint(eager=True)
    splits = raw.groupBy("source", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    earlier = Window.partitionBy("source").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(splits.select("source", "block_start", "first_row", "lines_before"),
                        ["source", "block_start"])
    return numbered.select(
        "source",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1).cast("bigint").alias("line_no"),
        "value")


def _lines_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINES_TABLE_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines table in its stored columns."""
    return _lines_table(spark, path).select(*LINE_COLUMNS)


def ingest_lines(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Append lines to the lines table at ``path``, each line_id exactly once.

    ``incoming`` has the lines table's columns; loader copies (equal
    line_id) are stored once. Rows whose line_id is already stored are
    skipped: the check is an anti-join against the table restricted to the
    arrival days present in ``incoming`` (partition pruning), so its cost
    follows the batch, not the table.
    """
    day = utc_day(F.col("arrived_at")).alias("arrival_day")
    batch = dealt(incoming.select(*LINE_COLUMNS), incoming.count(), "line_id").distinct().select("*", day)
    if path_exists(spark, path):
        days = F.broadcast(incoming.select(day).distinct())
        existing = _lines_table(spark, path).join(days, "arrival_day", "left_semi").select("line_id")
        fresh = batch.join(existing, "line_id", "left_anti")
    else:
        fresh = batch
    fresh.select(*LINE_COLUMNS, "arrival_day").write.mode("append").partitionBy("arrival_day").parquet(path)


FILE_LINES_SCHEMA = "source STRING, line_no BIGINT, value STRING"


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`ingest_files` keeps."""
    return spark.read.schema(FILE_LINES_SCHEMA).parquet(path)


def ingest_files(spark: SparkSession, files: list[str] | str, path: str, by_folder: bool = False) -> None:
    """Append the lines of text files to the table at ``path``, each line of each file exactly once.

    A line is known by its file and number, so a rerun after a stop adds only
    what is missing. The check reads these two columns of the table alone.
    """
    lines = scan_lines(spark, files, by_folder)
    if path_exists(spark, path):
        lines = lines.join(read_file_lines(spark, path).select("source", "line_no"), ["source", "line_no"], "left_anti")
    lines.select("source", "line_no", "value").write.mode("append").parquet(path)
