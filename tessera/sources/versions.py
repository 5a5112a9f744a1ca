"""Versioned tables: replacing data by writing new versions, never by deleting files.

A table at ``path`` is a set of version folders ``path/version=<n>``, each
written once by one Spark job (its ``_SUCCESS`` file marks it complete). A
*full* version (marked by an empty ``_FULL`` file) replaces everything before
it; a *partial* version replaces only the partitions it contains. Readers see,
for every partition, its copy in the newest complete version at or after the
newest full version. So a refresh or an incremental update is a new version,
a failed write is an incomplete version that readers skip, and rerunning the
job writes the next version: no job removes a file of a table that it was
given, and old versions stay on disk until the owner of the storage expires
them. Only a table that a run made itself (:class:`RunTable`) drops them.

Finding the current partitions is a listing of directory names on the driver,
bounded by the number of partitions (one-degree blocks, days, buckets), not
by the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.session import work_folder
from tessera.sources.paths import path_exists

VERSION = "version"
FULL_MARKER = "_FULL"
_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, relative names joined by '/', in one file-system call."""
    fs, hadoop_path = _fs(spark, pattern)
    found = fs.globStatus(hadoop_path)
    return [] if found is None else [str(status.getPath().toUri().getPath()) for status in found]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def _version_of(found: str) -> int | None:
    for part in found.split("/"):
        match = _VERSION_DIR.match(part)
        if match:
            return int(match.group(1))
    return None


def versions(spark: SparkSession, path: str) -> list[tuple[int, bool, bool]]:
    """(number, complete, full) of every version folder, oldest first."""
    if not _exists(spark, path):
        return []
    numbers = {_version_of(p) for p in _glob(spark, f"{path}/{VERSION}=*")} - {None}
    done = {_version_of(p) for p in _glob(spark, f"{path}/{VERSION}=*/_SUCCESS")}
    full = {_version_of(p) for p in _glob(spark, f"{path}/{VERSION}=*/{FULL_MARKER}")}
    return sorted((v, v in done, v in full) for v in numbers)


def write_version(df: DataFrame, path: str, partition_cols: list[str] | None = None, full: bool = True) -> int:
    """Write ``df`` as the next version of the table at ``path``; return its number."""
    spark = df.sparkSession
    number = max((v for v, _, _ in versions(spark, path)), default=0) + 1
    folder = f"{path}/{VERSION}={number}"
    mode = "errorifexists"
    if full:
        # Mark the version full before writing it: a version only counts once
        # its write completes, so it can never be mistaken for a partial one.
        fs, marker = _fs(spark, f"{folder}/{FULL_MARKER}")
        fs.create(marker, False).close()
        mode = "append"
    writer = df.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(folder)
    return number


def live_versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions from the newest full one on, oldest first."""
    complete = [(v, full) for v, done, full in versions(spark, path) if done]
    base = max((v for v, full in complete if full), default=0)
    return [v for v, _ in complete if v >= base]


def current_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Folders holding the current data: per partition (``depth`` levels) the newest complete copy."""
    live = live_versions(spark, path)
    if not live:
        return []
    if depth == 0:
        return [f"{path}/{VERSION}={live[-1]}"]
    newest: dict[tuple[str, ...], int] = {}
    for found in _glob(spark, f"{path}/{VERSION}=*/" + "/".join(["*=*"] * depth)):
        parts = found.rstrip("/").split("/")
        v = _version_of("/".join(parts[-depth - 1:-depth]))
        if v in live:
            key = tuple(parts[-depth:])
            newest[key] = max(v, newest.get(key, v))
    root = path.rstrip("/")
    return [f"{root}/{VERSION}={v}/" + "/".join(key) for key, v in sorted(newest.items())]


def read_current(spark: SparkSession, path: str, schema, partition_cols: list[str] | None = None) -> DataFrame:
    """The table's current rows (with its partition columns), in the given schema."""
    schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    folders = current_folders(spark, path, len(partition_cols or []))
    if not folders:
        return spark.createDataFrame([], schema)
    if not partition_cols:
        return spark.read.schema(schema).parquet(*folders)
    # Partition values (and the version) come from the folder names under ``path``.
    with_version = StructType([*schema.fields, StructField(VERSION, IntegerType())])
    return spark.read.schema(with_version).option("basePath", path).parquet(*folders).select(*schema.names)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table has at least one complete version."""
    return path_exists(spark, path) and any(done for _, done, _ in versions(spark, path))


class RunTable:
    """A versioned table that this run makes, in a folder of its own.

    As the run made all of its versions, it may also remove those that a newer full version replaces.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_folder(spark, name)

    def drop_superseded(self) -> None:
        """Remove every version older than the newest complete full one, which readers ignore already.

        A stop part way leaves the table readable, and calling again removes the rest.
        """
        base = min(live_versions(self.spark, self.path), default=0)
        for number, _, _ in versions(self.spark, self.path):
            if number < base:
                fs, folder = _fs(self.spark, f"{self.path}/{VERSION}={number}")
                fs.delete(folder, True)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``table/batch=<id>``, once.

    A batch folder that is already complete is left as it is (a replayed
    batch carries the same rows). A folder left by a failed attempt may hold
    some committed files, so ``df`` must lack the rows already in it.
    """
    spark = df.sparkSession
    folder = f"{table}/batch={batch_id}"
    if _exists(spark, f"{folder}/_SUCCESS"):
        return
    writer = df.write.mode("append" if _exists(spark, folder) else "errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(folder)
