"""Replacing rows by key in a versioned, partitioned table.

Used by the continuous jobs, whose micro-batches change a few keys of a
result table. Only the partitions holding changed keys are read; their new
content is written as a partial version (see :mod:`tessera.sources.versions`),
so nothing is deleted and readers see the newest copy of every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import versions


def _gathered(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    # Otherwise every task writes a file for every partition. Large partitions are still split over several tasks.
    return rows.hint("rebalance", *partition_cols)


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                      partition_cols: list[str]) -> None:
    """Replace the rows of ``updates`` (by ``keys``) in the table at ``path``, adding new ones."""
    columns = updates.columns
    if versions.table_exists(spark, path):
        # A batch reaches few partitions, and only their keys are sent to every task, so the rest is never read.
        touched = F.broadcast(updates.select(*partition_cols).distinct())
        current = versions.read_current(spark, path, updates.schema, partition_cols) \
            .join(touched, partition_cols, "left_semi")
        kept = current.join(updates.select(*keys), keys, "left_anti").select(*columns)
        versions.write_version(_gathered(kept.unionByName(updates.select(*columns)), partition_cols), path, partition_cols,
                               full=False)
    else:
        versions.write_version(_gathered(updates, partition_cols), path, partition_cols, full=True)


def compact(spark: SparkSession, path: str, schema, partition_cols: list[str]) -> None:
    """Fold the table's partial versions into one full version, so that reads list fewer folders."""
    versions.write_version(read_table(spark, path, schema, partition_cols), path, partition_cols, full=True)


def read_table(spark: SparkSession, path: str, schema, partition_cols: list[str]) -> DataFrame:
    """The current rows of a table written by :func:`upsert_partitions`."""
    return versions.read_current(spark, path, schema, partition_cols)
