"""Versioned tables: full and partial versions, incomplete versions, no deletions."""

from __future__ import annotations

import os
import tempfile

from tessera.sources import versions
from tessera.sources.upsert import read_table, upsert_partitions

SCHEMA = "k INT, v STRING, p INT"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partial_versions_replace_only_their_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-versions-"), "t")
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, "c", 2)], SCHEMA)
    versions.write_version(first, path, ["p"], full=True)
    versions.write_version(spark.createDataFrame([(4, "d", 1)], SCHEMA), path, ["p"], full=False)
    assert rows(versions.read_current(spark, path, SCHEMA, ["p"])) == [(1, "a", 0), (3, "c", 2), (4, "d", 1)]
    # A version folder without a completed write is ignored.
    os.makedirs(os.path.join(path, "version=3", "p=0"))
    assert rows(versions.read_current(spark, path, SCHEMA, ["p"])) == [(1, "a", 0), (3, "c", 2), (4, "d", 1)]
    # A full version hides everything before it; nothing earlier is removed.
    files_before = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    versions.write_version(spark.createDataFrame([(9, "z", 5)], SCHEMA), path, ["p"], full=True)
    assert rows(versions.read_current(spark, path, SCHEMA, ["p"])) == [(9, "z", 5)]
    files_after = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    assert files_before < files_after


def test_upsert_replaces_rows_by_key(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-versions-"), "t")
    upsert_partitions(spark, path, spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], SCHEMA),
                      ["k"], ["p"])
    upsert_partitions(spark, path, spark.createDataFrame([(2, "B", 0), (5, "e", 2)], SCHEMA), ["k"], ["p"])
    assert rows(read_table(spark, path, SCHEMA, ["p"])) == [(1, "a", 0), (2, "B", 0), (3, "c", 1), (5, "e", 2)]


def test_unpartitioned_results(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-versions-"), "t")
    assert versions.read_current(spark, path, "x INT").count() == 0
    versions.write_version(spark.createDataFrame([(1,)], "x INT"), path)
    versions.write_version(spark.createDataFrame([(2,)], "x INT"), path)
    assert rows(versions.read_current(spark, path, "x INT")) == [(2,)]
