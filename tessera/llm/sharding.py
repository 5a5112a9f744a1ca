"""Assigning rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash values, and a row belongs to the first node
at or after its key's hash. A shard takes rows up to its bound; the rest go on clockwise to the
next shard with room. The bounds add up to the number of rows and differ by one at most, so
shards are equally full, while most rows stay with the owner of their arc, which adding or
removing a shard hardly changes.

Spark counts the rows of each arc; the driver sees one number per virtual node, plans which ranks
of an arc go where, and the plan, bounded by the ring's size, is joined back. Rows are ranked
within an arc by input partition, so a key that holds many rows is spread over tasks. Null keys
hash like any value, equal rows get different slots, and an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_folder

SHARDS = 24
NODES_PER_SHARD = 64


def ring(shards: int, nodes: int = NODES_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """The virtual nodes' positions, ascending, and the shard that owns each."""
    import xxhash
    placed = sorted((xxhash.xxh64_intdigest(f"shard {s} node {n}") - (1 << 63), s)
                    for s in range(shards) for n in range(nodes))
    return np.array([p for p, _ in placed], np.int64), np.array([s for _, s in placed], np.int64)


def plan_arcs(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share each arc's rows out: (arc, from rank, to rank, shard, first slot), ranks from 0, ends exclusive."""
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    plan = []

    def place(arc: int, rank: int, shard: int) -> int:
        n = min(int(counts[arc]) - rank, room[shard])
        if n:
            plan.append((arc, rank, rank + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return rank + n

    kept = [place(arc, 0, int(owners[arc])) for arc in range(len(counts))]
    for arc, rank in enumerate(kept):
        node = arc
        while rank < counts[arc]:
            node = (node + 1) % len(counts)
            rank = place(arc, rank, int(owners[node]))
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most. Columns of ``rows`` may not be called ``arc``,
    ``task``, ``rank``, ``shard`` or ``slot``.
    """
    spark = rows.sparkSession
    positions, owners = ring(shards)

    def add_arc(batches):
        for batch in batches:
            at = np.searchsorted(positions, batch.column("arc").to_numpy()) % len(positions)
            yield batch.set_column(batch.num_columns - 1, "arc", pa.array(at, pa.int64()))

    placed = rows.withColumn("arc", F.xxhash64(key))
    path = work_folder(spark, "ring")
    placed.mapInArrow(add_arc, placed.schema).withColumn("task", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    counts = placed.groupBy("arc", "task").agg(F.count(F.lit(1)).alias("n"))
    totals = np.zeros(len(positions), np.int64)
    for arc, n in counts.groupBy("arc").agg(F.sum("n")).collect():
        totals[arc] = n
    before = counts.select("arc", "task", (F.sum("n").over(
        Window.partitionBy("arc").orderBy("task")) - F.col("n")).alias("before"))
    plan = spark.createDataFrame(plan_arcs(totals, owners, shards),
                                 "arc long, from_rank long, to_rank long, shard int, first_slot long")
    in_task = Window.partitionBy("arc", "task").orderBy(*rows.columns)
    ranked = placed.withColumn("rank", F.row_number().over(in_task) - 1) \
        .join(before, ["arc", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    here = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    return ranked.join(F.broadcast(plan), "arc").where(here).select(
        *rows.columns, "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Put the whole ``documents`` table into 24 shards of equally many rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
