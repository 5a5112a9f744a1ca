"""The nearest vectors by cosine, found by comparing every query with every vector.

Queries and vectors are dealt into blocks, and every pair of blocks is a unit of work of its own: one
matrix product in double precision, of which each query keeps its nearest. The nearest of all blocks are
the result, so no neighbour is missed at any size. Work grows with the number of queries times the
number of vectors; graphs and hash cells do less, but miss more neighbours the larger the table is.

Equal vectors are compared once, and all count in results. Vectors are compared with others of their own
length; those that are null, zero, or hold null or non-finite components take no part. With fewer vectors
than asked for, all others are returned; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import whole_groups
from tessera.llm.lattice import by_length, unit_vectors
from tessera.session import work_folder

# The most that the vectors of a block take; a task holds two blocks.
BLOCK_BYTES = 16 << 20
# Small tables are dealt into this many blocks too, so that several tasks share the work.
LEAST_BLOCKS = 32
# Scores held at a time.
SCORES = 1 << 22


def _nearest(rows: DataFrame, key: str, n: int, *order) -> DataFrame:
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("nth") <= n).drop("nth")


def best_columns(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` highest scores of every row; of equal scores the first columns count."""
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n]
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < n], column[nth < n]


def nearest_nodes(nodes: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """(query, near, score): the ``n`` nearest of ``nodes`` for each of ``queries``, both (node, unit) rows."""
    total, width = nodes.agg(F.count(F.lit(1)), F.max(F.length("unit"))).first()
    size = max(1, BLOCK_BYTES // (width or 1))
    near_blocks, query_blocks = max(LEAST_BLOCKS, -(-total // size)), max(1, -(-queries.count() // size))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("node", "unit", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias(own), F.lit(own == "a").alias("asks")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, ("a", "b")):
            for lo, hi in zip(cuts, cuts[1:]):
                part = batch.slice(lo, hi - lo)
                asking, others = part.filter(part.column("asks")), part.filter(pc.invert(part.column("asks")))
                candidates = {y.shape[1]: (near, y) for near, y in by_length(others)}
                for query, x in by_length(asking):
                    if x.shape[1] not in candidates:
                        continue
                    near, y = candidates[x.shape[1]]
                    step = max(1, SCORES // len(y))
                    for start in range(0, len(x), step):
                        scores = x[start:start + step] @ y.T
                        row, column = best_columns(scores, n)
                        yield pa.RecordBatch.from_arrays(
                            [query.column("node").take(pa.array(row + start)), near.column("node").take(pa.array(column)),
                             pa.array(scores[row, column])], ["query", "near", "score"])

    pairs = dealt(queries, "a", query_blocks, "b", near_blocks).unionByName(dealt(nodes, "b", near_blocks, "a", query_blocks))
    found = pairs.repartition("a", "b").sortWithinPartitions("a", "b", "node").mapInArrow(compare, "query long, near long, score double")
    return _nearest(found, "query", n, F.desc("score"), "near")


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every row for which ``is_query`` holds."""
    spark = vectors.sparkSession
    path = work_folder(spark, "neighbours")
    unit_vectors(vectors).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    # The first k + 1 ids of equal vectors are all that a result can hold of them.
    _nearest(units, "unit", k + 1, "vec_id").groupBy("unit").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")) \
        .select(F.col("ids")[0].alias("node"), "unit", "ids").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    units.where(is_query).join(nodes, "unit").select("vec_id", "node", "unit").write.parquet(f"{path}/asked")
    asked = spark.read.parquet(f"{path}/asked")
    # A query's own node is among its nearest and holds the vectors equal to it.
    found = nearest_nodes(nodes.select("node", "unit"), asked.select("node", "unit").dropDuplicates(["node"]), k + 1)
    scored = found.join(nodes.select(F.col("node").alias("near"), "ids"), "near")
    results = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(scored, "query") \
        .select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every 50th id."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
