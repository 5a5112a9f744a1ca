"""The highest inner products of whole-numbered vectors, exact, by branch and bound in ball trees.

Vectors are dealt at random into shards of bounded size, and every shard builds a ball tree: each ball has a
centre and a radius, which bound the inner product of a query with anything inside. A query visits
the balls in the order of that bound and stops at those that cannot reach its k-th score so far. It first
searches the shard it lies in, and takes the k-th score found there along to all other shards.

Components are scaled and rounded down first, so scores are whole numbers: exact, also where they pass what a
double holds; beyond 64 bits they stop at the largest or smallest long. Vectors of different lengths have no
inner product and never meet. Vectors that are null or hold null or non-finite components take no part, nor do
null ids; zero and empty vectors do. A query's own id is no candidate. With fewer candidates than asked for,
all are returned; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import whole_groups
from tessera.session import work_folder

# The most that the vectors of a shard take; a task holds a shard and as many queries.
SHARD_BYTES = 32 << 20
# Small tables are dealt into this many shards too, so that several tasks share the work.
LEAST_SHARDS = 6
LEAF = 64


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, size, v): every usable vector with its components times ``scale``, rounded down, as doubles."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(np.float64(scale) * np.array(row, np.float64)) for row in batch.column(1).to_numpy(zero_copy_only=False)]
            good = np.array([bool(np.isfinite(row).all()) for row in rows], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), pa.array([len(r) for r, g in zip(rows, good) if g], pa.int64()),
                 pa.array([r.tobytes() for r, g in zip(rows, good) if g], pa.binary())], ["vec_id", "size", "v"])

    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    return usable.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(work, "vec_id long, size long, v binary")


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products of two lists of whole-numbered vectors, exact, as 64-bit integers."""
    if float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1] < 2 ** 53:
        return (x @ y.T).astype(np.int64)
    large = [[sum(int(a) * int(b) for a, b in zip(p, q)) for q in y] for p in x]
    return np.array([[min(max(s, -2 ** 63), 2 ** 63 - 1) for s in row] for row in large], np.int64).reshape(len(x), len(y))


class BallTree:
    """Vectors in balanced nested balls; ``levels`` has each level's (first row, centre, radius), the root's first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, cuts, self.levels = np.arange(len(ids)), np.array([0, len(ids)]), []
        while True:
            sizes = np.diff(cuts)
            inside = vectors[order]
            centres = np.add.reduceat(inside, cuts[:-1]) / sizes[:, None]
            away = np.sqrt(((inside - np.repeat(centres, sizes, axis=0)) ** 2).sum(axis=1))
            self.levels.append((cuts, centres, np.maximum.reduceat(away, cuts[:-1])))
            if sizes.max() <= LEAF:
                break
            # Halve every ball across the direction of its farthest vector.
            halves = [cuts[:1]]
            for lo, hi, centre in zip(cuts[:-1], cuts[1:], centres):
                axis = inside[lo + away[lo:hi].argmax()] - centre
                middle = (hi - lo) // 2
                order[lo:hi] = order[lo:hi][np.argpartition(inside[lo:hi] @ axis, middle)]
                halves.append(np.array([lo + middle, hi]))
            cuts = np.concatenate(halves)
        self.ids, self.vectors = ids[order], vectors[order]

    def reachable(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, leaf, bound) for all leaves whose bound is not under the query's ``least``."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        query, ball = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for depth, (cuts, centres, radii) in enumerate(self.levels):
            if depth:
                query, ball = np.repeat(query, 2), np.repeat(ball * 2, 2)
                ball[1::2] += 1
            bound = np.concatenate([np.zeros(0), *(
                (queries[query[i:i + 8192]] * centres[ball[i:i + 8192]]).sum(axis=1) for i in range(0, len(query), 8192))])
            # The last term covers rounding.
            bound += lengths[query] * (radii[ball] + 1e-9 * (1 + radii[ball] + np.abs(centres).max(initial=0)))
            near = ~(bound < least[query])
            query, ball, bound = query[near], ball[near], bound[near]
        return query, ball, bound

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of each query's ``k`` highest scores here that are not under its ``least``."""
        cuts = self.levels[-1][0]
        asked, leaf, bound = self.reachable(queries, least.astype(np.float64))
        order = np.lexsort((-bound, asked))
        asked, leaf, bound = asked[order], leaf[order], bound[order]
        nth = np.arange(len(asked)) - np.searchsorted(asked, asked)
        # Only what comes before the k-th so far is kept: a higher score, or the same and a smaller id.
        least, last_id = least.copy(), np.full(len(queries), np.iinfo(np.int64).max)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        first, last = 0, 1
        while first <= nth.max(initial=-1):
            # Every query visits its next best balls; the k-th score found lets it skip more of the rest.
            now = np.flatnonzero((nth >= first) & (nth < last) & ~(bound < least[asked]))
            now = now[np.argsort(leaf[now], kind="stable")]
            found = [best]
            for part in np.split(now, np.flatnonzero(np.diff(leaf[now])) + 1):
                if len(part):
                    here, lo, hi = asked[part], cuts[leaf[part[0]]], cuts[leaf[part[0]] + 1]
                    scores = products(queries[here], self.vectors[lo:hi])
                    near, worst = self.ids[lo:hi], least[here][:, None]
                    before = (scores > worst) | ((scores == worst) & (near < last_id[here][:, None]))
                    row, column = np.nonzero(before & (near != ids[here][:, None]))
                    found.append((here[row], self.ids[lo + column], scores[row, column]))
            query, near, score = (np.concatenate(c) for c in zip(*found))
            # Complementing instead of negating also turns the smallest long round.
            order = np.lexsort((near, ~score, query))
            query, near, score = query[order], near[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            full = place == k - 1
            least[query[full]], last_id[query[full]] = score[full], near[full]
            best = tuple(c[place < k] for c in (query, near, score))
            first, last = last, 2 * last + 1
        return best


def _search(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search (size, shard, block) groups: ``shards`` rows are (vec_id, v), ``queries`` rows have a ``least`` score too."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, ("size", "shard", "block")):
            for lo, hi in zip(cuts, cuts[1:]):
                unit = batch.slice(lo, hi - lo)
                asks = unit.column("asks").to_numpy(zero_copy_only=False).astype(bool)
                if asks.all() or not asks.any():
                    continue
                ids = unit.column("vec_id").to_numpy()
                v = np.frombuffer(b"".join(unit.column("v").to_pylist()), np.float64).reshape(len(ids), -1)
                tree = BallTree(ids[~asks], v[~asks])
                queries, least = np.flatnonzero(asks), unit.column("least").to_numpy()
                for at in range(0, len(queries), 1024):
                    part = queries[at:at + 1024]
                    query, near, score = tree.search(ids[part], v[part], least[part], k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][query]), pa.array(near), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    columns = ["size", "shard", "block", "vec_id", "v", "least", "asks"]
    units = shards.withColumns({"least": F.lit(0).cast("long"), "asks": F.lit(False)}).select(*columns) \
        .unionByName(queries.withColumn("asks", F.lit(True)).select(*columns))
    return units.repartition("size", "shard", "block").sortWithinPartitions("size", "shard", "block") \
        .mapInArrow(work, "query_id long, vec_id long, score long")


def _highest(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every row for which ``is_query`` holds."""
    spark = vectors.sparkSession
    path = work_folder(spark, "ball-trees")
    whole_numbers(vectors, scale).write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    size = F.sum(F.length("v") + 8)
    total, asked = rows.agg(size).first()[0] or 0, rows.where(is_query).agg(size).first()[0] or 0
    n_shards, n_blocks = max(LEAST_SHARDS, -(-total // SHARD_BYTES)), max(1, -(-asked // SHARD_BYTES))
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    queries = shards.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)))

    # A shard holds no more queries than vectors, so one unit searches them all.
    home = _search(shards.withColumn("block", F.lit(0).cast("long")),
                   queries.withColumns({"block": F.lit(0).cast("long"), "least": F.lit(-2 ** 63)}), k)
    home.write.parquet(f"{path}/home")
    home = spark.read.parquet(f"{path}/home")
    least = home.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
    away = queries.withColumnRenamed("shard", "own").join(least.select(F.col("query_id").alias("vec_id"), "kth"), "vec_id", "left") \
        .withColumn("least", F.coalesce("kth", F.lit(-2 ** 63))) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))).where("shard <> own")
    others = shards.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    return _highest(home.unionByName(_search(others, away, k)), k).select("query_id", "rank", "vec_id", "score")


def highest_embedding_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest inner products of every 100th of the ``embeddings`` with all others, in steps of 1/1024."""
    return highest_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
