"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random onto 8-dimensional spaces and decoded to the nearest point of
the E8 lattice, the densest packing there, so close vectors mostly share a cell. A key joins three
such points; every vector goes to its own cell and to three neighbouring ones, in twelve tables.
Members of a cell are verified by cosine. Links connect vectors into components, and inside a
component all pairs are compared in blocks, which finds links that the tables missed.

Equal vectors are compared once and counted as often as they occur. Vectors link only with others of
their own length. Those that are null, zero, or hold null or non-finite components link with nothing
and stay in the result. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.groups import forest, in_blocks, labels, per_unit, telling_groups
from tessera.session import work_folder

TABLES = 12
POINTS = 3
SCALE = 0.3
BLOCK = 512


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of every row of 8 coordinates."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def neighbour_steps() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours."""
    pairs = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


def cell_keys(units: np.ndarray, seed: int = 7) -> np.ndarray:
    """One row per vector: the hashes of its own and its neighbouring cells in every table."""
    random = np.random.default_rng(seed)
    steps = neighbour_steps()
    keys = []
    for table in range(TABLES):
        size = units.shape[1]
        turn = np.linalg.qr(random.normal(size=(max(size, 8 * POINTS), 8 * POINTS)))[0][:size]
        x = units @ turn / SCALE + random.uniform(size=8 * POINTS)
        factors = random.integers(1 << 62, size=(POINTS, 8), dtype=np.int64) | 1
        own, moved = [], []
        for k in range(POINTS):
            part = x[:, 8 * k:8 * k + 8]
            point = nearest_points(part)
            near = point + steps[((part - point) @ steps.T).argmax(axis=1)]
            own.append(((2 * point).astype(np.int64) * factors[k]).sum(axis=1))
            moved.append(((2 * near).astype(np.int64) * factors[k]).sum(axis=1))
        home = np.sum(own, axis=0) + table
        keys += [home] + [home - own[k] + moved[k] for k in range(POINTS)]
    return np.stack(keys, axis=1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): every usable vector scaled to length 1, as little-endian doubles."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in same(pc.list_value_length(batch.column(1)).to_numpy()):
                part = batch.take(pa.array(at))
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), -1)
                largest = np.abs(x).max(axis=1)
                good = np.isfinite(largest) & (largest > 0)
                x = x[good] / largest[good, None]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).filter(pa.array(good)), pa.array([row.tobytes() for row in x], pa.binary())],
                    ["vec_id", "unit"])

    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                           & ~F.exists("embedding", lambda v: v.isNull()))
    return usable.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(work, "vec_id long, unit binary")


def same(values: np.ndarray) -> list[np.ndarray]:
    """The positions of every distinct value."""
    return [np.flatnonzero(values == value) for value in np.unique(values)]


def by_length(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows whose ``unit`` vectors have one length, and these vectors, for every length."""
    for at in same(pc.binary_length(rows.column("unit")).to_numpy()):
        part = rows if len(at) == rows.num_rows else rows.take(pa.array(at))
        yield part, matrix(part.column("unit"))


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def distinct_vectors(units: DataFrame) -> DataFrame:
    """(member, copies, unit): equal vectors once, under the least id."""
    return units.groupBy("unit").agg(F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies"))


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) of every row: vectors at cosine ``least`` or more are linked."""
    spark = vectors.sparkSession
    path = work_folder(spark, "lattice")
    unit_vectors(vectors).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    distinct_vectors(units).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in by_length(batch):
                keys = cell_keys(x)
                members = np.repeat(part.column(0).to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(members)], ["grp", "member"])

    def links(unit: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        two = len(np.unique(unit.column("block").to_numpy())) > 1
        for part, x in by_length(unit):
            members, block = part.column("member").to_numpy(), part.column("block").to_numpy()
            near = x @ x.T >= least
            if two:
                near &= block[:, None] != block
            yield from ((members[i], members[j]) for i, j in forest(len(x), near.__getitem__))

    def counts(unit: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        members, block = unit.column("member").to_numpy(), unit.column("block").to_numpy()
        x = matrix(unit.column("unit"))
        near = x @ x.T >= least
        if (block != block[0]).any():
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        return zip(members, near @ unit.column("copies").to_numpy())

    cells = distinct.select("member", "unit").mapInArrow(add_cells, "grp long, member long").distinct()
    cells.write.parquet(f"{path}/cells")
    candidates = telling_groups(spark.read.parquet(f"{path}/cells")).join(distinct, "member")
    found = labels(per_unit(in_blocks(candidates, BLOCK), links, "u long, v long")).checkpoint()
    linked = per_unit(in_blocks(found.join(distinct, "member"), BLOCK), counts, "member long, n long") \
        .groupBy("member").agg(F.sum("n").alias("n"))
    # What holds for a distinct vector holds for its copies; most vectors have neither copies nor links.
    classes = distinct.join(found, "member", "left").join(linked, "member", "left") \
        .where("copies > 1 or grp is not null") \
        .select("unit", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("grp", "member").alias("component_id"))
    members = units.join(classes, "unit").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and keeper of every row of the ``embeddings`` table at cosine 0.95."""
    linked = link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
