"""Comparing the members of groups pair by pair, without gathering a group in one task.

A group is split into blocks of bounded size, and every pair of blocks is a unit of work of its
own. A unit gives only a spanning forest of the links it finds, so output stays linear in the rows read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.regions import connected_components


# So many (grp, blocks) rows may go to every task.
FEW_GROUPS = 100_000


def telling_groups(rows: DataFrame) -> DataFrame:
    """(grp, member) rows of the groups with several members; of groups with equal members one is kept."""
    sizes = rows.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.min("member").alias("least"),
        F.sum(F.shiftright(F.xxhash64("member"), 12)).alias("mark")).where("n > 1")
    kept = sizes.groupBy("n", "least", "mark").agg(F.min("grp").alias("grp")).select("grp")
    return rows.join(kept, "grp", "left_semi")


def in_blocks(rows: DataFrame, size: int, weights: DataFrame | None = None) -> DataFrame:
    """Repeat (grp, member, ...) rows for every pair of blocks (``a``, ``b``) that ``block``, their own, is part of.

    A block has about ``size`` members. With ``weights``, a stored table of (grp, weight) for the same members, their
    weights add up to about ``size``. Wide rows then stay where they are until their blocks are known.
    """
    weighed = rows.select("grp", F.lit(1).alias("weight")) if weights is None else weights
    large = weighed.groupBy("grp").agg(F.sum("weight").alias("n")).where(F.col("n") > size) \
        .select("grp", F.ceil(F.col("n") / size).cast("int").alias("blocks"))
    if weights is not None and large.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS:
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("grp", "member"), F.coalesce("blocks", F.lit(1))).cast("int")
    return rows.join(large, "grp", "left").withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))) \
        .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")) \
        .drop("blocks", "other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Cut rows sorted by integer ``keys`` between groups: batches of whole groups, and where each group starts and ends."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        values = np.column_stack([whole.column(k).to_numpy().astype(np.int64) for k in keys])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        if last:
            yield whole.slice(0, last), [0, *cuts.tolist()]
        rest = whole.slice(last)
    if rest is not None:
        yield rest, [0, rest.num_rows]


def per_unit(rows: DataFrame, work: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work`` on the rows of every (grp, a, b) with several; it gives tuples of ``schema``, all long."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, ("grp", "a", "b")):
            found = [row for lo, hi in zip(cuts, cuts[1:]) if hi - lo > 1 for row in work(batch.slice(lo, hi - lo))]
            columns = np.array(found, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return rows.repartition("grp", "a", "b").sortWithinPartitions("grp", "a", "b").mapInArrow(run, schema)


def forest(n: int, linked: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect what ``linked(i)``, a mask of i's partners, connects."""
    unseen = np.ones(n, bool)
    for root in range(n):
        if not unseen[root]:
            continue
        unseen[root] = False
        todo = [root]
        while todo and unseen.any():
            at = todo.pop()
            new = np.flatnonzero(linked(at) & unseen)
            unseen[new] = False
            todo += new.tolist()
            yield from ((at, i) for i in new.tolist())


def labels(edges: DataFrame) -> DataFrame:
    """(member, grp) of all members with a link: the least member that links reach."""
    return connected_components(edges).select(F.col("node").alias("member"), F.col("label").alias("grp"))
