"""Removing repeated rows that are exact copies of each other.

Every log table here repeats some rows verbatim (a loader or a server wrote
them twice). One row per id is then simply one row per distinct row. Grouping
on all non-floating columns does that as a hash aggregation with map-side
combining, even with text columns; floating columns ride along as ``first``
values rather than grouping keys, so they keep exactly the value read
(grouping would rewrite -0.0 as 0.0).

Such a grouping holds all distinct rows of a task in memory. As few rows have
a copy, combining them on the map side saves next to nothing, so the rows of a
large table are dealt to as many tasks as its size asks for before any are held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task holds in memory at most, on average.
TASK_ROWS = 250_000


def dealt(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task each, in as many tasks as its ``n_rows`` rows ask for.

    A table that fits one task stays as it is.
    """
    if n_rows <= TASK_ROWS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-n_rows // TASK_ROWS)), *keys)


def drop_copies(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """One row per distinct row, with floating values kept bit for bit.

    ``n_rows`` is the number of rows of ``df``, or a little more; tables that may be large need it.
    """
    floating = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    keys = [c for c in df.columns if c not in floating]
    df = dealt(df, n_rows, *keys)
    if not floating:
        return df.distinct()
    grouped = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floating])
    return grouped.select(*df.columns)
