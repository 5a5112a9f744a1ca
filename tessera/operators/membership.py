"""Testing rows for membership in a large set of keys without moving the rows.

A semi-join shuffles both sides when the key set is too large to broadcast, and with wide rows (whole tiles, whole
texts) that is the costliest step of a job. Here the keys' hashes set bits of a bitmap of fixed size, made by a
map-side-combined aggregation, and each row is tested where it lies. The test never misses a key of
the set. It also lets a few others through, more of them the more keys there are, so a join on what is left
decides where that matters.

:func:`key_bitmap` and :func:`may_hold` put the bitmap into the query's plan, which suits small sets. The driver keeps many
copies of a plan, so a set that grows with the data is left to :func:`likely_members`, which sends the bitmap as a small table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most bits of a bitmap: half a megabyte, whatever the number of keys.
BITS = 1 << 22
# A bitmap is folded in half while no more than this share of its bits is set. It travels with the query's
# plan, so it is kept small, and about twice this share of other rows may pass.
SPARSE = 1 / 16
# Bits of each bitmap row that Spark's aggregation makes.
ROW_BITS = 8 * 4096
# Bits of a bitmap that is sent as a table: two megabytes.
SENT_BITS = 1 << 24


def _place(keys: list[str], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def _is_set(bitmap: Column, place: Column) -> Column:
    byte = F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.floor(value / F.pow(F.lit(2), place % 8)) % 2 == 1


def key_bitmap(rows: DataFrame, keys: list[str], bits: int = BITS) -> bytes:
    """The bitmap of all values that the columns ``keys`` take in ``rows``."""
    place = rows.select((_place(keys, bits) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bitmap = np.zeros(bits // 8, np.uint8)
    # At most bits / ROW_BITS rows, however many keys there are.
    for part, found in parts.collect():
        start = (part - 1) * ROW_BITS // 8
        bitmap[start:start + ROW_BITS // 8] = np.frombuffer(found, np.uint8)[:len(bitmap) - start]
    while len(bitmap) > 512 and np.bitwise_count(bitmap).sum() < SPARSE * 8 * len(bitmap):
        bitmap = bitmap[:len(bitmap) // 2] | bitmap[len(bitmap) // 2:]
    return bitmap.tobytes()


def may_hold(bitmap: bytes, keys: list[str]) -> Column:
    """True for every row whose ``keys`` are in the bitmap's set, and for few others."""
    return _is_set(F.lit(bytearray(bitmap)), _place(keys, 8 * len(bitmap)))


def likely_members(rows: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` occur in ``keyed``, and few others; no row is moved."""
    place = _place(keys, SENT_BITS)
    part, bit = F.floor(place / ROW_BITS).alias("_part"), place % ROW_BITS
    bitmaps = keyed.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    return rows.withColumn("_part", part).join(F.broadcast(bitmaps), "_part") \
        .where(_is_set(F.col("_bitmap"), bit)).select(*rows.columns)
