"""Export files written longitude first, told by which other files they meet.

A file's footprint is the set of whole-degree squares its points lie in. A file with exchanged axes meets few
others as it reads, but many once its axes are exchanged back.

Counting the others that meet a footprint must not pair all files of a popular square. Most files have the same
footprint as others, so footprints are made distinct first and counted with the number of files behind them; only
distinct footprints are paired, and a square that very many of them share is split by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN, in_valid_range
from tessera.operators.cleaning import with_point_fields


def _squares(lines: DataFrame) -> DataFrame:
    """Per source its footprints: of its valid points, and of all its points as read and with exchanged axes."""
    points = with_point_fields(lines.select("source", "value"), keep=["source"])
    lat, lng, elevation = F.col("lat"), F.col("lng"), F.col("elevation")
    places = points.select(
        "source", F.floor(lat).alias("a"), F.floor(lng).alias("b"), (lat.isNotNull() & lng.isNotNull() & elevation.isNotNull()).alias("formed"),
        F.coalesce(in_valid_range(lat, lng, elevation), F.lit(False)).alias("valid")).distinct()

    def footprint(first: str, second: str, kept: Column) -> Column:
        # Squares off the globe hold no valid point, so leaving them out bounds a footprint and changes no count.
        on_globe = F.col(first).between(int(LAT_MIN), int(LAT_MAX)) & F.col(second).between(int(LNG_MIN), int(LNG_MAX))
        return F.array_sort(F.collect_set(F.when(kept & on_globe, F.struct(F.col(first).alias("lat"), F.col(second).alias("lng")))))

    return places.groupBy("source").agg(
        footprint("a", "b", F.col("valid")).alias("occupied"),
        footprint("a", "b", F.col("formed")).alias("as_read"), footprint("b", "a", F.col("formed")).alias("swapped"))


def swapped_axis_files(lines: DataFrame) -> DataFrame:
    """Per source, how many others its points meet as read and with exchanged axes, and whether the latter are more."""
    sources = _squares(lines)
    occupied = sources.groupBy("occupied").agg(F.count(F.lit(1)).alias("n"), F.min("source").alias("other")) \
        .select("other", "n", F.explode("occupied").alias("square"))
    asked = sources.select(F.explode(F.array("as_read", "swapped")).alias("footprint")).distinct()
    met = asked.select("footprint", F.explode("footprint").alias("square")).join(occupied, "square") \
        .select("footprint", "other", "n").distinct().groupBy("footprint").agg(F.sum("n").alias("n"))

    def others(footprint: str) -> Column:
        # A source that meets itself doesn't count.
        return (F.coalesce(f"n_{footprint}", F.lit(0)) - F.arrays_overlap(footprint, "occupied").cast("int")).cast("long")

    for name in ("as_read", "swapped"):
        sources = sources.join(met.select(F.col("footprint").alias(name), F.col("n").alias(f"n_{name}")), name, "left")
    return sources.select("source", others("as_read").alias("n_files_as_read"), others("swapped").alias("n_files_swapped")) \
        .withColumn("suspect", F.col("n_files_swapped") > F.col("n_files_as_read"))
