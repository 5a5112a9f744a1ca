"""Height offsets between overlapping export files, by least squares over all pixels that they share.

The offsets are those that leave the least squared differences between files on shared pixels, and add up to zero in
every group of connected files. They solve one linear equation per file. Pixels covered by the same files differ only
in the right-hand side, so the equations are kept as distinct lists of files with their number of pixels. They are
solved by conjugate gradients: each step is a pass over these lists, and the number of steps depends on how files
overlap, not on the number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.regions import connected_components
from tessera.session import stored_once

# Steps end once the squared residual, weighted by the number of comparisons, has shrunk by this factor.
SETTLED = 1e-20


def shared_pixels(samples: DataFrame) -> DataFrame:
    """(seen): for every pixel of several sources, their highest elevations in order of source."""
    highest = samples.groupBy("lat_px", "lng_px", "source").agg(F.max("elevation").alias("height"))
    return highest.groupBy("lat_px", "lng_px").agg(F.sort_array(F.collect_list(F.struct("source", "height"))).alias("seen")) \
        .where(F.size("seen") > 1).select("seen")


def least_squares(members: DataFrame, differences: DataFrame) -> DataFrame:
    """(source, offset): a solution of the equations; groups of sources may still be shifted as a whole.

    ``members`` has one row per list of sources and source in it: pattern, n_pixels, n_sources and source.
    ``differences`` has each source's summed height difference to the others, ``residual``, and its number of comparisons, ``weight``.
    """
    def weighted(rows: DataFrame) -> float:
        return rows.agg(F.sum(F.col("residual") ** 2 / F.col("weight"))).first()[0] or 0.0

    state = differences.select("source", "weight", "residual", F.lit(0.0).alias("offset"),
                               (F.col("residual") / F.col("weight")).alias("step")).checkpoint()
    first = left = weighted(state)
    while left > SETTLED * first:
        inside = F.sum("step").over(Window.partitionBy("pattern"))
        applied = members.join(state.select("source", "step"), "source") \
            .select("source", (F.col("n_pixels") * (F.col("n_sources") * F.col("step") - inside)).alias("part")) \
            .groupBy("source").agg(F.sum("part").alias("applied"))
        moved = state.join(applied, "source").checkpoint()
        length = left / moved.agg(F.sum(F.col("step") * F.col("applied"))).first()[0]
        moved = moved.withColumn("offset", F.col("offset") + length * F.col("step")) \
            .withColumn("residual", F.col("residual") - length * F.col("applied"))
        before, left = left, weighted(moved)
        state = moved.withColumn("step", F.col("residual") / F.col("weight") + left / before * F.col("step")).drop("applied")
    return state.select("source", "offset")


def level_source_heights(samples: DataFrame) -> DataFrame:
    """(source, group_source, height_offset) of every source of ``samples``: source, lat_px, lng_px and elevation.

    A group is named by its least source. A source that shares no pixel is a group of its own, with offset 0.
    """
    pixels = stored_once(shared_pixels(samples), "shared-pixels")
    patterns = stored_once(pixels.groupBy(F.col("seen.source").alias("sources")).agg(F.count(F.lit(1)).alias("n_pixels"))
                           .withColumn("pattern", F.monotonically_increasing_id()), "source-lists")
    members = patterns.select("pattern", "n_pixels", F.size("sources").alias("n_sources"), F.explode("sources").alias("source"))
    total = F.aggregate("seen", F.lit(0.0), lambda sum_, one: sum_ + one["height"])
    differences = pixels.select(F.size("seen").alias("n"), total.alias("total"), F.inline("seen")) \
        .groupBy("source").agg(F.sum(F.col("n") * F.col("height") - F.col("total")).alias("residual"), F.sum(F.col("n") - 1).alias("weight"))
    # Sources of one list are connected through its first.
    links = patterns.select(F.col("sources")[0].alias("u"), F.explode("sources").alias("v")).distinct()
    groups = connected_components(links).withColumnsRenamed({"node": "source", "label": "group_source"})
    solved = least_squares(members, differences).join(groups, "source")
    middle = solved.groupBy("group_source").agg(F.avg("offset").alias("middle"))
    levelled = solved.join(middle, "group_source").select("source", "group_source", (F.col("offset") - F.col("middle")).alias("height_offset"))
    return samples.select("source").distinct().join(levelled, "source", "left").select(
        "source", F.coalesce("group_source", "source").alias("group_source"), F.coalesce("height_offset", F.lit(0.0)).alias("height_offset"))
