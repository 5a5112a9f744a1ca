"""Load monitoring over the raw lines: arrivals, redeliveries, overlaps and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import in_valid_range
from tessera.functions.time import utc_day


def lines_by_arrival_day(tagged_lines: DataFrame) -> DataFrame:
    """Lines, valid points and distinct sources per UTC arrival day.

    ``tagged_lines`` holds line_id, source, arrived_at and a boolean ``valid``.
    The distinct-source count is a two-level aggregation (day and source,
    then day) rather than a distinct aggregate, so a dominant source is
    combined on the map side like any other.
    """
    per_line = tagged_lines.select("line_id", utc_day(F.col("arrived_at")).alias("day"), "source", "valid") \
        .distinct()
    per_source = per_line.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("valid").cast("int")).alias("n_valid"))
    return per_source.groupBy("day").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
        F.count(F.lit(1)).alias("n_sources"))


def source_quality_trend(tagged_lines: DataFrame) -> DataFrame:
    """Per source and UTC arrival day: lines, rejected lines and their share, to spot a degrading exporter.

    ``tagged_lines`` is that of :func:`lines_by_arrival_day`.
    """
    per_line = tagged_lines.select("line_id", "source", utc_day(F.col("arrived_at")).alias("day"), "valid").distinct()
    counts = per_line.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(~F.col("valid"), 1)).alias("n_rejected"))
    return counts.withColumn("reject_share", F.col("n_rejected") / F.col("n_lines"))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """File lines delivered under more than one line_id, with how many texts the copies hold.

    Only keys travel in the first shuffle; the (possibly long) line texts are
    read again only for the redelivered positions, through a semi-join.
    """
    keys = lines.select("line_id", "source", "line_no", "arrived_at").distinct()
    groups = keys.groupBy("source", "line_no").agg(
        F.count(F.lit(1)).alias("n_line_ids"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).where(F.col("n_line_ids") >= 2)
    texts = lines.select("source", "line_no", "value").where(F.col("value").isNotNull()) \
        .join(groups.select("source", "line_no"), ["source", "line_no"], "left_semi") \
        .distinct() \
        .groupBy("source", "line_no").agg(F.count(F.lit(1)).alias("n_values"))
    joined = groups.join(texts, ["source", "line_no"], "left")
    return joined.select(
        "source", "line_no", "n_line_ids",
        F.coalesce(F.col("n_values"), F.lit(0).cast("bigint")).alias("n_values"),
        "first_arrived_at", "last_arrived_at")


def source_overlap(source_samples: DataFrame) -> DataFrame:
    """Pairs of sources sharing pixels, with how many shared pixels disagree on elevation.

    ``source_samples`` holds source, lat_px, lng_px and truncated ``elev``.
    Samples are first reduced to one row per source and pixel (its highest
    elevation, combined on the map side), then to one row per shared pixel
    holding its sorted (source, elevation class) list. Pixels with the same
    list — overlapping files share whole areas — are counted together, and
    source pairs are expanded once per distinct list rather than once per
    pixel, so no pixel ever emits pairs.
    """
    per_source = source_samples.groupBy("source", "lat_px", "lng_px").agg(F.max("elev").alias("elev"))
    per_pixel = per_source.groupBy("lat_px", "lng_px").agg(
        F.sort_array(F.collect_list(F.struct("source", "elev"))).alias("entries")) \
        .where(F.size("entries") >= 2)
    levels = F.array_distinct(F.transform("entries", lambda e: e["elev"]))
    signature = F.transform(
        "entries", lambda e: F.struct(e["source"].alias("source"),
                                      F.array_position(levels, e["elev"]).alias("level")))
    shapes = per_pixel.select(signature.alias("sig")).groupBy("sig").agg(F.count(F.lit(1)).alias("n_pixels"))
    # One row per first source of a list, then one per pair: no row ever holds all pairs.
    first = shapes.select("n_pixels", "sig", F.posexplode("sig").alias("at", "a"))
    pairs = first.select("n_pixels", "a", F.explode(F.slice("sig", F.col("at") + 2, F.size("sig"))).alias("b"))
    expanded = pairs.select("n_pixels", F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b"),
                            (F.col("a.level") != F.col("b.level")).alias("differ"))
    return expanded.groupBy("source_a", "source_b").agg(
        F.sum("n_pixels").cast("bigint").alias("n_shared_pixels"),
        F.sum(F.when(F.col("differ"), F.col("n_pixels")).otherwise(0)).cast("bigint").alias("n_disagree"))


# Sampling resolution: the hash is mapped onto [0, 1) with 53 bits.
_UNIT_BITS = 2 ** 53


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each distinct line_id independently with probability ``fraction``.

    Membership is a hash of (line_id, seed) only, so it is reproducible,
    independent of partitioning, text, source and position, and identical
    for loader copies. The filter runs before the de-duplicating shuffle,
    which then moves only the sampled rows.
    """
    unit = F.pmod(F.xxhash64(F.col("line_id"), F.lit(int(seed))), F.lit(_UNIT_BITS)).cast("double") \
        / F.lit(float(_UNIT_BITS))
    kept = lines.where(unit < F.lit(float(fraction)))
    return kept.select("line_id", "source", "line_no", "arrived_at", "value").distinct()


def valid_flag(df: DataFrame) -> DataFrame:
    """Add ``valid``: the row's parsed fields form a valid point."""
    return df.withColumn("valid", F.coalesce(
        in_valid_range(F.col("lat"), F.col("lng"), F.col("elevation")), F.lit(False)))
