"""Dataset profiles: bounds, distinct sample counts, per file and approximate.

Bounds over distinct samples equal bounds over all samples, so every profile
is a single aggregation over the de-duplicated samples: one shuffle (the
de-duplication, partially aggregated on the map side) and a one-row final
aggregate. Empty input gives NULL bounds and a zero count, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import truncate_metres, whole_degrees
from tessera.operators.cleaning import valid_points
from tessera.operators.samples import snap_to_grid

BOUND_COLUMNS = ("lat_min", "lat_max", "lng_min", "lng_max", "elev_min", "elev_max")


def _bounds(lat_px: Column, lng_px: Column, elev: Column) -> list[Column]:
    return [F.min(lat_px), F.max(lat_px), F.min(lng_px), F.max(lng_px), F.min(elev), F.max(elev)]


def min_max(int_samples: DataFrame) -> DataFrame:
    """Pixel-precise global minimum and maximum of lat_px, lng_px and elev, in one row."""
    names = ["lat_px_min", "lat_px_max", "lng_px_min", "lng_px_max", "elev_min", "elev_max"]
    aggs = _bounds(F.col("lat_px"), F.col("lng_px"), F.col("elev"))
    return int_samples.agg(*[a.alias(n) for a, n in zip(aggs, names)])


def count_samples(samples: DataFrame) -> DataFrame:
    """Number of distinct samples (pixel and untruncated elevation), in one row."""
    return samples.select("lat_px", "lng_px", "elevation").distinct().agg(
        F.count(F.lit(1)).alias("n_records"))


def profile(samples: DataFrame) -> DataFrame:
    """Whole-degree bounds, elevation bounds and distinct sample count, in one row.

    ``samples`` holds lat_px, lng_px and the untruncated elevation; repeated
    samples may be present. One shuffle de-duplicates them and a single
    global aggregate computes all seven values.
    """
    distinct = samples.select("lat_px", "lng_px", "elevation").distinct()
    elev = truncate_metres(F.col("elevation"))
    agg = distinct.agg(
        *[a.alias(n) for a, n in zip(_bounds(F.col("lat_px"), F.col("lng_px"), elev), BOUND_COLUMNS)],
        F.count(F.lit(1)).alias("n_records"),
    )
    return agg.select(
        whole_degrees(F.col("lat_min")).alias("lat_min"),
        whole_degrees(F.col("lat_max")).alias("lat_max"),
        whole_degrees(F.col("lng_min")).alias("lng_min"),
        whole_degrees(F.col("lng_max")).alias("lng_max"),
        F.col("elev_min"), F.col("elev_max"), F.col("n_records"),
    )


def profile_by_source(samples: DataFrame, sources: DataFrame) -> DataFrame:
    """The profile of each source alone; sources without valid samples get NULL bounds and 0.

    ``samples`` carries ``source``; ``sources`` lists every source to report.
    De-duplication is keyed by source and sample, so a source holding a large
    share of the data is spread over many reducers; the per-source result is
    then a map-side-combined aggregate.
    """
    distinct = samples.select("source", "lat_px", "lng_px", "elevation").distinct()
    elev = truncate_metres(F.col("elevation"))
    per_source = distinct.groupBy("source").agg(
        *[a.alias(n) for a, n in zip(_bounds(F.col("lat_px"), F.col("lng_px"), elev), BOUND_COLUMNS)],
        F.count(F.lit(1)).alias("n_records"),
    )
    joined = sources.join(per_source, "source", "left")
    return joined.select(
        "source",
        whole_degrees(F.col("lat_min")).alias("lat_min"),
        whole_degrees(F.col("lat_max")).alias("lat_max"),
        whole_degrees(F.col("lng_min")).alias("lng_min"),
        whole_degrees(F.col("lng_max")).alias("lng_max"),
        F.col("elev_min"), F.col("elev_max"),
        F.coalesce(F.col("n_records"), F.lit(0).cast("bigint")).alias("n_records"),
    )


# Size of the distinct-count sketch, as a power of two: exact up to tens of thousands of samples, then within
# about one percent.
SKETCH_SIZE = 16


def approx_profile(samples: DataFrame) -> DataFrame:
    """Exact bounds with an estimated distinct sample count, in one aggregate without a de-duplicating shuffle."""
    elev = truncate_metres(F.col("elevation"))
    bounds = _bounds(F.col("lat_px"), F.col("lng_px"), elev)
    sketch = f"theta_sketch_agg(xxhash64(lat_px, lng_px, elevation), {SKETCH_SIZE})"
    row = samples.agg(*[a.alias(n) for a, n in zip(bounds, BOUND_COLUMNS)],
                      F.expr(f"theta_sketch_estimate({sketch})").alias("n_records_est"))
    return row.select(
        *[whole_degrees(F.col(c)).alias(c) for c in ("lat_min", "lat_max", "lng_min", "lng_max")],
        "elev_min", "elev_max", F.coalesce("n_records_est", F.lit(0)).cast("bigint").alias("n_records_est"))


def profile_lines(lines: DataFrame) -> DataFrame:
    """The dataset profile of a table of raw lines (a ``value`` column): clean, filter, snap, profile."""
    return profile(snap_to_grid(valid_points(lines, keep=[])))
