"""Jobs over the raw elevation lines: cleaning, samples, profiles and load monitoring.

Every job takes a session and the folder holding the service's tables and
returns a DataFrame; nothing is collected on the driver except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, footprints, levelling, monitoring, profile, samples
from tessera.operators.tiles import placed_samples
from tessera.sources.tables import dem_lines


def _valid_samples(spark: SparkSession, tables: str, keep: list[str]) -> DataFrame:
    """Valid points snapped to pixels, repeats included, with the requested line columns."""
    return samples.snap_to_grid(cleaning.valid_points(dem_lines(spark, tables), keep=keep))


def clean_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct line with its three fields read as numbers (NULL where unreadable)."""
    return cleaning.clean_points(dem_lines(spark, tables))


def drop_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lines whose three fields all read as numbers."""
    lines = dem_lines(spark, tables)
    parsed = cleaning.with_point_fields(lines.select("line_id", "source", "line_no", "value"),
                                        keep=["line_id", "source", "line_no"])
    return cleaning.distinct_lines(cleaning.drop_malformed(parsed).drop("n_fields"), lines)


def filter_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lines that are valid points."""
    lines = dem_lines(spark, tables)
    return cleaning.distinct_lines(cleaning.valid_points(lines, keep=["line_id", "source", "line_no"]), lines)


def quarantine_rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct line the cleaning drops, with the first reason."""
    return cleaning.quarantine_rejected_lines(dem_lines(spark, tables))


def reject_summary_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: lines read, kept and rejected by reason class."""
    return cleaning.reject_summary_by_source(dem_lines(spark, tables))


def void_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: void markers and implausible elevations or positions."""
    return cleaning.void_report(dem_lines(spark, tables))


def snap_to_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct valid line snapped to the pixel grid."""
    snapped = _valid_samples(spark, tables, keep=["line_id"])
    return cleaning.distinct_lines(snapped, dem_lines(spark, tables))


def distinct_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (pixel, untruncated elevation) samples."""
    return samples.distinct_samples(_valid_samples(spark, tables, keep=[]))


def truncate_elevation(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct samples with whole-metre elevations."""
    return samples.truncate_elevation(distinct_samples(spark, tables))


def min_max(spark: SparkSession, tables: str) -> DataFrame:
    """Pixel-precise bounds of distinct samples.

    Distinctness never changes a minimum or maximum, so this reads the
    samples once with no shuffle at all.
    """
    return profile.min_max(samples.truncate_elevation(_valid_samples(spark, tables, keep=[])))


def count_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct samples."""
    return profile.count_samples(_valid_samples(spark, tables, keep=[]))


def profile_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-degree area, elevation range and distinct sample count of the dataset."""
    return profile.profile(_valid_samples(spark, tables, keep=[]))


def approx_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Exact bounds with an estimated distinct sample count, in one pass."""
    return profile.approx_profile(_valid_samples(spark, tables, keep=[]))


def profile_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """The profile of each export file alone."""
    lines = dem_lines(spark, tables)
    sources = lines.select("source").distinct()
    return profile.profile_by_source(_valid_samples(spark, tables, keep=["source"]), sources)


def lines_by_arrival_day(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, valid points and files arriving per UTC day."""
    parsed = cleaning.with_point_fields(
        dem_lines(spark, tables).select("line_id", "source", "arrived_at", "value"),
        keep=["line_id", "source", "arrived_at"])
    return monitoring.lines_by_arrival_day(monitoring.valid_flag(parsed))


def source_quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Share of rejected lines per source and UTC arrival day."""
    parsed = cleaning.with_point_fields(
        dem_lines(spark, tables).select("line_id", "source", "arrived_at", "value"),
        keep=["line_id", "source", "arrived_at"])
    return monitoring.source_quality_trend(monitoring.valid_flag(parsed))


def redelivered_lines(spark: SparkSession, tables: str) -> DataFrame:
    """File lines delivered more than once under different line_ids."""
    return monitoring.redelivered_lines(dem_lines(spark, tables))


def source_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of export files covering the same pixels, and how often they disagree."""
    snapped = _valid_samples(spark, tables, keep=["source"])
    return monitoring.source_overlap(samples.truncate_elevation(snapped))


def level_source_heights(spark: SparkSession, tables: str) -> DataFrame:
    """How far each export file's heights lie above or below those of the files it overlaps."""
    return levelling.level_source_heights(_valid_samples(spark, tables, keep=["source"]))


def sample_lines(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of the distinct raw lines."""
    return monitoring.sample_lines(dem_lines(spark, tables), fraction=fraction, seed=seed)


def placed_lines(spark: SparkSession, tables: str, keep: list[str]) -> DataFrame:
    """Valid points placed in tiles with truncated elevations, repeats included."""
    return placed_samples(cleaning.valid_points(dem_lines(spark, tables), keep=keep))


def swapped_axis_files(spark: SparkSession, tables: str) -> DataFrame:
    """Export files that meet more others when their latitude and longitude are exchanged."""
    return footprints.swapped_axis_files(dem_lines(spark, tables))
