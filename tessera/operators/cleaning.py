"""Cleaning raw elevation lines into points, and accounting for what is dropped.

A line is nominally ``lat,lng,elevation``. Cleaning keeps the first three
comma-separated fields, deletes every character except ASCII digits, ``.``
and ``-`` from each, and reads what remains as a plain decimal. Extra fields
are ignored and there is no quoting. A line whose three fields all read is
*well formed*; a well-formed line inside the inclusive ranges lat -90..90,
lng -180..180 and elevation -500..9000 is a *valid point*.

The loader sometimes writes a line twice with the same ``line_id``; such rows
are exact copies, so every per-line result here is one row per distinct
``line_id``. Fields are parsed on the map side *before* the de-duplicating
shuffle, so only three doubles travel instead of the raw (sometimes
multi-kilobyte) text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import ELEV_MAX, ELEV_MIN, LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN, in_valid_range
from tessera.functions.numbers import read_cleaned_decimal
from tessera.operators.copies import drop_copies

SEPARATOR = ","
POINT_COLUMNS = ("lat", "lng", "elevation")

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = (
    "null_line",
    "too_few_fields",
    "unreadable_lat",
    "unreadable_lng",
    "unreadable_elevation",
    "lat_out_of_range",
    "lng_out_of_range",
    "elevation_out_of_range",
)


def distinct_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line_id; rows sharing a line_id are exact loader copies.

    ``rows`` has at most one row for each of the raw ``lines``, which are counted without reading any text.
    """
    return drop_copies(rows, lines.count())


def _fields(value: Column) -> Column:
    return F.split(value, SEPARATOR, -1)


def with_point_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add lat, lng and elevation read from ``value`` (NULL where unreadable), row by row.

    The three fields are produced by a generator so that Catalyst cannot
    inline the regular expressions into later predicates: each field is
    cleaned exactly once per line.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c not in POINT_COLUMNS]
    split = lines.select(*keep, _fields(F.col("value")).alias("_fields"))
    fields = F.col("_fields")
    parsed = F.struct(
        read_cleaned_decimal(F.get(fields, 0)).alias("lat"),
        read_cleaned_decimal(F.get(fields, 1)).alias("lng"),
        read_cleaned_decimal(F.get(fields, 2)).alias("elevation"),
        F.size(fields).alias("n_fields"),
    )
    return split.select(*keep, F.inline(F.array(parsed)))


def clean_points(lines: DataFrame) -> DataFrame:
    """One row per distinct line_id with lat, lng and elevation read from its text."""
    parsed = with_point_fields(lines.select("line_id", "source", "line_no", "value"),
                               keep=["line_id", "source", "line_no"])
    return distinct_lines(parsed.drop("n_fields"), lines)


def well_formed(df: DataFrame) -> DataFrame:
    """Rows whose three fields all read as numbers."""
    return df.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("elevation").isNotNull())


def drop_malformed(points: DataFrame) -> DataFrame:
    """Drop rows with a missing or unreadable field; headers and short lines disappear."""
    return well_formed(points)


def filter_valid(points: DataFrame) -> DataFrame:
    """Keep points inside the inclusive validity ranges, tested on the read doubles."""
    return points.where(in_valid_range(F.col("lat"), F.col("lng"), F.col("elevation")))


def valid_points(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Valid points of raw lines without per-line de-duplication.

    For results that ignore repeated lines (distinct samples, cell maxima,
    bounds) the de-duplicating shuffle is skipped entirely.
    """
    parsed = with_point_fields(lines.select(*keep, "value"), keep=keep)
    return filter_valid(parsed).drop("n_fields")


def reject_reason(value: Column, n_fields: Column, lat: Column, lng: Column, elevation: Column) -> Column:
    """The first reason a parsed line is rejected, or NULL for a valid point."""
    return (F.when(value.isNull(), "null_line")
            .when(n_fields < 3, "too_few_fields")
            .when(lat.isNull(), "unreadable_lat")
            .when(lng.isNull(), "unreadable_lng")
            .when(elevation.isNull(), "unreadable_elevation")
            .when(~lat.between(LAT_MIN, LAT_MAX), "lat_out_of_range")
            .when(~lng.between(LNG_MIN, LNG_MAX), "lng_out_of_range")
            .when(~elevation.between(ELEV_MIN, ELEV_MAX), "elevation_out_of_range"))


def with_reject_reason(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``reason`` (NULL for valid points) to each raw line, keeping the given columns."""
    carried = keep if "value" in keep else [*keep, "value"]
    parsed = with_point_fields(lines.select(*carried), keep=carried)
    return parsed.withColumn(
        "reason", reject_reason(F.col("value"), F.col("n_fields"), F.col("lat"), F.col("lng"), F.col("elevation")))


def quarantine_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that is not a valid point, with the first reason it fails."""
    tagged = with_reject_reason(lines, ["line_id", "source", "line_no", "value"])
    rejected = tagged.where(F.col("reason").isNotNull())
    return distinct_lines(rejected.select("line_id", "source", "line_no", "value", "reason"), lines)


def reject_summary_by_source(lines: DataFrame) -> DataFrame:
    """Per source: lines read, valid, and rejected by reason class, over distinct line_ids.

    The line-level reason is computed before the de-duplicating shuffle; the
    per-source counts are then partially aggregated on the map side, so a
    source holding a large share of all lines never lands in one task.
    """
    tagged = with_reject_reason(lines, ["line_id", "source"]).select("line_id", "source", "reason")
    per_line = distinct_lines(tagged, lines)
    reason = F.col("reason")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return per_line.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(reason.isNull()).alias("n_valid"),
        count_if(reason == "null_line").alias("n_null_line"),
        count_if(reason == "too_few_fields").alias("n_too_few_fields"),
        count_if(reason.startswith("unreadable_")).alias("n_unreadable"),
        count_if(reason.endswith("_out_of_range")).alias("n_out_of_range"),
    )


VOID_ELEVATION = -32768.0


def void_report(lines: DataFrame) -> DataFrame:
    """Per source, voids and implausible elevations or positions among well-formed lines."""
    parsed = with_point_fields(lines.select("line_id", "source", "value"), keep=["line_id", "source"])
    per_line = distinct_lines(parsed.drop("n_fields"), lines)
    lat, lng, elev = F.col("lat"), F.col("lng"), F.col("elevation")
    formed = lat.isNotNull() & lng.isNotNull() & elev.isNotNull()

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(formed & cond, 1).otherwise(0)).cast("bigint")

    return per_line.groupBy("source").agg(
        count_if(elev == VOID_ELEVATION).alias("n_void"),
        count_if((elev < ELEV_MIN) & (elev != VOID_ELEVATION)).alias("n_too_low"),
        count_if(elev > ELEV_MAX).alias("n_too_high"),
        count_if(~lat.between(LAT_MIN, LAT_MAX) | ~lng.between(LNG_MIN, LNG_MAX)).alias("n_bad_position"),
    )
