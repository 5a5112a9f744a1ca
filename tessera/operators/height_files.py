"""Standard one-degree height files: 1,201 x 1,201 whole metres, north to south, as other map tools read them.

A square of whole degrees includes its edges, so a grid point on an edge belongs to every square it touches.
A square's points are gathered in one task, which is at most 1,442,401 of them whatever the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.terrain import NO_HEIGHT, POINTS_PER_DEGREE

SIDE = POINTS_PER_DEGREE + 1
SAMPLE_TYPE = ">i2"


def _squares(index: str, lowest: int, highest: int) -> Column:
    """The whole degrees, within the globe, whose squares a grid index touches: one, or two on an edge."""
    touched = F.array_distinct(F.array(*[F.floor((F.col(index) - back) / POINTS_PER_DEGREE).cast("int") for back in (0, 1)]))
    return F.explode(F.filter(touched, lambda degree: degree.between(lowest, highest)))


def file_name(south: int, west: int) -> str:
    """The name of the square whose south-west corner lies at these whole degrees."""
    return f"{'S' if south < 0 else 'N'}{abs(south):02d}{'W' if west < 0 else 'E'}{abs(west):03d}.hgt"


def _square_content(points: pa.Table) -> pa.Table:
    south, west = points.column("south")[0].as_py(), points.column("west")[0].as_py()
    lat, lng, elev = (points.column(c).to_numpy() for c in ("lat_idx", "lng_idx", "elev"))
    heights = np.full((SIDE, SIDE), NO_HEIGHT, SAMPLE_TYPE)
    heights[(south + 1) * POINTS_PER_DEGREE - lat, lng - west * POINTS_PER_DEGREE] = elev
    return pa.table({"file_name": [file_name(south, west)], "content": pa.array([heights.tobytes()], pa.binary())})


def height_squares(heights: DataFrame) -> DataFrame:
    """(file_name, content) of every square that covers a point of ``heights``, (lat_idx, lng_idx, elev) rows."""
    return heights.withColumn("south", _squares("lat_idx", -90, 89)).withColumn("west", _squares("lng_idx", -180, 179)) \
        .groupBy("south", "west").applyInArrow(_square_content, "file_name STRING, content BINARY")
