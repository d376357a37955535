"""Street scores spread over map squares, in proportion to the length of street inside each.

Lines are cut where they cross the grid: every straight stretch is split at the crossings, and the
middle of a piece tells its square. A street is reduced to one row per square on the executor that
reads it, before anything is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQUARE = 1000  # metres
SHORTEST = 0.001  # metres of line that make a street part of a square
FARTHEST = 1e7  # metres from the grid's origin; coordinates beyond are unreadable
_LINES = re.compile(r"\s*(?:MULTI)?LINESTRING\s*\(([^A-Z]*)\)\s*", re.IGNORECASE)
SQUARES = "array<struct<square_x int, square_y int, metres double>>"
_ARROW_SQUARES = pa.list_(pa.struct([("square_x", pa.int32()), ("square_y", pa.int32()), ("metres", pa.float64())]))


def line_points(geometry: str | None) -> list[list[tuple[float, float]]]:
    """The points of each line of a WKT `LINESTRING` or `MULTILINESTRING`; none if the text is missing,
    something else or unreadable in any place."""
    found = _LINES.fullmatch(geometry or "")
    if found is None:
        return []
    try:
        lines = [
            [tuple(map(float, point.split()[:2])) for point in line.strip(" ()\n").split(",")]
            for line in re.split(r"\)\s*,\s*\(", found[1])
        ]
    except ValueError:
        return []
    readable = all(len(p) == 2 and max(map(abs, p)) < FARTHEST for line in lines for p in line)
    return lines if readable else []


def _crossings(start: float, end: float) -> list[float]:
    """Where between two coordinates (0 to 1) the grid lines are crossed."""
    if start == end:
        return []
    first, last = math.ceil(min(start, end) / SQUARE), math.floor(max(start, end) / SQUARE)
    return [(k * SQUARE - start) / (end - start) for k in range(first, last + 1)]


def squares_passed(geometry: str | None) -> list[dict]:
    """Every square that holds at least `SHORTEST` of a geometry's lines, with the metres inside. A
    stretch drawn twice counts twice."""
    metres: dict[tuple[int, int], float] = defaultdict(float)
    for line in line_points(geometry):
        for (ax, ay), (bx, by) in zip(line, line[1:]):
            length = math.hypot(bx - ax, by - ay)
            cuts = sorted({0.0, 1.0, *_crossings(ax, bx), *_crossings(ay, by)})
            for cut, until in zip(cuts, cuts[1:]):
                middle = (cut + until) / 2
                square = math.floor((ax + middle * (bx - ax)) / SQUARE), math.floor((ay + middle * (by - ay)) / SQUARE)
                metres[square] += length * (until - cut)
    return [{"square_x": x, "square_y": y, "metres": m} for (x, y), m in metres.items() if m >= SHORTEST]


def disruption_map(scores: DataFrame) -> DataFrame:
    """Per square: streets with line inside and their shares of the raw and the weighted score.

    `square_x` and `square_y` are the south-west corner's easting and northing in kilometres; a square
    includes its west and south edges. Streets whose geometry is NULL, unreadable or without length
    are left out; the squares' raw scores add up to those of all others. NULL scores add nothing.
    """
    def squares(geometries: pa.Array) -> pa.Array:
        return pa.array([squares_passed(g) for g in geometries.to_pylist()], _ARROW_SQUARES)

    streets = scores.select(
        F.col("total_impact_level").cast("double").alias("raw"), F.col("weighted_impact_level").cast("double").alias("weighted"),
        F.arrow_udf(squares, SQUARES)("geometry").alias("squares"),
    )
    whole = F.aggregate("squares", F.lit(0.0), lambda total, s: total + s.metres)
    parts = streets.select("raw", "weighted", whole.alias("whole"), F.inline("squares"))
    share = F.col("metres") / F.col("whole")
    return parts.groupBy("square_x", "square_y").agg(
        F.count("*").alias("streets"),
        F.coalesce(F.sum(F.col("raw") * share), F.lit(0.0)).alias("total_impact"),
        F.sum(F.col("weighted") * share).alias("weighted_impact"),
    )
