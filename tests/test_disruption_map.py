"""Street scores on the map: cutting lines at squares, and sums that stay the same."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kerbwise import jobs
from kerbwise.plans.grid import disruption_map

from .conftest import data_dir

SCORES = "total_impact_level double, weighted_impact_level double, geometry string"


def _squares(spark, *rows):
    return {(r.square_x, r.square_y): tuple(r)[2:] for r in disruption_map(spark.createDataFrame(rows, SCORES)).collect()}


def test_worked_lines(spark):
    assert _squares(spark, (4.0, None, "LINESTRING (500 500, 2500 500)")) == {
        (0, 0): (1, 1.0, None), (1, 0): (1, 2.0, None), (2, 0): (1, 1.0, None)}
    # along a border and in a corner: west and south edges belong to the square
    assert _squares(spark, (1.0, 2.0, "MULTILINESTRING ((1000 100, 1000 900), (1000 1000, 1000 1000))")) == {(1, 0): (1, 1.0, 2.0)}
    # through a corner, twice over the same stretch
    both = _squares(spark, (6.0, 3.0, "MULTILINESTRING ((0 0, 2000 2000), (0 0, 1000 1000))"), (1.0, None, "LINESTRING(1 1,2 2)"))
    assert both == {(0, 0): (2, pytest.approx(5.0), pytest.approx(2.0)), (1, 1): (1, pytest.approx(2.0), pytest.approx(1.0))}
    assert _squares(spark, (1.0, 1.0, "LINESTRING (-10 5, 10 5)")) == {(-1, 0): (1, 0.5, 0.5), (0, 0): (1, 0.5, 0.5)}
    # these made-up geometries are unreadable or have no length
    bad = [None, "", "POINT (1 2)", "LINESTRING EMPTY", "LINESTRING (1 2)", "LINESTRING (1 2, 1 2)", "LINESTRING (1 x, 3 4)",
           "LINESTRING (1 2, 3)", "LINESTRING (0 0, 1e30 0)"]
    assert _squares(spark, *[(1.0, 1.0, g) for g in bad]) == {}


def test_random_lines_match_stepping_along_them(spark):
    rng = random.Random(8)
    for _ in range(3):
        points = [(rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for _ in range(5)]
        found = _squares(spark, (1.0, 1.0, f"LINESTRING ({', '.join(f'{x} {y}' for x, y in points)})"))
        steps, lengths = 20_000, {}
        for (ax, ay), (bx, by) in zip(points, points[1:]):
            for k in range(steps):
                t = (k + 0.5) / steps
                square = (math.floor((ax + t * (bx - ax)) / 1000), math.floor((ay + t * (by - ay)) / 1000))
                lengths[square] = lengths.get(square, 0) + math.hypot(bx - ax, by - ay) / steps
        whole = sum(lengths.values())
        for square, metres in lengths.items():
            assert found.get(square, (0, 0.0))[1] == pytest.approx(metres / whole, abs=1e-3)
        assert sum(v[1] for v in found.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_squares_add_up_to_streets(spark, sample):
    root = data_dir(sample)
    scores = jobs.impact_scores_england(spark, root).where("geometry is not null")
    streets = scores.agg(F.sum("total_impact_level"), F.sum("weighted_impact_level")).first()
    squares = jobs.disruption_map(spark, root).agg(F.sum("total_impact"), F.sum("weighted_impact")).first()
    assert [float(x) for x in streets] == pytest.approx([float(x) for x in squares])
