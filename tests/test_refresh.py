"""Changes between loads and drift of columns (made-up rows)."""

from collections import Counter

import pytest
from compare import mismatches
from pyspark.sql import functions as F
from panelprep.operators.drift import column_drift
from panelprep.plans.model_jobs import CATEGORICAL

ROWS = "k long, a string, b double, c array<string>"


def gap(xs, ys):
    """Brute force: the largest distance between two running shares."""
    return max(abs(sum(x <= v for x in xs) / len(xs) - sum(y <= v for y in ys) / len(ys)) for v in [*xs, *ys])


def test_drift_equals_brute_force(spark):
    a = [(str(i % 5), float(i % 37), None if i % 3 else 2.0) for i in range(400)] + [(None, None, None)]
    b = [(str(i % 4 + 3), i**1.5 % 50, None) for i in range(150)]
    one, two = (spark.createDataFrame(x, "s string, x double, y double") for x in (a, b))
    numbers = {c: F.col(c) for c in ("x", "y")}
    got = {r.feature: r for r in column_drift(one, two, {"s": F.col("s")}, numbers).collect()}
    xs, ys = [r[1] for r in a if r[1] is not None], [r[1] for r in b]
    assert got["x"].distance == pytest.approx(gap(xs, ys)) and (got["x"].n_base, got["x"].n_other) == (400, 150)
    assert got["x"].n_new == sum(y > 36 for y in ys)
    assert (got["y"].n_base, got["y"].n_other, got["y"].n_new, got["y"].distance) == (134, 0, 0, None)
    p, q = Counter(r[0] for r in a if r[0]), Counter(r[0] for r in b)
    assert got["s"].distance == pytest.approx(sum(abs(p[k] / 400 - q[k] / 150) for k in p | q) / 2)
    assert got["s"].n_new == q["5"] + q["6"]
    back = {r.feature: r for r in column_drift(two, one, {"s": F.col("s")}, numbers).collect()}
    assert back["y"].n_new == 134 and back["y"].distance is None
    assert all(r.distance in (0, None) for r in column_drift(two, two, {"s": F.col("s")}, numbers).collect())
