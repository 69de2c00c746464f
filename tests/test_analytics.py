"""Proximity groups, nearest station, regression and forecast against direct computations.

Station positions and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F
from airshed.operators.regression import ols_two


def _points(seed=3, n=60):
    rnd = random.Random(seed)
    pts = {}
    for i in range(n):
        lat = rnd.choice([13.7, 18.8, 7.9, 89.99, -45.0]) + rnd.uniform(-0.08, 0.08)
        lon = rnd.choice([100.5, 98.9, 179.99, -179.99]) + rnd.uniform(-0.08, 0.08)
        pts[f"s{i:03d}"] = (lat, max(-180.0, min(180.0, lon)))
    pts["dup_a"] = pts["dup_b"] = (13.75, 100.5)
    return pts


def test_ols_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    x1, x2 = rnd.normal(size=200) * 1000, rnd.normal(size=200) * 50
    y = 3.0 + 0.02 * x1 - 0.5 * x2 + rnd.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, x1 double, x2 double")
    fit = ols_two(df, "y", "x1", "x2").first()
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x1, x2]), y, rcond=None)
    assert np.allclose([fit.b0, fit.b1, fit.b2], coef, rtol=1e-8, atol=1e-8)
    collinear = df.withColumn("x2", F.col("x1") * 2)
    assert ols_two(collinear, "y", "x1", "x2").first().b1 is None
    assert ols_two(df.limit(2), "y", "x1", "x2").first().b1 is None
