"""Core radii against all distances, with crowded cells and points far away from all others."""

from __future__ import annotations

import numpy as np
import pytest

from recoflow.operators.core_radius import core_radii
from recoflow.sources import schemas
from tests.brute_force import point_distances


@pytest.mark.parametrize("seed,min_samples", [(1, 8), (2, 3)])
def test_radii_equal_all_distances(spark, seed, min_samples):
    rng = np.random.default_rng(seed)
    xy = np.concatenate([rng.uniform(0, 1, (500, 2)), rng.normal(0.5, 1e-4, (1_500, 2)), rng.uniform(-40, 90, (40, 2)),
                         [[1e6, -1e6], [-3e9, 2.0]], np.full((9, 2), 0.25)])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    odd = [(9_000, None, 0.5), (9_001, float("nan"), 0.5), (9_002, float("inf"), 0.5)]
    found = {r.point_id: r.core_radius for r in core_radii(spark.createDataFrame(rows + odd, schemas.POINTS),
                                                         min_samples).collect()}
    expected = np.sort(point_distances(xy), axis=1)[:, min_samples - 1]
    assert len(found) == len(xy)
    np.testing.assert_allclose([found[i] for i in range(len(xy))], expected, rtol=1e-12)


def test_too_few_points(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, None, 1.0)], schemas.POINTS)
    assert {tuple(r) for r in core_radii(rows, 3).collect()} == {(1, None), (2, None)}
    assert {tuple(r) for r in core_radii(rows, 2).collect()} == {(1, 1.0), (2, 1.0)}
    assert core_radii(rows.limit(0), 8).count() == 0
