"""Users grouped by how they pay (small rows made up)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardmill.jobs import reports


def _plain_runs(points: np.ndarray, k: int, runs: int) -> float:
    """The lowest sum of squared distances of plain k-means runs from random users."""
    r, best = np.random.default_rng(5), math.inf
    for _ in range(runs):
        means, before = points[r.choice(len(points), k, replace=False)], None
        while True:
            far = ((points[:, None] - means) ** 2).sum(2)
            nearest = far.argmin(1)
            if before is not None and (nearest == before).all():
                break
            before = nearest
            means = np.array([points[nearest == i].mean(0) if (nearest == i).any() else means[i] for i in range(k)])
        best = min(best, far.min(1).sum())
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_as_close_as_the_best_of_many_runs(spark, data_root, scratch, folder):
    base = str(data_root / folder)
    rows = reports.user_payment_segments(spark, base, out_dir=scratch).collect()
    points = np.array([(math.log(r["payments"]), math.log1p(r["mean_amount"]), r["online_share"]) for r in rows])
    points = (points - points.mean(0)) / np.where(points.std(0) > 1e-12, points.std(0), 1)
    segment = np.array([r["segment"] for r in rows])
    assert set(segment) <= set(range(5))
    cost = sum(((points[segment == i] - points[segment == i].mean(0)) ** 2).sum() for i in set(segment))
    assert cost <= 1.05 * _plain_runs(points, 5, 20)
    again = reports.user_payment_segments(spark, base).collect()
    assert sorted(again) == sorted(rows)
    placed = reports.user_payment_segments(spark, base, out_dir=scratch).collect()
    assert sorted(placed) == sorted(rows)
