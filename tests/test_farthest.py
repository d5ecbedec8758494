"""Farthest points from hulls, compared with all pairs on made-up point sets."""

from __future__ import annotations

import numpy as np
import pytest

from peakflow.operators import farthest
from peakflow.operators.farthest import corners, farthest_locations

RNG = np.random.default_rng(11)
TURN = np.linspace(0, 2 * np.pi, 700)
SETS = {
    "diagonal": np.stack([np.arange(3000) * 0.01, 30 - np.arange(3000) * 0.01], axis=1),
    "lattice": np.stack(np.meshgrid(np.arange(40) * 0.1, np.arange(40) * 0.1), axis=-1).reshape(-1, 2),
    "normal": RNG.normal(size=(2000, 2)) * [1, 50] + 1e5,
    "circle": np.stack([np.cos(TURN), np.sin(TURN)], axis=1),
    "row": np.stack([np.arange(500) * 0.1, np.full(500, 7.3)], axis=1),
    "near": np.repeat(RNG.random((40, 2)), 3, axis=0) * (1 + np.tile([0, 2e-16, -1e-16], 40))[:, None],
    "pair": np.array([[0.1, 0.2], [0.3, 0.1]]),
    "one": np.array([[5.0, 5.0]]),
}


def all_pairs(at):
    return np.sqrt((at[:, None, 0] - at[None, :, 0]) ** 2 + (at[:, None, 1] - at[None, :, 1]) ** 2).max(axis=1)


@pytest.mark.parametrize("name", SETS)
def test_corners_hold_the_farthest_points(name):
    at = np.unique(SETS[name], axis=0)
    found = corners(at[:, 0], at[:, 1], float(np.hypot(*np.ptp(at, axis=0))))
    far = np.sqrt((at[:, None, 0] - at[None, found, 0]) ** 2 + (at[:, None, 1] - at[None, found, 1]) ** 2).max(axis=1)
    assert (far == all_pairs(at)).all()
    if name in ("diagonal", "lattice", "row", "normal"):
        assert len(found) <= 40


@pytest.mark.parametrize("rows", [farthest.ROWS, 300])
def test_hulls_are_merged_across_tasks(spark, monkeypatch, rows):
    monkeypatch.setattr(farthest, "ROWS", rows)
    sets = {i: np.unique(at, axis=0) for i, at in enumerate(SETS.values())}
    points = spark.createDataFrame([(i, float(x), float(y)) for i, at in sets.items() for x, y in at], "set_id long, x double, y double")
    found = {(r.set_id, r.x, r.y): r.far_dist for r in farthest_locations(points.repartition(16), ["set_id"]).collect()}
    assert found == {(i, x, y): far for i, at in sets.items() for (x, y), far in zip(at.tolist(), all_pairs(at).tolist())}
    assert farthest_locations(points.limit(0), ["set_id"]).count() == 0
