"""Densities and parents in groups that are cut into strips, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from peakflow.operators import strips
from peakflow.operators.denser import densities_and_parents, nearest_denser_locations
from peakflow.operators.neighbors import densities

KEYS = ["set_id"]


@pytest.mark.parametrize("strip, most", [(60, 10_000), (60, 250), (10_000, 10_000)])
def test_strips_lose_no_neighbour(spark, monkeypatch, strip, most):
    """Small strips; in the second case group 2, whose cutoff is wide, has to be left to the grid."""
    monkeypatch.setattr(strips, "STRIP", strip)
    monkeypatch.setattr(strips, "MOST", most)
    rng, rows = np.random.default_rng(4), []
    for group, cutoff in ((1, 0.125), (2, 0.9), (3, 1e-13)):
        at = np.unique(np.round(rng.random((400, 2)) * 32) / 32 - 0.25, axis=0)
        at[0] = 1e7, -999.0
        rows += [(group, float(x), float(y), cutoff, int(rng.integers(1, 4)), group * 1000 + i) for i, (x, y) in enumerate(at)]
    locs = spark.createDataFrame(rows, "set_id long, x double, y double, cutoff double, weight long, loc_id long").checkpoint()
    dens = densities(locs, KEYS).checkpoint()
    density = {r.loc_id: r.density for r in dens.collect()}
    parents = {(r.set_id, r.x, r.y): (r.parent_dist, r.parent_id) for r in nearest_denser_locations(dens, KEYS).collect()}
    for group, x, y, cutoff, _, place in rows:
        near = [(float(np.sqrt((x - r[1]) ** 2 + (y - r[2]) ** 2)), r[5], r[4]) for r in rows if r[0] == group]
        assert density[place] == sum(weight for d, _, weight in near if d < cutoff)
        denser = [(d, other) for d, other, _ in near if density[other] > density[place]]
        assert parents.get((group, x, y)) == (min(denser) if denser else None)
    assert len(density) == len(rows)


def test_neighbours_are_not_copied_to_cells(spark):
    """A location with many neighbours is shuffled once, not to every cell on the edge of its cutoff."""
    locs = spark.range(20_000).selectExpr("1L set_id", "rand(1) x", "rand(2) y", "0.3D cutoff", "1L weight", "id loc_id").checkpoint()
    plan = densities(locs, KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_large_sets_with_wide_cutoffs_stay_in_strips(spark):
    """On the grid, every one of these locations would be copied to hundreds of cells."""
    locs = spark.range(1_600_000).selectExpr("1L set_id", "rand(1) x", "rand(2) y", "1D cutoff", "1L weight", "id loc_id").checkpoint()
    assert strips.in_strips(locs, KEYS)[1] is None


@pytest.mark.parametrize("strip, most", [(60, 10_000), (60, 250), (10_000, 10_000)])
@pytest.mark.parametrize("ranked", [False, True])
def test_densities_and_parents_in_one_step(spark, monkeypatch, strip, most, ranked):
    """Parents near a cut need the densities of locations up to two cutoffs away."""
    monkeypatch.setattr(strips, "STRIP", strip)
    monkeypatch.setattr(strips, "MOST", most)
    rng, rows = np.random.default_rng(6), []
    for group, cutoff in ((1, 0.125), (2, 0.5)):
        at = np.unique(np.round(rng.random((400, 2)) * 32) / 32 - 0.25, axis=0)
        rows += [(group, float(x), float(y), cutoff, int(rng.integers(1, 4)), group * 1000 + i) for i, (x, y) in enumerate(at)]
    locs = spark.createDataFrame(rows, "set_id long, x double, y double, cutoff double, weight long, loc_id long").checkpoint()
    found = {r.loc_id: r for r in densities_and_parents(locs, KEYS, ranked).collect()}
    assert len(found) == len(rows)
    height = {i: (r.density, -i if ranked else 0) for i, r in found.items()}
    for group, x, y, cutoff, _, place in rows:
        near = [(float(np.sqrt((x - r[1]) ** 2 + (y - r[2]) ** 2)), r[5], r[4]) for r in rows if r[0] == group]
        assert found[place].density == sum(weight for d, _, weight in near if d < cutoff)
        higher = [(d, other) for d, other, _ in near if height[other] > height[place]]
        assert (found[place].parent_dist, found[place].parent_id) == (min(higher) if higher else (None, None))
