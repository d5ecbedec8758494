"""Dense groups: the refined density grid and the nearest denser search against brute force.

The points are made up for the test: lattice coordinates, so coincident
points, exact distance ties and pairs at exactly the cutoff are common.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakflow.operators import neighbors
from peakflow.operators.neighbors import grid_factor, local_density, locations
from peakflow.plans.profile import density_profile

KEYS = ["set_id"]


def lattice_points(seed: int, n: int, step: float, scale: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.round(rng.random((n, 2)) * scale / step) * step


def groups() -> dict[int, tuple[np.ndarray, float]]:
    return {
        # Cutoff spanning most of the extent: every pair is a neighbour pair.
        1: (lattice_points(1, 2500, 1 / 64, 1.0), 0.9),
        # Cutoff a multiple of the lattice step: many pairs exactly at the cutoff.
        2: (lattice_points(2, 1500, 1 / 16, 1.0), 0.25),
        # Sparse group, far from the origin.
        3: (lattice_points(3, 300, 0.5, 40.0) + 1000.0, 1.5),
    }


def frame(spark):
    rows = []
    pid = 0
    for g, (pts, cutoff) in groups().items():
        for x, y in pts:
            pid += 1
            rows.append((g, pid, float(x), float(y), cutoff))
    return spark.createDataFrame(rows, "set_id long, point_id long, x double, y double, cutoff double")


def brute() -> dict[int, tuple[int, int | None, float | None]]:
    """point_id -> (density, parent_id, parent_dist), all pairs in numpy."""
    out = {}
    pid0 = 0
    for pts, cutoff in groups().values():
        n = len(pts)
        ids = np.arange(pid0 + 1, pid0 + n + 1)
        d = np.sqrt((pts[:, None, 0] - pts[None, :, 0]) ** 2 + (pts[:, None, 1] - pts[None, :, 1]) ** 2)
        dens = (d < cutoff).sum(axis=1)
        for i in range(n):
            denser = dens > dens[i]
            if not denser.any():
                out[int(ids[i])] = (int(dens[i]), None, None)
                continue
            dd = np.where(denser, d[i], np.inf)
            md = dd.min()
            j = int(ids[(dd == md)].min())
            out[int(ids[i])] = (int(dens[i]), j, float(md))
        pid0 += n
    return out


@pytest.fixture(scope="module")
def expected():
    return brute()


def test_dense_group_gets_a_finer_grid(spark):
    m = {r["set_id"]: r["m"] for r in grid_factor(locations(frame(spark), KEYS), KEYS).collect()}
    assert m[1] > 1
    assert m[3] == 1


@pytest.mark.parametrize("x, y", [(0, 0), (5, -3), (-7, 12)])
def test_nested_cells_cover_the_inside_once(x, y):
    m = 16
    covered = []
    for level in (2, 4, 8, 16):
        size = m // level
        ax, ay = x // size, y // size
        for px, py, dx, dy in neighbors.inside_offsets(level):
            if (px, py) == (ax % 2, ay % 2):
                covered += [((ax + dx) * size + i - x, (ay + dy) * size + j - y) for i in range(size) for j in range(size)]
    dx, dy = np.mgrid[-m:m + 1, -m:m + 1].reshape(2, -1)
    inside = neighbors._inside(dx, dy, m)
    assert sorted(covered) == sorted(zip(dx[inside], dy[inside]))


def test_work_grows_with_the_factor_not_its_square():
    for m in neighbors.FACTORS[3:]:
        assert len(neighbors.edge_offsets(m)) < 20 * m and len(neighbors.inside_offsets(m)) / 4 < 10 * m


@pytest.mark.parametrize("copy_cost", [0.01, 1.0, neighbors.COPY_COST])
def test_density_matches_brute_force(spark, expected, monkeypatch, copy_cost):
    monkeypatch.setattr(neighbors, "COPY_COST", copy_cost)
    got = {r["point_id"]: r["density"] for r in local_density(frame(spark), KEYS).collect()}
    assert got == {p: v[0] for p, v in expected.items()}


@pytest.mark.parametrize("copy_cost", [0.01, neighbors.COPY_COST])
def test_parents_match_brute_force(spark, expected, monkeypatch, copy_cost):
    monkeypatch.setattr(neighbors, "COPY_COST", copy_cost)
    pts = frame(spark)
    params = pts.select("set_id", "cutoff").distinct().select(
        "set_id", "cutoff", F.lit("nearest_denser").alias("delta_mode"), F.lit(True).alias("include_self"))
    prof = density_profile(pts.drop("cutoff"), params, KEYS).collect()
    assert len(prof) == len(expected)
    for r in prof:
        dens, parent, dist = expected[r["point_id"]]
        assert r["density"] == dens
        assert r["parent_id"] == parent, r["point_id"]
        if dist is None:
            assert r["parent_dist"] is None
        else:
            assert abs(r["parent_dist"] - dist) <= 1e-12 * max(1.0, dist)
