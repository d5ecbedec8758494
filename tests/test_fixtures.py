"""Golden fixtures: tiny point sets whose results are worked out by hand."""

from __future__ import annotations

import pytest

from peakflow.plans.cluster import cluster_groups

# (id, x, y, density, parent_id, cluster in mode farthest, cluster in mode nearest_denser)
TWO_STARS = (2, [
    (1, 1, 1, 5, None, 1, 1), (2, 1.75, 1, 2, 1, 1, 1), (3, 0.25, 1, 2, 1, 1, 1),
    (4, 1, 1.75, 2, 1, 1, 1), (5, 1, 0.25, 2, 1, 1, 1), (6, 8, 8, 3, 1, 2, 2),
    (7, 8.75, 8, 2, 6, 2, 2), (8, 7.25, 8, 2, 6, 2, 2), (9, 4, 4, 1, 2, 1, 1)])
MODE_SPLIT = (2, [
    (1, 0, 0, 3, 2, 2, 1), (2, 0.5, 0, 4, 3, 2, 1), (3, 0.875, 0, 5, None, 1, 1),
    (4, 1.25, 0, 4, 3, 1, 1), (5, 1.75, 0, 3, 4, 1, 1), (6, 9, 0, 2, 7, 1, 2),
    (7, 9.75, 0, 3, 4, 1, 2), (8, 10.5, 0, 2, 7, 1, 2)])
TIED_ROOTS = (1, [(1, 0, 0, 2, None, 1, 1), (2, 0.5, 0, 2, None, None, None), (3, 5, 0, 1, 2, None, None)])
BOUNDARY = (2, [(1, 0, 0, 2, None, 1, 1), (2, 0, 0, 2, None, 2, 2), (3, 1, 0, 1, 1, 1, 1)])
SINGLE = (1, [(1, 3, 4, 1, None, 1, 1)])
FIXTURES = {"two_stars": TWO_STARS, "mode_split": MODE_SPLIT, "tied_roots": TIED_ROOTS,
            "boundary": BOUNDARY, "single": SINGLE}


def run(spark, rows, k, mode, cutoff=1.0, include_self=True):
    pts = spark.createDataFrame([(1, r[0], float(r[1]), float(r[2])) for r in rows],
                                "set_id long, point_id long, x double, y double")
    params = spark.createDataFrame([(1, cutoff, mode, include_self, k)],
                                   "set_id long, cutoff double, delta_mode string, include_self boolean, k int")
    return {r["point_id"]: r for r in cluster_groups(pts, params, ["set_id"]).collect()}


@pytest.mark.parametrize("name", sorted(FIXTURES))
@pytest.mark.parametrize("mode", ["farthest", "nearest_denser"])
def test_fixture(spark, name, mode):
    k, rows = FIXTURES[name]
    got = run(spark, rows, k, mode)
    assert sorted(got) == [r[0] for r in rows]
    for pid, x, y, dens, parent, c_far, c_near in rows:
        r = got[pid]
        assert r["density"] == dens, (pid, r)
        assert r["parent_id"] == parent, (pid, r)
        assert r["cluster"] == (c_far if mode == "farthest" else c_near), (pid, r)
        assert (r["depth"] is None) == (r["cluster"] is None)


def test_delta_values(spark):
    got = run(spark, TWO_STARS[1], 2, "nearest_denser")
    assert got[9]["delta"] == pytest.approx(3.75)
    assert got[6]["delta"] == pytest.approx(9.899494936611665)
    far = run(spark, TWO_STARS[1], 2, "farthest")
    assert far[1]["delta"] == pytest.approx(10.443299287102711)


def test_near_cutoff_in_doubles(spark):
    # 1.13 - 0.13 is 0.9999999999999999 in doubles, so the pair is inside the cutoff.
    got = run(spark, [(1, 0.13, 0), (2, 1.13, 0)], 1, "nearest_denser")
    assert got[1]["density"] == 2 and got[2]["density"] == 2


def test_exclude_self(spark):
    got = run(spark, TWO_STARS[1], 2, "nearest_denser", include_self=False)
    assert got[1]["density"] == 4 and got[9]["density"] == 0
    assert got[2]["parent_id"] == 1


def test_k_above_n(spark):
    got = run(spark, MODE_SPLIT[1], 20, "nearest_denser")
    assert all(r["is_center"] and r["depth"] == 0 for r in got.values())
    assert sorted(r["cluster"] for r in got.values()) == list(range(1, 9))


def test_empty_input(spark):
    assert run(spark, [], 3, "nearest_denser") == {}


def test_lattice_and_circle(spark):
    import math
    lattice = [(i * 10 + j, float(i), float(j)) for i in range(10) for j in range(10)]
    got = run(spark, lattice, 3, "nearest_denser", cutoff=1.5)
    assert len(got) == 100
    circle = [(i, 5 * math.cos(2 * math.pi * i / 60), 5 * math.sin(2 * math.pi * i / 60)) for i in range(60)]
    got = run(spark, circle, 2, "farthest", cutoff=1.0)
    assert all(r["delta"] == pytest.approx(10.0, rel=1e-3) for r in got.values())


def test_generator_matches_documented_rows(spark):
    from peakflow.sources.generator import random_points
    rows = random_points(spark, 3).orderBy("id").collect()
    assert [(r["id"], r["x"], r["y"]) for r in rows] == [(1, 8.88, 7.64), (2, 3.57, 7.55), (3, 6.40, 2.74)]


def test_as_points_rejects_bad_rows(spark):
    from peakflow.sources.generator import as_points
    ok = spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 2.0)], "id long, x double, y double")
    assert as_points(ok).count() == 2
    for rows in ([(1, 0.0, 1.0), (1, 1.0, 2.0)], [(1, float("nan"), 1.0)], [(None, 0.0, 1.0)]):
        with pytest.raises(ValueError):
            as_points(spark.createDataFrame(rows, "id long, x double, y double"))
