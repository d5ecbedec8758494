"""Laws of the operators on small random point sets, checked against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peakflow.operators.assign import inherit_label
from peakflow.operators.neighbors import local_density, radius_pairs
from peakflow.plans.cluster import cluster_groups

# Coordinates on a coarse lattice make coincident points and exact distance ties common.
coord = st.integers(min_value=-6, max_value=6).map(lambda v: v / 4)
point_sets = st.lists(st.tuples(coord, coord), min_size=1, max_size=25)
SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, pts, cutoff=1.0, set_id=7):
    return spark.createDataFrame([(set_id, i + 1, float(x), float(y), cutoff) for i, (x, y) in enumerate(pts)],
                                 "set_id long, point_id long, x double, y double, cutoff double")


def brute(pts, cutoff):
    n = len(pts)
    d = [[math.sqrt((pts[i][0] - pts[j][0]) ** 2 + (pts[i][1] - pts[j][1]) ** 2) for j in range(n)] for i in range(n)]
    dens = [sum(1 for j in range(n) if d[i][j] < cutoff) for i in range(n)]
    parent = []
    for i in range(n):
        c = [(d[i][j], j + 1) for j in range(n) if dens[j] > dens[i]]
        parent.append(min(c)[1] if c else None)
    return d, dens, parent


@settings(**SETTINGS)
@given(point_sets)
def test_pairs_and_density(spark, pts):
    df = frame(spark, pts)
    pairs = {(r["point_id"], r["neighbor_id"]): r["dist"] for r in radius_pairs(df, ["set_id"]).collect()}
    assert all(pairs[(b, a)] == dd for (a, b), dd in pairs.items())
    assert all((i, i) in pairs for i in range(1, len(pts) + 1))
    dens = {r["point_id"]: r["density"] for r in local_density(df, ["set_id"]).collect()}
    assert sum(dens.values()) == len(pairs)
    _, bd, _ = brute(pts, 1.0)
    assert [dens[i + 1] for i in range(len(pts))] == bd


@settings(**SETTINGS)
@given(point_sets, st.integers(min_value=1, max_value=4))
def test_labels(spark, pts, k):
    df = frame(spark, pts).drop("cutoff")
    params = spark.createDataFrame([(7, 1.0, "nearest_denser", True, k)],
                                   "set_id long, cutoff double, delta_mode string, include_self boolean, k int")
    lab = cluster_groups(df, params, ["set_id"]).collect()
    by = {r["point_id"]: r for r in lab}
    _, bd, bp = brute(pts, 1.0)
    assert [by[i + 1]["parent_id"] for i in range(len(pts))] == bp
    assert sum(r["is_center"] for r in lab) == min(k, len(pts))
    for r in lab:
        if r["parent_id"] is not None:
            assert by[r["parent_id"]]["density"] > r["density"]
        if r["cluster"] is not None and not r["is_center"]:
            p = by[r["parent_id"]]
            assert p["cluster"] == r["cluster"] and p["depth"] == r["depth"] - 1
    # enough single hops reproduce the propagated labels
    nodes = spark.createDataFrame(
        [(7, r["point_id"], r["parent_id"], r["cluster"] if r["is_center"] else None) for r in lab],
        "set_id long, point_id long, parent_id long, cluster int")
    for _ in range(len(pts)):
        nodes = inherit_label(nodes, ["set_id"]).checkpoint()
    hop = {r["point_id"]: r["cluster"] for r in nodes.collect()}
    assert hop == {r["point_id"]: r["cluster"] for r in lab}


def test_partition_count_does_not_matter(spark):
    pts = [((i * 37) % 23 / 4, (i * 11) % 19 / 4) for i in range(120)]
    df = frame(spark, pts).drop("cutoff")
    params = spark.createDataFrame([(7, 1.0, "farthest", True, 3)],
                                   "set_id long, cutoff double, delta_mode string, include_self boolean, k int")
    a = sorted(tuple(r) for r in cluster_groups(df.repartition(1), params, ["set_id"]).collect())
    b = sorted(tuple(r) for r in cluster_groups(df.repartition(13), params, ["set_id"]).collect())
    assert a == b
