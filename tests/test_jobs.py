"""Restart, sampling, approximation and plan-shape checks of the jobs."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peakflow import jobs
from peakflow.operators.neighbors import local_density

from conftest import tables
from helpers import assert_same_rows


def copy_tables(scratch):
    dst = f"{scratch}/t"
    # Contents only, since the originals may be read-only.
    os.makedirs(dst)
    for name in os.listdir(tables("sf0.001")):
        shutil.copyfile(f"{tables('sf0.001')}/{name}", f"{dst}/{name}")
    return dst


def test_resume_ignores_partial_attempts(spark, scratch):
    t = copy_tables(scratch)
    root = jobs._work_folder(spark, "resume_cluster_sets", t, ["points", "point_sets"])
    # A stopped earlier run: a half-written labelled attempt without its commit marker.
    partial = f"{root}/labelled/attempt-stopped"
    os.makedirs(partial)
    spark.range(5).write.mode("overwrite").parquet(partial + "/part")
    first = jobs.resume_cluster_sets(spark, t).toPandas()
    again = jobs.resume_cluster_sets(spark, t).toPandas()
    exp = jobs.cluster_sets(spark, t).toPandas()
    assert_same_rows(first, exp)
    assert_same_rows(again, exp)
    assert not first.duplicated(["set_id", "point_id"]).any()


def test_run_requests_rerun_skips_finished(spark, scratch):
    t = copy_tables(scratch)
    a = jobs.run_cluster_requests(spark, t).toPandas()
    b = jobs.run_cluster_requests(spark, t).toPandas()
    assert_same_rows(a, b)
    root = jobs._work_folder(spark, "run_cluster_requests", t, ["points", "point_sets", "cluster_requests"])
    assert len([n for n in os.listdir(f"{root}/results") if n.startswith("commit-")]) == 1


def test_sweep_samples_full_fraction_equals_clustering(spark):
    base = tables("sf0.001")
    s = jobs.sweep_samples(spark, base).toPandas()
    full = s[s.fraction == 1.0][["set_id", "cluster", "center_id", "n_points"]]
    lab = jobs.cluster_sets(spark, base).where(F.col("cluster").isNotNull())
    exp = lab.groupBy("set_id", "cluster").agg(F.max("center_id").alias("center_id"),
                                               F.count(F.lit(1)).alias("n_points")).toPandas()
    assert_same_rows(full.reset_index(drop=True), exp)
    sizes = s.groupby(["set_id", "fraction"]).n_sample.first().reset_index()
    for _, g in sizes.groupby("set_id"):
        assert (np.diff(g.sort_values("fraction").n_sample.values) >= 0).all()


def test_sweep_k_prefix_law(spark):
    s = jobs.sweep_k(spark, tables("sf0.001"), 3, 8).toPandas()
    for (sid, k), g in s.groupby(["set_id", "k"]):
        nxt = s[(s.set_id == sid) & (s.k == k + 1)]
        if len(nxt):
            a = dict(zip(g.cluster, g.center_id))
            b = dict(zip(nxt.cluster, nxt.center_id))
            assert all(b[c] == a[c] for c in a)


def test_approx_distinct_points(spark):
    base = tables("sf0.01")
    est = jobs.approx_distinct_points(spark, base)
    pts = spark.read.parquet(f"{base}/points.parquet")
    exact = (pts.groupBy("set_id", F.trunc(F.to_date("observed_at"), "month").alias("month"))
             .agg(F.countDistinct("point_id").alias("exact")))
    j = est.join(exact, ["set_id", "month"]).toPandas()
    assert len(j) == est.count() == exact.count()
    small = j[j.exact <= 1000]
    assert (small.n_points_est == small.exact).all()
    assert (abs(j.n_points_est - j.exact) <= 0.05 * j.exact).all()


def test_approx_jobs_cover_every_point(spark):
    base = tables("sf0.001")
    d = jobs.approx_local_density(spark, base).toPandas()
    ex = jobs.local_density(spark, base).toPandas()
    assert len(d) == len(ex)
    j = d.merge(ex, on=["set_id", "point_id"])
    assert (abs(j.density_est - j.density) <= 0.1 * j.density + 1).mean() >= 0.99
    a = jobs.approx_density_peaks(spark, base).toPandas()
    assert not a.duplicated(["set_id", "point_id"]).any()
    k = jobs.choose_k_auto(spark, base).toPandas()
    assert ((k.k >= 1) & (k.k <= 30)).all()


def rand_index(a, b) -> float:
    """Adjusted Rand index of two labellings: 1 if they agree, about 0 by chance."""
    pairs = lambda v: (v * (v - 1) / 2).sum()
    table = pd.crosstab(a.fillna(-1), b.fillna(-1)).to_numpy(float)
    both, one, two = pairs(table), pairs(table.sum(axis=0)), pairs(table.sum(axis=1))
    chance, most = one * two / max(pairs(table.sum()), 1), (one + two) / 2
    return 1.0 if most == chance else (both - chance) / (most - chance)


def test_approximate_labels_agree_with_exact_ones(spark):
    """On average 0.9 over all sets, and 0.9 in each of the five largest."""
    base = tables("sf0.01")
    exact, approx = (job(spark, base).select("set_id", "point_id", "center_id").toPandas()
                     for job in (jobs.cluster_sets, jobs.approx_density_peaks))
    both = exact.merge(approx, on=["set_id", "point_id"])
    assert len(both) == len(exact) == len(approx)
    agreed = {s: rand_index(g.center_id_x, g.center_id_y) for s, g in both.groupby("set_id")}
    assert sum(agreed.values()) / len(agreed) >= 0.9
    assert min(agreed[s] for s in both.set_id.value_counts().index[:5]) >= 0.9


def test_joins_of_a_crowded_cell_are_split(spark, monkeypatch):
    """Sizes are lowered to those of the test; a plain grid keeps the crowd in one cell."""
    from peakflow.operators import denser, neighbors
    monkeypatch.setattr(neighbors, "grid_factor", lambda locs, keys: locs.select(*keys, F.lit(1).alias("m")).distinct())
    lowered = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"}
    before = {key: spark.conf.get(key) for key in lowered}
    try:
        for key, value in lowered.items():
            spark.conf.set(key, value)
        pts = spark.range(0, 6000, 1, 16).selectExpr(
            "1L set_id", "id point_id", "if(id < 4000, rand(1), id * 10D) x", "rand(2) y", "1D cutoff")
        dens = neighbors.location_density(neighbors.locations(pts.checkpoint(), ["set_id"]), ["set_id"])
        for df in (dens, denser.within_side(dens.checkpoint(), ["set_id"])):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("bad", [dict(cutoff=0.0), dict(cutoff=float("inf")), dict(k=0),
                                 dict(delta_mode="nearest")])
def test_density_peaks_rejects_bad_parameters(spark, bad):
    with pytest.raises(ValueError):
        jobs.density_peaks(spark, tables("sf0.001"), **bad)


def test_plans_stay_in_the_jvm(spark):
    base = tables("sf0.001")
    from peakflow.plans.sets import set_points, profile_params
    from peakflow.operators.neighbors import location_density, locations
    ps = spark.read.parquet(f"{base}/point_sets.parquet")
    pts = set_points(jobs._clean(spark, base)).join(profile_params(ps).select("set_id", "cutoff"), "set_id")
    plan = location_density(locations(pts, ["set_id"]), ["set_id"])._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    late = jobs.late_point_report(spark, base)._jdf.queryExecution().executedPlan().toString()
    schema = late.split("ReadSchema:")[1].split("\n")[0]
    assert "tag" not in schema and "x:" not in schema and "truth" not in schema
