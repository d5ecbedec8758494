"""Steps that used to move or redo more than they need, on made-up points."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakflow import jobs
from peakflow.operators.ranking import group_rank
from peakflow.plans import sets
from peakflow.plans.profile import at_points
from test_jobs import copy_tables

REQUESTS = "request_id bigint, k int, cluster int, center_id bigint, n_points bigint, max_depth int"


def test_ranks_need_no_second_shuffle(spark):
    rows = spark.range(3000).selectExpr("if(id % 7 = 0, null, id % 3) g", "id", "hash(id) % 50 v")
    ranked = group_rank(rows, ["g"], [F.col("v").desc(), F.col("id")], "place", 5)
    assert "Exchange hashpartitioning" not in ranked._jdf.queryExecution().executedPlan().toString()
    groups = {}
    for r in sorted(ranked.collect(), key=lambda r: (-r.v, r.id)):
        groups.setdefault(r.g, []).append(r.place)
    assert len(groups) == 4 and all(places == list(range(1, len(places) + 1)) for places in groups.values())
    assert sum(map(len, groups.values())) == 3000


def test_only_shared_places_are_joined_with_points(spark):
    points = [(1, 1, 2.0, 2.0), (1, 2, 3.0, 3.0), (1, 3, 3.0, 3.0), (1, 4, -0.0, 5.0), (2, 5, 2.0, 2.0)]
    pts = spark.createDataFrame(points, "set_id long, point_id long, x double, y double")
    places = pts.groupBy("set_id", "x", "y").agg(F.count("*").alias("weight"), F.min("point_id").alias("loc_id")).checkpoint()
    # Points are left out here, so only those that share a place or lie on an axis can be missing.
    assert sorted(r.point_id for r in at_points(pts.limit(0), places, ["set_id"]).collect()) == [1, 5]
    found = at_points(pts, places, ["set_id"]).collect()
    assert sorted((r.set_id, r.point_id, str(r.x), str(r.y)) for r in found) == [(s, p, str(x), str(y)) for s, p, x, y in points]


def test_sets_are_clustered_once_after_edits(spark, scratch, monkeypatch):
    seen, run = [], sets.cluster_sets

    def watched(points, point_sets):
        seen.extend(r.set_id for r in points.select("set_id").distinct().collect())
        return run(points, point_sets)

    monkeypatch.setattr(sets, "cluster_sets", watched)
    jobs.refresh_clusters_after_edits(spark, copy_tables(scratch))
    assert seen and len(seen) == len(set(seen))
