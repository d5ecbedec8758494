"""How pairs within a radius are found, on made-up points."""

from __future__ import annotations

from peakflow.operators.neighbors import radius_pairs


def test_pairs_are_not_shuffled(spark):
    """Whatever is shuffled for pairs has a row per point and cell; nothing comes after the pairs are found."""
    points = spark.range(2000).selectExpr("1L set_id", "id point_id", "rand(1) x", "rand(2) y", "0.3D cutoff").checkpoint()
    plan = radius_pairs(points, ["set_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Exchange")
