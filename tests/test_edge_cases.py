"""Changed and empty inputs, large k, large counts and choosing k on small made-up tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from peakflow import jobs
from peakflow.operators.peaks import select_centers
from peakflow.plans.profile import density_profile

from helpers import assert_same_rows
from test_jobs import copy_tables


def test_restarted_job_notices_changed_and_empty_inputs(spark, scratch):
    t = copy_tables(scratch)
    first = jobs.resume_cluster_sets(spark, t)
    assert dict(first.dtypes)["set_id"] == "bigint"
    for rows in (1200, 0):
        table = pq.read_table(f"{t}/points.parquet")
        pq.write_table(table.slice(0, rows), f"{t}/points.parquet")
        spark.catalog.refreshByPath(t)
        again = jobs.resume_cluster_sets(spark, t).toPandas()
        assert_same_rows(again, jobs.cluster_sets(spark, t).toPandas())
        assert (len(again) == 0) == (rows == 0)


def test_many_centers(spark):
    """k beyond the size up to which Spark limits groups in a window."""
    profile = spark.range(2500).selectExpr("1 set_id", "id point_id", "1L density", "0D delta", "cast(id % 1250 as double) gamma", "2000 k")
    rows = select_centers(profile, ["set_id"], "k", 2000).orderBy("cluster").collect()
    assert [r.point_id for r in rows] == [i for g in range(1249, 249, -1) for i in (g, g + 1250)]
