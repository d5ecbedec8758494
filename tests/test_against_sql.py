"""Every job with a brute-force SQL definition equals it on real tables.

The SQL compares all pairs of points per set in DuckDB; the jobs use grid
joins, radius doubling, skylines and pointer doubling in Spark.
"""

from __future__ import annotations

import os

import pytest

from peakflow import jobs, streaming
from peakflow.brute_force_sql import brute_force_queries

from conftest import tables
from helpers import assert_same_rows, duck

SLOW = {"sweep_k", "run_cluster_requests", "label_changes", "refresh_clusters_after_edits",
        "delta_mode_comparison"}


def job(name):
    return getattr(jobs, name, None) or getattr(streaming, name)


def folders():
    out = ["sf0.001"]
    if os.path.isdir(tables("odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(brute_force_queries()))
def test_matches_sql(spark, name, folder):
    base = tables(folder)
    if folder == "odd" and name in SLOW and not os.environ.get("PEAKFLOW_FULL_TESTS"):
        pytest.skip("set PEAKFLOW_FULL_TESTS=1 for the slow queries on the odd tables")
    got = job(name)(spark, base).toPandas()
    exp = duck(base).execute(brute_force_queries()[name]).df()
    assert_same_rows(got, exp)
