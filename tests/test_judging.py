"""Cluster histories and tuned parameters against clustering every month and every candidate on its own."""

from __future__ import annotations

import itertools

import pandas as pd

from peakflow import jobs
from peakflow.brute_force_sql import CLUSTER_SETS_SQL

from conftest import tables
from helpers import assert_same_rows, duck

CURRENT_TRUTH_SQL = """
SELECT point_id, max(truth) AS truth FROM (
  SELECT point_id, truth, rank() OVER (PARTITION BY point_id ORDER BY ingested_at DESC,
         CASE WHEN isnan(x) THEN NULL ELSE x END DESC NULLS LAST, CASE WHEN isnan(y) THEN NULL ELSE y END DESC NULLS LAST) AS place
  FROM points) WHERE place = 1 GROUP BY point_id"""


def labels(con):
    return con.execute(CLUSTER_SETS_SQL).df().astype({"cluster": "float64"})


def snapshots(base):
    con = duck(base)
    con.execute("SET TimeZone = 'UTC'")
    months = [r[0] for r in con.execute("SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS m FROM points ORDER BY m").fetchall()]
    for month in months:
        con.execute(f"CREATE OR REPLACE VIEW points AS SELECT * FROM '{base}/points.parquet' "
                    f"WHERE ingested_at < (DATE '{month}' + INTERVAL 1 MONTH)::TIMESTAMPTZ")
        yield month, labels(con)


def expected_history(base):
    rows, before = [], {}
    for month, lab in snapshots(base):
        now = {(r.set_id, r.point_id): r.cluster for r in lab.itertuples()}
        for (set_id, cluster), part in lab[lab.cluster.notna()].groupby(["set_id", "cluster"]):
            earlier = [before.get((set_id, p), "new") for p in part.point_id]
            held = pd.Series([c for c in earlier if c != "new" and not pd.isna(c)], dtype=float).value_counts()
            top = min(((-n, c) for c, n in held.items()), default=(0, None))
            rows.append((set_id, month, int(cluster), int(part.center_id.iloc[0]), len(part), top[1], -top[0], earlier.count("new")))
        before = now
    return pd.DataFrame(rows, columns=["set_id", "month", "cluster", "center_id", "n_points", "from_cluster", "n_shared", "n_new"])


def test_history_equals_clustering_every_month(spark):
    base = tables("sf0.001")
    found = jobs.cluster_history(spark, base)
    assert dict(found.dtypes) == {"set_id": "bigint", "month": "date", "cluster": "int", "center_id": "bigint", "n_points": "bigint",
                                  "from_cluster": "int", "n_shared": "bigint", "n_new": "bigint"}
    assert_same_rows(found.toPandas(), expected_history(base))


def agreeing(part):
    """Pairs of compared points on which labels and truth agree, by looking at each pair."""
    rows = list(zip(part.cluster, part.truth))
    return sum((a[0] == b[0]) == (a[1] == b[1]) for a, b in itertools.combinations(rows, 2))


def test_tuned_parameters_equal_trying_every_candidate(spark):
    base, shares, ks = tables("sf0.001"), (0.02, 0.1), range(3, 8)
    con = duck(base)
    truth = con.execute(CURRENT_TRUTH_SQL).df()
    tried = {}
    for share, k in itertools.product(shares, ks):
        con.execute(f"CREATE OR REPLACE VIEW point_sets AS SELECT * REPLACE ({share}::DOUBLE * extent AS cutoff, {k} AS k, 'nearest_denser' AS delta_mode) "
                    f"FROM '{base}/point_sets.parquet' WHERE isfinite(extent) AND extent > 0")
        lab = labels(con).merge(truth, on="point_id")
        for set_id, part in lab[lab.truth.notna()].groupby("set_id"):
            n = len(part)
            if n > 1:
                # NaN, the label of unlabelled points, differs from itself.
                tried.setdefault(set_id, []).append((-agreeing(part), k, share, n))
    best = {s: min(found) for s, found in tried.items()}
    extent = dict(con.execute("SELECT set_id, extent FROM point_sets").fetchall())
    expected = pd.DataFrame([(s, share * extent[s], k, n, -a / (n * (n - 1) / 2)) for s, (a, k, share, n) in best.items()],
                            columns=["set_id", "cutoff", "k", "n_compared", "pair_agreement"])
    found = jobs.tune_set_parameters(spark, base, shares, min(ks), max(ks))
    assert dict(found.dtypes) == {"set_id": "bigint", "cutoff": "double", "k": "int", "n_compared": "bigint", "pair_agreement": "double"}
    assert_same_rows(found.toPandas(), expected)
