"""The search for denser locations through a pyramid of cells, on made-up sets with many peaks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from peakflow.operators.denser import cells_to_search, lowest_cells, search_nearest

KEYS = ["set_id"]


def test_peaks_are_compared_with_few_locations(spark):
    rng = np.random.default_rng(7)
    n = 6000
    # Heights fall with the distance from the nearest of 400 peaks; one location lies far off.
    peaks = rng.random((400, 2)) * 100
    at = np.concatenate([peaks, np.round(rng.random((n - 401, 2)) * 100, 1), [[3e6, -7.0]]])
    gap = np.sqrt(((at[:, None] - peaks[None]) ** 2).sum(axis=2)).min(axis=1)
    height = np.where(gap == 0, 1000 + np.arange(n) % 400, np.round(900 - 50 * np.minimum(gap, 9)))
    rows = [(1, float(x), float(y), int(h), i) for i, ((x, y), h) in enumerate(zip(at, height))]
    cands = spark.createDataFrame(rows, "set_id long, x double, y double, density long, loc_id long").dropDuplicates(["x", "y"])
    cands = cands.unionByName(spark.createDataFrame([(2, 0.0, 0.0, 5, 1), (2, 0.0, 3.0, 9, 3), (2, 0.0, -3.0, 9, 2)], cands.schema)).checkpoint()
    pending = cands.where("density between 1000 and 1398 or loc_id = 5999 or density = 5").withColumn("cutoff", F.lit(0.5)).drop("loc_id").checkpoint()
    found = {(r.set_id, r.x, r.y): (r.parent_id, r.parent_dist) for r in search_nearest(pending, cands, KEYS).collect()}

    rows, expected = cands.collect(), {}
    for p in pending.collect():
        denser = [(float(np.sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2)), q.loc_id) for q in rows if q.set_id == p.set_id and q.density > p.density]
        dist, parent = min(denser)
        expected[p.set_id, p.x, p.y] = (parent, dist)
    assert len(expected) > 390 and found == expected

    places = lowest_cells(cands.where("density > 5").withColumn("side", F.lit(0.5)), KEYS)
    compared = cells_to_search(pending, places, KEYS).agg(F.sum("n")).first()[0]
    assert compared < pending.count() * cands.count() / 50
