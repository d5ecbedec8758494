"""Labels down parent chains, parents among some locations only, and the shuffles of neighbour counts."""

from __future__ import annotations

import random

from peakflow.operators import assign
from peakflow.operators.denser import with_parents
from peakflow.session import stored


def test_chains_that_pass_between_tasks(spark, monkeypatch):
    """Every label equals that of a walk up the chain, and the other columns stay."""
    monkeypatch.setattr(assign, "ROWS", 20)
    rng = random.Random(4)
    parents, centres, rows = {}, {}, []
    for group in (1, 2):
        for i in range(300):
            # A long chain in one group, bushes with two roots in the other.
            parent = None if i < group else i - 1 if group == 1 else rng.randrange(i)
            rank = {0: 1, 40: 2, 41: 3}.get(i) if group == 1 or i else None
            parents[group, i], centres[group, i] = parent, rank
            rows.append((group, i, rng.random(), rng.random(), parent, rank))
    nodes = spark.createDataFrame(rows, "g int, point_id long, x double, y double, parent_id long, cluster int")
    found = assign.assign_clusters(nodes, ["g"]).collect()
    assert len(found) == len(rows)
    at = {(g, i): (x, y) for g, i, x, y, _, _ in rows}
    for r in found:
        i, depth = r.point_id, 0
        while centres[r.g, i] is None and parents[r.g, i] is not None:
            i, depth = parents[r.g, i], depth + 1
        label = centres[r.g, i]
        assert (r.x, r.y) == at[r.g, r.point_id] and r.root_id == i and r.cluster == label
        assert (r.depth, r.center_id) == ((depth, i) if label else (None, None))


def test_only_offered_locations_become_parents(spark):
    rng = random.Random(5)
    rows = [(1, rng.uniform(0, 9), rng.uniform(0, 9), 0.5, 0.1, i, rng.randrange(60), i % 3 == 0) for i in range(400)]
    dens = spark.createDataFrame(rows, "g int, x double, y double, cutoff double, side double, loc_id long, density long, offered boolean")
    found = with_parents(dens.transform(stored), ["g"]).collect()
    assert len(found) == len(rows)
    for r in found:
        above = [(((r.x - x) ** 2 + (r.y - y) ** 2) ** 0.5, i) for _, x, y, _, _, i, d, offered in rows if offered and d > r.density]
        assert r.parent_id == (min(above)[1] if above else None)
