"""Distance from each point to the farthest point of its group.

The farthest point from anywhere is a corner of the group's convex hull.  Every
task reduces the points it reads to the few that can be corners, group by group;
these are merged in rounds until each group has one hull.  The corners
are counted and, if few, sent to all points of the group.

Computed distances are rounded, so a point is left out only if others are
farther by more than rounding can change.  The results are those of comparing all pairs.

This operator runs a few Spark jobs when called.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.functions import distance
from peakflow.operators.spread import per_group
from peakflow.session import ship_package, stored

# Points that a task reduces at once.
ROWS = 500_000
# Corners broadcast when at most this many; otherwise a salted join.
BROADCAST_ROWS = 100_000
SALTS = 64
# Rounding changes squared distances by far less than this share of the greatest one.
ROUNDING = 1e-13


def _skyline(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Indices of the points that no other one exceeds in both u and v."""
    order = np.lexsort((-v, -u))
    height = v[order]
    above = np.concatenate([[-np.inf], np.maximum.accumulate(height)[:-1]])
    return order[height > above]


def _chain(x: np.ndarray, y: np.ndarray, reach: float) -> list[int]:
    """Indices of the upper corners of points sorted by x, then y.

    b is left out between a and c if, seen from any point within ``reach``, a or
    c is farther: b divides the line from a to c into parts whose product
    exceeds what b gains by lying above it.
    """
    kept: list[int] = []
    spare = ROUNDING * reach * reach
    for c in range(len(x)):
        while len(kept) > 1:
            a, b = kept[-2], kept[-1]
            acx, acy, abx, aby = x[c] - x[a], y[c] - y[a], x[b] - x[a], y[b] - y[a]
            squared = acx * acx + acy * acy
            along = (acx * abx + acy * aby) / squared
            above = (acx * aby - acy * abx) / squared ** 0.5
            if along * (1 - along) * squared <= 2 * max(above, 0.0) * reach + spare:
                if above >= 0 or min(abx * abx + aby * aby, (x[c] - x[b]) ** 2 + (y[c] - y[b]) ** 2) <= spare:
                    break
            kept.pop()
        kept.append(c)
    return kept


def corners(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
    """Indices of the points that can be farthest from a point at most ``reach`` away from all of them."""
    some = np.unique(np.concatenate([_skyline(sx * x, sy * y) for sx in (1, -1) for sy in (1, -1)]))
    some = some[np.lexsort((y[some], x[some]))]
    upper, lower = (_chain(x[some].tolist(), (side * y[some]).tolist(), reach) for side in (1, -1))
    return some[np.union1d(upper, lower).astype(int)]


def _reduced(frame: pd.DataFrame) -> pd.DataFrame:
    """The possible corners of one group."""
    return frame.iloc[corners(frame["x"].to_numpy(), frame["y"].to_numpy(), float(frame["reach"].iloc[0]))]


def hull_corners(locs: DataFrame, keys: list[str]) -> DataFrame:
    """The points of each group that can be farthest from one of its points: keys, c_x, c_y."""
    ship_package(locs.sparkSession)
    sides = [F.max(c) - F.min(c) for c in ("x", "y")]
    reach = per_group(locs.groupBy(*keys).agg(F.hypot(*sides).alias("reach")))
    points = locs.select(*keys, "x", "y").join(reach, keys)

    def each(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_reduced(frame.iloc[rows]) for rows in frame.groupby(keys, dropna=False, sort=False).indices.values()]) if len(frame) else frame

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows >= ROWS:
                yield each(pd.concat(held))
                held, rows = [], 0
        if held:
            yield each(pd.concat(held))

    left = points.mapInPandas(reduce, points.schema).transform(stored)
    most, before = _largest(left, keys), float("inf")
    # A group with too many corners for one task is merged in parts, as long as that makes it much smaller.
    while ROWS < most < before / 2:
        parts = F.pmod(F.xxhash64("x", "y"), F.lit(-(-most // ROWS) * 2)).alias("part")
        left = left.select("*", parts).groupBy(*keys, "part").applyInPandas(lambda frame: _reduced(frame.drop(columns="part")), points.schema).transform(stored)
        most, before = _largest(left, keys), most
    if most <= ROWS:
        left = left.groupBy(*keys).applyInPandas(_reduced, points.schema)
    return left.select(*keys, F.col("x").alias("c_x"), F.col("y").alias("c_y"))


def _largest(df: DataFrame, keys: list[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_farthest(locs: DataFrame, keys: list[str]) -> DataFrame:
    """``locs`` with far_dist, the distance to the farthest location of the group (0 when alone).

    ``locs`` holds one row per distinct (keys, x, y); coincident points are
    at distance 0 from each other, which the max already allows for.
    """
    cand = hull_corners(locs, keys).transform(stored)
    if cand.count() <= BROADCAST_ROWS:
        # A row per group, so that the locations stay where they are.
        corners_of = cand.groupBy(*keys).agg(F.collect_list(F.struct("c_x", "c_y")).alias("corners"))
        far = F.array_max(F.transform("corners", lambda c: distance(F.col("x"), F.col("y"), c["c_x"], c["c_y"])))
        return locs.join(F.broadcast(corners_of), keys).select(*locs.columns, far.alias("far_dist"))
    place = [*keys, "x", "y"]
    salted = locs.select(*place, F.pmod(F.xxhash64("x", "y"), F.lit(SALTS)).alias("salt"))
    copies = cand.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    far = F.max(distance(F.col("x"), F.col("y"), F.col("c_x"), F.col("c_y"))).alias("far_dist")
    return locs.join(salted.join(copies, [*keys, "salt"]).groupBy(*place).agg(far), place)


def farthest_locations(locs: DataFrame, keys: list[str]) -> DataFrame:
    """far_dist for every location: keys, x, y, far_dist; see ``with_farthest``."""
    return with_farthest(locs.select(*keys, "x", "y"), keys)
