"""Density profile of grouped points: density, parent, far_dist, delta, gamma.

The profile does not depend on k.  It is computed on collapsed locations
(one row per distinct coordinate pair of a group) and then joined back to
the points, so a spot where a large share of a group coincides costs one
location row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.operators.denser import densities_and_parents
from peakflow.operators.farthest import with_farthest
from peakflow.operators.neighbors import locations
from peakflow.operators.peaks import peak_score, separation
from peakflow.operators.spread import per_group
from peakflow.session import checkpoint_root, stored

PROFILE_COLUMNS = ["point_id", "x", "y", "density", "parent_id", "parent_dist",
                   "far_dist", "delta", "gamma"]


def location_profile(pts: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Per location: density, parent_id, parent_dist and far_dist.

    ``pts``: keys, point_id, x, y and optionally weight.
    ``params``: keys, cutoff, include_self.
    Runs Spark jobs (materialises the density table and loops for parents).
    """
    checkpoint_root(pts.sparkSession)
    # Dealt out by location, since the join may leave a whole group in one partition.
    p = pts.join(params.select(*keys, "cutoff"), keys).repartition(*keys, "x", "y")
    locs = locations(p, keys).transform(stored)

    # Without its own point, every density is one less; the order stays the same.
    own = F.when(F.col("include_self"), 0).otherwise(1)
    found = with_farthest(densities_and_parents(locs, keys), keys).join(params.select(*keys, "include_self"), keys)
    return found.withColumn("density", F.col("density") - own).select(
        *keys, "x", "y", "loc_id", "weight", "density", "parent_id", "parent_dist", "far_dist")


def at_points(pts: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """``pts`` (keys, point_id, x, y) with the further columns of ``places`` (keys, x, y, loc_id, weight, ...).

    The row of a place with a single point is that point's row already, so points are
    only joined where several share a place.  ``places`` is read twice.
    """
    # The sign of a zero is known to the points alone.
    single = (F.col("weight") == 1) & (F.col("x") != 0) & (F.col("y") != 0)
    others = [c for c in places.columns if c not in (*keys, "x", "y")]
    shared = pts.select(*keys, "point_id", "x", "y").join(per_group(places.where(~single)), [*keys, "x", "y"])
    alone = places.where(single).select(*keys, F.col("loc_id").alias("point_id"), "x", "y", *others)
    return alone.unionByName(shared)


def point_profile(pts: DataFrame, locprof: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Join the location profile back to the points and add delta and gamma."""
    scored = separation(locprof.join(params.select(*keys, "delta_mode"), keys))
    return peak_score(at_points(pts, scored, keys)).select(*keys, *PROFILE_COLUMNS)


def density_profile(pts: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Profile of every point of the groups in ``params``.

    ``params``: keys, cutoff, delta_mode ('nearest_denser' or 'farthest'),
    include_self.  Points of groups missing from ``params`` are left out.
    Columns: keys, point_id, x, y, density, parent_id, parent_dist, far_dist, delta, gamma.
    """
    pts = pts.join(params.select(*keys), keys, "left_semi")
    return point_profile(pts, location_profile(pts, params, keys), params, keys)
