"""Clustering of profiled groups: centres by gamma, labels by parent chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.operators.assign import assign_clusters
from peakflow.operators.peaks import mark_centers, peak_score, select_centers
from peakflow.operators.spread import per_group
from peakflow.plans.profile import density_profile
from peakflow.session import stored

# What labelling needs of a profile; gamma follows from density and delta.
SCORED_COLUMNS = ["point_id", "x", "y", "density", "parent_id", "delta"]
LABELLED_COLUMNS = [*SCORED_COLUMNS, "gamma", "is_center", "cluster", "depth", "center_id"]
# All that a labelling holds without the scores and places of its points.
LABELS = ["point_id", "parent_id", "is_center", "cluster", "depth", "center_id"]


def max_k(params: DataFrame, k_col: str = "k") -> int:
    """Largest k over the groups (a small aggregate; one Spark job)."""
    v = params.agg(F.max(k_col)).first()[0]
    return int(v) if v is not None else 0


def label_profile(profile: DataFrame, params: DataFrame, keys: list[str],
                  k_col: str = "k", k_bound: int | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """Pick centres and label every profiled point.

    ``profile`` is a stored table, since it is read several times.
    ``params``: keys and a k column (groups with NULL or k < 1 are dropped).
    Columns: keys, point_id, x, y, density, parent_id, delta, gamma,
    is_center, cluster, depth, center_id, root_id, and those of the profile named in ``kept``.
    """
    nodes = _nodes(profile, params, keys, k_col, k_bound, (*SCORED_COLUMNS, *kept))
    return peak_score(assign_clusters(nodes, keys)).select(*keys, *LABELLED_COLUMNS, "root_id", *kept)


def labels_only(profile: DataFrame, params: DataFrame, keys: list[str], k_bound: int | None = None) -> DataFrame:
    """``label_profile`` with no more columns than keys and ``LABELS``, so that less has to be moved."""
    nodes = _nodes(profile, params, keys, "k", k_bound, ("point_id", "x", "y", "parent_id"))
    return assign_clusters(nodes, keys, dropped=("x", "y")).select(*keys, *LABELS)


def _nodes(profile: DataFrame, params: DataFrame, keys: list[str], k_col: str, k_bound: int | None, columns: tuple[str, ...]) -> DataFrame:
    """Keys and ``columns`` of every profiled point, with is_center and the rank of centres as cluster."""
    ks = params.select(*keys, F.col(k_col).alias("k")).where(F.col("k") >= 1)
    bound = k_bound if k_bound is not None else max_k(ks)
    prof = peak_score(profile.join(ks, keys))
    # Few, so they are sent to the points, not the points to them.
    centers = select_centers(prof, keys, "k", max(bound, 1)).transform(per_group)
    return mark_centers(prof, centers, keys).select(*keys, *columns, "is_center", "cluster")


def cluster_groups(pts: DataFrame, params: DataFrame, keys: list[str], scores: bool = True) -> DataFrame:
    """Profile and label the groups of ``params`` (cutoff, delta_mode, include_self, k); without ``scores``, see ``labels_only``."""
    usable = params.where(F.col("k") >= 1)
    prof = density_profile(pts, usable, keys).select(*keys, *SCORED_COLUMNS).transform(stored)
    return label_profile(prof, usable, keys) if scores else labels_only(prof, usable, keys)
