"""Per-set jobs: every point set clustered with its own parameters.

Inputs are the raw ``points`` and ``point_sets`` tables; the points are
cleaned first (``peakflow.sources.points.clean_points``).  The group key is
``set_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.operators.denser import nearest_denser_locations
from peakflow.operators.farthest import farthest_locations
from peakflow.operators.neighbors import densities, locations, radius_pairs
from peakflow.plans.cluster import cluster_groups, label_profile
from peakflow.plans.profile import density_profile
from peakflow.sources.sets import MODES, resolve_set_parameters
from peakflow.functions import is_finite
from peakflow.session import stored

KEYS = ["set_id"]


def set_points(clean: DataFrame) -> DataFrame:
    """The clean points as the operators' input: set_id, point_id, x, y."""
    return clean.select("set_id", "point_id", "x", "y")


def cutoff_params(point_sets: DataFrame) -> DataFrame:
    """Sets with a positive finite cutoff, whatever their mode or k."""
    p = resolve_set_parameters(point_sets)
    return p.where(is_finite(F.col("cutoff")) & (F.col("cutoff") > 0)).select(
        "set_id", "cutoff", "delta_mode", F.lit(True).alias("include_self"), "k")


def profile_params(point_sets: DataFrame) -> DataFrame:
    """Usable sets: positive finite cutoff and a known delta mode."""
    return cutoff_params(point_sets).where(F.col("delta_mode").isin(*MODES))


def cluster_params(point_sets: DataFrame) -> DataFrame:
    """Sets that are clustered: usable and k >= 1 (status 'ok')."""
    return profile_params(point_sets).where(F.col("k") >= 1)


def set_radius_pairs(clean: DataFrame, point_sets: DataFrame) -> DataFrame:
    params = cutoff_params(point_sets)
    pts = set_points(clean).join(params.select("set_id", "cutoff"), KEYS)
    return radius_pairs(pts, KEYS)


def set_local_density(clean: DataFrame, point_sets: DataFrame, include_self: bool = True) -> DataFrame:
    params = cutoff_params(point_sets)
    pts = set_points(clean).join(params.select("set_id", "cutoff"), KEYS).repartition(*KEYS, "x", "y")
    d = densities(locations(pts, KEYS).transform(stored), KEYS, include_self)
    return pts.join(d.select("set_id", "x", "y", "density"), [*KEYS, "x", "y"]).select(
        "set_id", "point_id", "density")


def set_nearest_denser(clean: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Parent and its distance for every clean point of a set with a good cutoff."""
    params = cutoff_params(point_sets)
    pts = set_points(clean).join(params.select("set_id", "cutoff"), KEYS).repartition(*KEYS, "x", "y")
    dens = densities(locations(pts, KEYS).transform(stored), KEYS, True).select(
        "set_id", "x", "y", "cutoff", "side", "weight", "loc_id", "density").transform(stored)
    par = nearest_denser_locations(dens, KEYS)
    return pts.join(par, [*KEYS, "x", "y"], "left").select("set_id", "point_id", "parent_id", "parent_dist")


def set_farthest(clean: DataFrame) -> DataFrame:
    """far_dist of every clean point within its set (any set_id)."""
    pts = set_points(clean)
    locs = pts.select("set_id", "x", "y").distinct()
    far = farthest_locations(locs, KEYS)
    return pts.join(far, [*KEYS, "x", "y"]).select("set_id", "point_id", "far_dist")


def set_profile(clean: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Density profile of every usable set."""
    return density_profile(set_points(clean), profile_params(point_sets), KEYS)


def label_sets(profile: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Centres and labels for the profiled points of sets with k >= 1."""
    return label_profile(profile, cluster_params(point_sets), KEYS)


def cluster_sets(clean: DataFrame, point_sets: DataFrame) -> DataFrame:
    """The labelled table of every clustered set (with root_id)."""
    return cluster_groups(set_points(clean), cluster_params(point_sets), KEYS)
