"""Both delta rules on the same sets, sharing one profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.operators.peaks import peak_score, separation
from peakflow.plans.cluster import labels_only, max_k
from peakflow.plans.profile import at_points, location_profile
from peakflow.session import stored


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def delta_mode_comparison(pts: DataFrame, params: DataFrame) -> DataFrame:
    """Per set: centres shared by both rules, unlabelled points of each, changed labels.

    Density, parents and far_dist do not depend on the rule, so they are
    computed once; only delta, gamma, centres and labels are computed twice.
    ``params``: set_id, cutoff, include_self, k (the sets' own mode is ignored).
    """
    keys = ["set_id"]
    pts = pts.join(params.select("set_id"), keys, "left_semi")
    base = at_points(pts, location_profile(pts, params, keys), keys).drop("loc_id", "weight").transform(stored)
    bound = max_k(params)
    runs = []
    for mode in ("nearest_denser", "farthest"):
        pm = params.withColumn("delta_mode", F.lit(mode))
        prof = peak_score(separation(base.withColumn("delta_mode", F.lit(mode))))
        runs.append(labels_only(prof, pm, keys, k_bound=bound)
                    .select("set_id", "point_id", "is_center", "center_id"))
    a = runs[0].select("set_id", "point_id", F.col("is_center").alias("c1"), F.col("center_id").alias("l1"))
    b = runs[1].select("set_id", "point_id", F.col("is_center").alias("c2"), F.col("center_id").alias("l2"))
    j = a.join(b, ["set_id", "point_id"])
    return j.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        _count_if(F.col("c1") & F.col("c2")).alias("shared_centers"),
        _count_if(F.col("l1").isNull()).alias("unassigned_nearest"),
        _count_if(F.col("l2").isNull()).alias("unassigned_farthest"),
        _count_if(~F.col("l1").eqNullSafe(F.col("l2"))).alias("n_changed"))
