"""Separation, peak score, centre choice and centre marking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakflow.operators.ranking import group_rank

#: Ranks from which Spark no longer limits a window's groups on the map side.
GROUP_LIMIT = 1000


def separation(df: DataFrame, mode_col: str = "delta_mode") -> DataFrame:
    """Set ``delta`` from parent_dist and far_dist.

    Mode 'farthest' (the distance to the farthest point): far_dist for every point.
    Mode 'nearest_denser' (the paper's rule): parent_dist, or far_dist for a
    point without a denser point.
    """
    delta = F.when(F.col(mode_col) == "farthest", F.col("far_dist")).otherwise(
        F.coalesce(F.col("parent_dist"), F.col("far_dist")))
    return df.withColumn("delta", delta)


def peak_score(df: DataFrame) -> DataFrame:
    """gamma = density * delta (not normalised)."""
    return df.withColumn("gamma", F.col("density") * F.col("delta"))


def gamma_rank(df: DataFrame, keys: list[str], gamma: str = "gamma") -> DataFrame:
    """Rank within the group by gamma descending, ties to the lower point_id."""
    w = Window.partitionBy(*keys).orderBy(F.col(gamma).desc(), F.col("point_id"))
    return F.row_number().over(w)


def select_centers(profile: DataFrame, keys: list[str], k_col: str, k_max: int) -> DataFrame:
    """The min(k, n) points of greatest gamma per group, numbered 1..k as ``cluster``.

    ``k_max`` must bound every group's k.  A small constant bound lets Spark keep
    only the top rows of each group on the map side (window group limit); beyond
    that, ranks come from a range partitioning.  Either way a large group
    never has to be sorted whole in one task.
    Columns: keys, cluster, point_id, density, delta, gamma.
    """
    if k_max < GROUP_LIMIT:
        r = profile.withColumn("cluster", gamma_rank(profile, keys))
    else:
        r = group_rank(profile, keys, [F.col("gamma").desc(), F.col("point_id")], "cluster")
    r = r.where(F.col("cluster") <= F.lit(int(k_max))).where(F.col("cluster") <= F.col(k_col))
    return r.select(*keys, F.col("cluster").cast("int").alias("cluster"), "point_id",
                    "density", "delta", "gamma")


def mark_centers(df: DataFrame, centers: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of the centres: ``cluster`` is the centre's rank, NULL elsewhere."""
    c = centers.select(*keys, "point_id", "cluster")
    return df.join(c, [*keys, "point_id"], "left").withColumn(
        "is_center", F.col("cluster").isNotNull())


def list_centers(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """Centres with their scores and cluster sizes (centre included)."""
    sizes = (labelled.where(F.col("cluster").isNotNull())
             .groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("n_points")))
    c = labelled.where(F.col("is_center"))
    return c.join(sizes, [*keys, "cluster"]).select(
        *keys, "point_id", "x", "y", "cluster", "density", "delta", "gamma", "n_points")
