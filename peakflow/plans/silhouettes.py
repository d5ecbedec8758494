"""How compact and how well separated clusters are, judged by the points alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakflow.operators.spread import BROADCAST_GROUPS
from peakflow.session import stored


def _middle(name: str) -> Column:
    """Mean of a coordinate, exact where all values are equal."""
    return F.greatest(F.min(name), F.least(F.max(name), F.avg(name)))


def cluster_silhouettes(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """Mean silhouette of every cluster, for groups with two clusters or more.

    Points are compared by squared distance.  The mean squared distance from a
    point to a cluster is that to the cluster's middle plus the cluster's
    variance, so each point is compared with the clusters of its group, never
    with other points.

    ``labelled``: keys, point_id, x, y, cluster (a stored table, read twice).
    Points without a cluster are left out; a point alone in its cluster has silhouette 0.
    Columns: keys, cluster, n_points, silhouette, and set_silhouette, the mean over the group.
    """
    points = labelled.where("cluster is not null").select(*keys, "cluster", "x", "y")
    clusters = points.groupBy(*keys, "cluster").agg(
        F.count("*").alias("n"), _middle("x").alias("mx"), _middle("y").alias("my"),
        (F.var_pop("x") + F.var_pop("y")).alias("spread")).transform(stored)
    groups = clusters.groupBy(*keys).agg(F.collect_list(F.struct("cluster", "n", "mx", "my", "spread")).alias("clusters")).where("size(clusters) > 1")
    # The arrays hold a row per cluster, so clusters are counted, not groups.
    groups = F.broadcast(groups) if clusters.count() <= BROADCAST_GROUPS else groups.transform(stored)

    def mean_square(c: Column) -> Column:
        dx, dy = F.col("x") - c["mx"], F.col("y") - c["my"]
        return dx * dx + dy * dy + c["spread"]

    own = F.filter("clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.filter("clusters", lambda c: c["cluster"] != F.col("cluster"))
    scored = points.join(groups, keys).select(
        *keys, "cluster", own["n"].alias("n"), (mean_square(own) * own["n"] / F.nullif(own["n"] - 1, F.lit(0))).alias("a"),
        F.array_min(F.transform(others, mean_square)).alias("b"))
    larger = F.greatest("a", "b")
    silhouette = F.when((F.col("n") == 1) | (larger == 0), 0.0).otherwise((F.col("b") - F.col("a")) / larger)
    sums = scored.groupBy(*keys, "cluster").agg(F.count("*").alias("n_points"), F.sum(silhouette).alias("total"))
    group = Window.partitionBy(*keys)
    return sums.select(*keys, "cluster", "n_points", (F.col("total") / F.col("n_points")).alias("silhouette"),
                       (F.sum("total").over(group) / F.sum("n_points").over(group)).alias("set_silhouette"))
