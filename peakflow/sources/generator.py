"""Point tables from a seeded generator or from any table.

``random_points`` is a distributed source of n uniform points whose
coordinates come from an md5 hash of (seed, axis, id), so the rows do not
depend on partitioning and can be reproduced in SQL.  ``as_points`` turns
any table into the operators' input and validates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakflow.functions import is_finite


def _unit(seed: int, axis: str) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(axis), F.col("id").cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def random_points(spark: SparkSession, n: int, limit: float = 10.0, seed: int = 42) -> DataFrame:
    """n points with ids 1..n, uniform in [0, limit]^2, rounded half up to 2 decimals."""
    if n < 0 or not limit > 0:
        raise ValueError("need n >= 0 and limit > 0")
    base = spark.range(1, int(n) + 1)
    scale = F.lit(float(limit) * 100.0)
    cx = F.floor(_unit(seed, "x") * scale + F.lit(0.5)) / F.lit(100.0)
    cy = F.floor(_unit(seed, "y") * scale + F.lit(0.5)) / F.lit(100.0)
    return base.select(F.col("id"), cx.alias("x"), cy.alias("y"))


def as_points(df: DataFrame, id: str = "id", x: str = "x", y: str = "y",
              group: str | None = None) -> DataFrame:
    """Select and cast (group, id, x, y) and reject unusable rows.

    Raises ValueError on NULL or repeated ids (within the group) and on NULL
    or non-finite coordinates; runs one Spark job for the check.  Columns:
    set_id (the group column, or 1), point_id, x, y.
    """
    g = F.col(group).cast("bigint") if group else F.lit(1).cast("bigint")
    pts = df.select(g.alias("set_id"), F.col(id).cast("bigint").alias("point_id"),
                    F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    bad = pts.where(F.col("point_id").isNull() | ~is_finite(F.col("x")) | ~is_finite(F.col("y")))
    dup = pts.groupBy("set_id", "point_id").count().where(F.col("count") > 1)
    row = bad.select(F.lit(1).alias("b")).unionByName(dup.select(F.lit(2).alias("b"))).limit(1).collect()
    if row:
        raise ValueError("NULL ids or NULL or non-finite coordinates"
                         if row[0]["b"] == 1 else "repeated point ids")
    return pts
