"""Rank of every row within its group, without putting a group in one task.

A window partitioned by the group alone would sort a whole group in one
task, which fails for a group holding a large share of all rows.  Instead
the rows are range-partitioned on (group, order) so a large group spans
many partitions.  Rows are numbered through as they are stored, and a small table
tells at which number each partition's part of a group begins and how many rows came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from peakflow.operators.spread import per_group
from peakflow.session import stored

# monotonically_increasing_id() holds the partition above this many bits.
ROW_BITS = 33


def group_rank(df: DataFrame, keys: list[str], order: list[Column], name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of the row within its group in ``order``.

    ``order`` must be a total order within a group (end it with a unique column).
    Runs a few Spark jobs; the rows are shuffled and stored once.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [*[F.col(k) for k in keys], *order]
    r = df.repartitionByRange(n, *by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()).transform(stored)
    part = F.shiftright("_at", ROW_BITS).alias("_part")
    parts = r.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*[F.col(k).alias("_" + k) for k in keys], "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys]
    out = r.withColumn("_in", part).join(per_group(starts), [*same, F.col("_in") == F.col("_part")])
    return out.select(*df.columns, (F.col("_at") + F.col("_shift")).cast("bigint").alias(name))
