"""Density-peaks clustering of 2-D point sets on Apache Spark.

The library cleans raw point deliveries, computes per-set local density,
nearest denser point, separation (delta) and peak score (gamma), picks
cluster centres and propagates labels down the parent forest.  Every stage
is a DataFrame transformation that Spark partitions and shuffles; nothing
is gathered on the driver except small control values.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
