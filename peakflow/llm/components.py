"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder, write_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't
    matter.  Each round points every node and its larger neighbours at the
    smallest neighbour, then does the same for its smaller ones, until only
    stars are left.  Rounds are few even for long chains, and each is written
    to the shared folder.
    """
    spark = links.sparkSession
    folder, rounds = run_folder(spark, "components"), 0
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = write_table(edges, f"{folder}/0"), None
    while (state := _state(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b"))
                 .where("a != b").distinct())
        before, rounds = state, rounds + 1
        edges = write_table(small, f"{folder}/{rounds}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them that changes when any edge does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
