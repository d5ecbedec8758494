"""Joins with one row per group that leave large groups spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from peakflow.session import stored

# Tables with a row per group are broadcast when they have at most this many rows.
BROADCAST_GROUPS = 1_000_000


def per_group(table: DataFrame) -> DataFrame:
    """``table``, which has few columns and a row per group, ready to be joined with the rows of the groups.

    It is stored and counted first.  A small one is sent to every task, so the
    other side stays where it is.  A larger one is joined by a shuffle, in which
    Spark splits large groups; it could not if the join also had to
    deliver the groups to an aggregate in the same plan.

    This function runs a Spark job.
    """
    table = table.transform(stored)
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table
