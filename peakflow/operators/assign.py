"""Label propagation down the parent forest.

Parent links always point to a strictly denser point, so they form a
forest.  A point's label is the label of the first centre on its chain; a
chain that ends at a root that is not a centre leaves the point unlabelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.operators.spread import per_group
from peakflow.session import ship_package, stored

# Points whose chains one task follows.
ROWS = 500_000


def inherit_label(df: DataFrame, keys: list[str]) -> DataFrame:
    """One round: every unlabelled point with a parent copies its parent's label.

    Labels are read from before the round (possibly NULL); labelled points
    and points without parent stay as they are.  Columns in and out:
    keys, point_id, parent_id, cluster.
    """
    p = df.select(*keys, F.col("point_id").alias("parent_id"), F.col("cluster").alias("p_cluster"))
    j = df.join(p, [*keys, "parent_id"], "left")
    return j.select(*keys, "point_id", "parent_id",
                    F.coalesce(F.col("cluster"), F.col("p_cluster")).alias("cluster"))


def chain_ends(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the last row of its parent chain that is in ``table``, and the links to it.

    Chains end at centres (rows with a ``cluster``), at roots and at rows whose parent is elsewhere.
    """
    ids = table["point_id"].to_numpy()
    known, code = np.unique(ids, return_inverse=True)
    group = table.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
    place = group * len(known) + code
    order = np.argsort(place)
    inner = np.flatnonzero(pc.and_(table["cluster"].is_null(), table["parent_id"].is_valid()).to_numpy())
    parent = table["parent_id"].fill_null(0).to_numpy()[inner]
    code = np.minimum(np.searchsorted(known, parent), len(known) - 1)
    wanted = group[inner] * len(known) + code
    above = order[np.minimum(np.searchsorted(place, wanted, sorter=order), len(order) - 1)]
    here = (known[code] == parent) & (place[above] == wanted)
    end, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int32)
    end[inner[here]], links[inner[here]] = above[here], 1
    while not np.array_equal(end[end], end):
        links, end = links + links[end], end[end]
    return end, links


def _continued(chains: DataFrame, further: DataFrame, keys: list[str]) -> DataFrame:
    """``chains``, each followed on from its ``root_id`` as far as ``further`` knows the way."""
    state = F.struct("root_id", "depth", "cluster", "open").alias("on")
    joined = chains.join(further.select(*keys, F.col("point_id").alias("root_id"), state), [*keys, "root_id"], "left")
    # A parent that is missing from the table leads nowhere.
    joined = joined.where(~F.col("open") | F.col("on").isNotNull())
    new = {"root_id": F.coalesce("on.root_id", "root_id"), "depth": F.col("depth") + F.coalesce("on.depth", F.lit(0)),
           "cluster": F.coalesce("on.cluster", "cluster"), "open": F.coalesce("on.open", "open")}
    return joined.select(*[new[c].alias(c) if c in new else c for c in chains.columns])


def assign_clusters(nodes: DataFrame, keys: list[str], dropped: tuple[str, ...] = ()) -> DataFrame:
    """Cluster of the first centre on each point's parent chain.

    ``nodes``: keys, point_id, parent_id, cluster (centre rank, NULL for others)
    and any others, which are kept.  With x and y among them, points are dealt out by
    place, so that most chains stay within one task, which follows them there.
    Only the few points at which chains pass from one task to another are left
    for joins: each round replaces a pointer by its target's pointer and
    adds their depths, so the rounds grow like the logarithm of these passes.

    Returns the columns of ``nodes`` but those named in ``dropped``, with the label as cluster, and depth,
    center_id and root_id.  cluster, depth and center_id are NULL for unlabelled
    points and root_id is the last point of the chain (the centre for labelled points).

    This function runs a few Spark jobs.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    nodes = nodes.where(F.col("point_id").isNotNull()).withColumn("cluster", F.col("cluster").cast("int"))
    tasks = max(nodes.count() // ROWS + 1, spark.sparkContext.defaultParallelism)
    place = [c for c in ("x", "y") if c in nodes.columns]
    columns = [c for c in nodes.columns if c not in dropped]
    schema = nodes.select(*columns).schema.add("root_id", "long").add("depth", "integer").add("open", "boolean")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        end, links = chain_ends(table, keys)
        last = table.select(["point_id", "parent_id", "cluster"]).take(pa.array(end))
        goes_on = pc.and_(last["cluster"].is_null(), last["parent_id"].is_valid())
        table = table.select(columns)
        table = table.set_column(table.column_names.index("cluster"), "cluster", last["cluster"])
        table = table.append_column("root_id", pc.if_else(goes_on, last["parent_id"], last["point_id"]))
        table = table.append_column("depth", pa.array(links + goes_on.to_numpy().astype(np.int32)))
        yield from table.append_column("open", goes_on).to_batches(max_chunksize=50_000)

    chains = nodes.repartitionByRange(tasks, *keys, *place, "point_id").mapInArrow(follow, schema).transform(stored)
    passes = chains.where("open").select(*keys, F.col("root_id").alias("point_id")).distinct().transform(per_group)
    further = chains.join(passes, [*keys, "point_id"], "left_semi").select(
        *keys, "point_id", "root_id", "depth", "cluster", "open").transform(stored)
    while not further.where("open").isEmpty():
        further = _continued(further, further, keys).transform(stored)
    labelled = F.col("cluster").isNotNull()
    return _continued(chains, per_group(further), keys).select(
        *columns, F.when(labelled, F.col("depth")).alias("depth"),
        F.when(labelled, F.col("root_id")).alias("center_id"), "root_id")
