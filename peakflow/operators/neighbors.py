"""Radius self-join, local density and coincident-point collapsing.

Pairs within the cutoff are found with a grid equi-join: cells of side
``cutoff`` (padded), one side copied to its 3 x 3 block, equi-join on the
group and cell, then the exact distance filter.  Work is proportional to
the pairs in neighbouring cells, not to n^2.

Densities need counts, not pairs.  Where a group is dense (many pairs per
point), its grid is refined to side cutoff / m: pairs of cells that lie
wholly inside the cutoff are counted from the totals of nested cells, large
ones in the middle of the circle and small ones towards its edge, and only the
cells on the edge itself are compared point by point.  A group whose
cutoff spans its whole extent then costs about n, not n^2.

Points with identical coordinates are first collapsed into one weighted
*location*, so a spot where many points coincide costs one row instead of
a quadratic number of pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakflow.functions import cell, distance, neighbour_offsets
from peakflow.operators.strips import near_weight
from peakflow.session import stored


def locations(pts: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse coincident points: one row per (keys, x, y).

    Columns: keys, x, y, cutoff, weight (points there), loc_id (their lowest point_id).
    A ``weight`` column on ``pts`` makes each row count that many times.
    """
    w = F.sum("weight") if "weight" in pts.columns else F.count(F.lit(1))
    return pts.groupBy(*keys, "x", "y").agg(
        F.max("cutoff").alias("cutoff"),
        w.cast("bigint").alias("weight"),
        F.min("point_id").alias("loc_id"))


def with_cell(df: DataFrame, side) -> DataFrame:
    """Add the grid cell (cx, cy) of side ``side`` (a column)."""
    return df.withColumn("cx", cell(F.col("x"), side)).withColumn("cy", cell(F.col("y"), side))


def block_copies(df: DataFrame, side, cols: list[str], keys: list[str]) -> DataFrame:
    """Copy each row to the nine cells of its 3 x 3 block; columns renamed ``b_*``."""
    c = df.select(*keys, *[F.col(n).alias("b_" + n) for n in cols],
                  cell(F.col("x"), side).alias("bcx"), cell(F.col("y"), side).alias("bcy"),
                  F.inline(neighbour_offsets()))
    return c.select(*keys, *["b_" + n for n in cols],
                    (F.col("bcx") + F.col("dx")).alias("cx"),
                    (F.col("bcy") + F.col("dy")).alias("cy"))


# Grid refinement factors tried per group: cell side = cutoff / m.  Powers of two, so that cells nest.
FACTORS = tuple(2 ** i for i in range(11))
# A group keeps m = 1 when |coordinate| / side reaches this, because rounding
# of the cell index could then eat the margin of the inside test.
MAX_SCALE = 2.0 ** 40
# A shuffled copy of a row costs about this many distance comparisons.
COPY_COST = 32.0
# The per-group factor table is broadcast when it has at most this many rows.
BROADCAST_GROUPS = 1_000_000


def _inside(dx: np.ndarray, dy: np.ndarray, m: int) -> np.ndarray:
    """Whether every pair of two cells this far apart is closer than the cutoff, on cells of side cutoff / m.

    Even the far corners, (|dx| + 1, |dy| + 1) cells apart, satisfy
    (|dx|+1)^2 + (|dy|+1)^2 <= m^2 - 1, a margin far above rounding.
    """
    return (abs(dx) + 1) ** 2 + (abs(dy) + 1) ** 2 <= m * m - 1


@cache
def edge_offsets(m: int) -> np.ndarray:
    """Rows (dx, dy): cells that hold pairs closer than the cutoff and may hold others (m = 1: the 3 x 3 block)."""
    dx, dy = np.mgrid[-m - 1:m + 2, -m - 1:m + 2].reshape(2, -1)
    near = np.maximum(abs(dx) - 1, 0) ** 2 + np.maximum(abs(dy) - 1, 0) ** 2
    keep = (near <= m * m) & ~_inside(dx, dy, m) if m > 1 else near == 0
    return np.column_stack([dx, dy])[keep]


@cache
def inside_offsets(m: int) -> np.ndarray:
    """Rows (px, py, dx, dy): cells wholly inside the cutoff of a cell, while their parents aren't of its parent.

    A parent has twice the side; px and py tell which quarter of its parent a cell
    is.  Farther in, whole parents are counted, so the rows grow with m, not with m^2.
    """
    dx, dy = np.mgrid[-m:m + 1, -m:m + 1].reshape(2, -1)
    found = []
    for px, py in ((0, 0), (0, 1), (1, 0), (1, 1)):
        keep = _inside(dx, dy, m) & ~_inside((px + dx) // 2, (py + dy) // 2, m // 2)
        found.append(np.column_stack([np.full_like(dx, px), np.full_like(dx, py), dx, dy])[keep])
    return np.concatenate(found)


def offset_table(spark, offsets, m_max: int, columns: list[str]) -> DataFrame:
    """``offsets(m)`` for every factor from 1 to ``m_max``, with the factor as column ``m``."""
    rows = [(m, *row) for m in FACTORS if m <= m_max for row in offsets(m).tolist()]
    return F.broadcast(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in ["m", *columns])))


def inside_weight(cells: DataFrame, keys: list[str], m_max: int) -> DataFrame:
    """Weight of all cells wholly inside the cutoff of each cell, added up over nested cells.

    ``cells``: keys, m, cx, cy, cw (weight).  Columns: keys, cx, cy, inside_w.
    """
    levels = F.explode(F.filter(F.array(*[F.lit(m) for m in FACTORS[1:]]), lambda v: v <= F.col("m"))).alias("level")
    nested = cells.select("*", levels).select(
        *keys, "level", "cx", "cy", "cw", *[F.floor(F.col(c) / (F.col("m") / F.col("level"))).alias(a) for c, a in (("cx", "ax"), ("cy", "ay"))])
    given = (nested.groupBy(*keys, "level", "ax", "ay").agg(F.sum("cw").alias("cw"))
             .withColumn("px", F.pmod("ax", F.lit(2))).withColumn("py", F.pmod("ay", F.lit(2)))
             .join(offset_table(cells.sparkSession, inside_offsets, m_max, ["px", "py", "dx", "dy"]).withColumnRenamed("m", "level"), ["level", "px", "py"])
             .groupBy(*keys, "level", (F.col("ax") + F.col("dx")).alias("ax"), (F.col("ay") + F.col("dy")).alias("ay"))
             .agg(F.sum("cw").alias("given")))
    return nested.drop("cw").join(given, [*keys, "level", "ax", "ay"]).groupBy(*keys, "cx", "cy").agg(F.sum("given").alias("inside_w"))


def grid_factor(locs: DataFrame, keys: list[str]) -> DataFrame:
    """Refinement factor m per group, from its pair count on the cutoff grid.

    q = location pairs in neighbouring cutoff cells per location (estimated).  The plain
    join costs about q per location.  With factor m a location is copied to
    the B(m) edge cells and compared with q * B(m) / (9 m^2) locations there,
    and each non-empty cell adds up I(m) totals of nested cells; copies are
    shuffled and weigh ``COPY_COST`` comparisons each.  The cheapest m
    is taken, which grows like sqrt(q): a group whose cutoff spans its whole
    extent no longer compares all its pairs.
    Columns: keys, m.
    """
    c1 = (with_cell(locs, F.col("cutoff")).groupBy(*keys, "cx", "cy")
          .agg(F.count(F.lit(1)).alias("n"), F.max("cutoff").alias("cutoff"),
               F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("amax")))
    # Pairs in neighbouring cells, estimated as if each cell's eight
    # neighbours held as many locations as the cell itself.
    st = c1.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum(F.col("n").cast("double") * F.col("n")) * F.lit(9.0)).alias("pairs"),
        F.max("amax").alias("amax"), F.max("cutoff").alias("cutoff"))
    q = F.col("pairs") / F.col("n")
    costs = []
    for m in FACTORS:
        b = len(edge_offsets(m))
        if m == 1:
            cost = q + F.lit(9.0 * COPY_COST)
        else:
            cells = F.least(F.lit(1.0), F.lit(9.0 * m * m) / q)
            cost = (F.lit(float(b) * COPY_COST) + q * F.lit(b / (9.0 * m * m))
                    + F.lit(len(inside_offsets(m)) / 4 * COPY_COST) * cells)
            cost = F.when(F.col("amax") * F.lit(float(m)) / F.col("cutoff") < F.lit(MAX_SCALE), cost)
        costs.append(F.struct(F.coalesce(cost, F.lit(float("inf"))).alias("c"), F.lit(m).alias("m")))
    return st.select(*keys, F.least(*costs)["m"].alias("m"))


def location_density(locs: DataFrame, keys: list[str], include_self: bool | str = True) -> DataFrame:
    """Density of each location: weight of all locations strictly within the cutoff.

    A location always pairs with itself, so the points at a location count
    each other (and themselves).  ``include_self`` False subtracts one;
    a column name may give it per row.

    Cells have side cutoff / m, m chosen per group by ``grid_factor``.  Cell
    pairs wholly inside the cutoff add the other cell's total weight; only
    the edge cells are compared location by location with the exact distance.
    Returns locs columns plus m, side and ``density``.
    """
    spark = locs.sparkSession
    side = F.col("side")
    # One row per group, materialised and counted; broadcast when the count allows.
    factors = grid_factor(locs, keys).transform(stored)
    row = factors.agg(F.count(F.lit(1)).alias("n"), F.max("m").alias("m")).first()
    fj = F.broadcast(factors) if row["n"] <= BROADCAST_GROUPS else factors
    l = locs.join(fj, keys).withColumn("side", F.col("cutoff") / F.col("m"))
    a = with_cell(l, side)
    if (row["m"] or 1) == 1:
        b = block_copies(l, side, ["x", "y", "weight"], keys)
        j = a.join(b, [*keys, "cx", "cy"])
        j = j.where(distance(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y")) < F.col("cutoff"))
        # Not grouped by cell: that would keep the join's partitioning, and Spark could not split a crowded cell.
        d = j.groupBy(*[c for c in a.columns if c not in ("cx", "cy")]).agg(
            F.sum("b_weight").cast("bigint").alias("density"))
        return less_self(d, include_self)
    offs = offset_table(spark, edge_offsets, row["m"], ["dx", "dy"])
    cw = a.groupBy(*keys, "m", "cx", "cy").agg(F.sum("weight").alias("cw"))
    a = a.join(inside_weight(cw, keys, row["m"]), [*keys, "cx", "cy"], "left")
    b = (l.select(*[F.col(k).alias("b_" + k) for k in keys], "m", F.col("x").alias("b_x"),
                  F.col("y").alias("b_y"), F.col("weight").alias("b_weight"),
                  cell(F.col("x"), side).alias("bcx"), cell(F.col("y"), side).alias("bcy"))
         .join(offs, "m")
         .select(*["b_" + k for k in keys], "b_x", "b_y", "b_weight",
                 (F.col("bcx") + F.col("dx")).alias("b_cx"), (F.col("bcy") + F.col("dy")).alias("b_cy")))
    cond = [F.col(k) == F.col("b_" + k) for k in keys] + [
        F.col("cx") == F.col("b_cx"), F.col("cy") == F.col("b_cy"),
        distance(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y")) < F.col("cutoff")]
    # A left join keeps locations with no edge partner.  Again not grouped by cell.
    j = a.join(b, cond, "left")
    d = j.groupBy(*[a[c] for c in a.columns if c not in ("cx", "cy", "inside_w")]).agg(
        (F.coalesce(F.max("inside_w"), F.lit(0))
         + F.coalesce(F.sum("b_weight"), F.lit(0))).cast("bigint").alias("density"))
    return less_self(d, include_self)


def less_self(d: DataFrame, include_self: bool | str) -> DataFrame:
    """Subtract the location's own point where it does not count itself."""
    if isinstance(include_self, str):
        return d.withColumn("density", F.col("density") - F.when(F.col(include_self), 0).otherwise(1))
    if not include_self:
        return d.withColumn("density", F.col("density") - 1)
    return d


def densities(locs: DataFrame, keys: list[str], include_self: bool | str = True) -> DataFrame:
    """``location_density`` without its column m, strip by strip where groups can be cut into strips.

    ``locs`` is read several times, so it should be a stored table.
    """
    found, crowded = near_weight(locs, keys)
    found = less_self(found, include_self).withColumn("side", F.col("cutoff"))
    return found if crowded is None else found.unionByName(location_density(crowded, keys, include_self).drop("m"))


def radius_pairs(pts: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair (a, b) of a group's points with distance below the cutoff.

    a = b included; coincident points pair with distance 0.  Only the points
    are shuffled, one side copied to its 3 x 3 block of cells; the pairs, which can
    be thousands of times as many, are not (adaptive skew-join handling splits a crowded cell).
    Columns: keys, point_id, neighbor_id, dist.
    """
    side = F.col("cutoff")
    a = with_cell(pts.select(*keys, "point_id", "x", "y", "cutoff"), side)
    b = block_copies(pts, side, ["x", "y", "point_id"], keys)
    dist = distance(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y"))
    j = a.join(b, [*keys, "cx", "cy"]).where(dist < F.col("cutoff"))
    return j.select(*keys, "point_id", F.col("b_point_id").alias("neighbor_id"), dist.alias("dist"))


def local_density(pts: DataFrame, keys: list[str], include_self: bool = True) -> DataFrame:
    """Density of every point: points of its group strictly within the cutoff.

    Columns: keys, point_id, density.
    """
    d = densities(locations(pts, keys).transform(stored), keys, include_self)
    return pts.join(d.select(*keys, "x", "y", "density"), [*keys, "x", "y"]).select(
        *keys, "point_id", "density")
