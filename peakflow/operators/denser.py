"""Nearest strictly denser point, at any distance.

Works on density-annotated locations (coincident points collapsed).

* Most locations find theirs in their own strip of the group.  In groups that
  can't be cut into strips, the density grid (side ``side``, the cutoff or a fraction
  of it) tells the nearest denser location closer than the side.
* Locations of their group's greatest density are roots and get no parent.
* The remaining ones (local maxima) are searched from the top of a pyramid of
  cells.  Every cell knows its densest location and the box around its
  locations.  A cell without a denser location is skipped whole; of the others, the
  nearest densest location bounds the distance, and cells beyond that bound are
  skipped too.  Each step down cuts the cells left into 8 x 8, and only the
  locations of the last few small cells are compared one by one.

Ties in distance go to the lowest location id, which is the lowest point
id of all points at the nearest denser locations.

This operator runs Spark jobs when called, one for each step down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakflow.functions import distance
from peakflow.operators.neighbors import block_copies, densities, with_cell
from peakflow.operators.ranking import group_rank
from peakflow.operators.spread import BROADCAST_GROUPS, per_group
from peakflow.operators.strips import near_denser, near_peaks
from peakflow.session import stored

# Locations of an average lowest cell, as its own locations see it.
CELL_LOCATIONS = 16.0
# A cell is cut into 2^BITS x 2^BITS smaller ones.
BITS = 3
# Cells of a group at the top of the pyramid, at most.
TOP_CELLS = 64


def _offered(dens: DataFrame) -> DataFrame:
    """The locations that can be parents."""
    return dens.where("offered") if "offered" in dens.columns else dens


def within_side(dens: DataFrame, keys: list[str]) -> DataFrame:
    """Nearest strictly denser location closer than the grid side, where one exists.

    ``dens``: keys, x, y, side, loc_id, density.  Every location closer than
    the side lies in the 3 x 3 block of cells of that side, so a hit is final.
    With a column ``offered``, only locations where it is true can be hit.
    Returns keys, x, y, parent_id, parent_dist for the locations that have one.
    """
    side = F.col("side")
    a = with_cell(dens.select(*keys, "x", "y", "side", "density"), side)
    b = block_copies(_offered(dens), side, ["x", "y", "density", "loc_id"], keys)
    j = a.join(b, [*keys, "cx", "cy"]).where(F.col("b_density") > F.col("density"))
    j = j.withColumn("dist", distance(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y")))
    j = j.where(F.col("dist") < F.col("side"))
    # Not grouped by cell, so that Spark can split the join of a crowded one.
    g = j.groupBy(*keys, "x", "y").agg(F.min(F.struct("dist", "b_loc_id")).alias("m"))
    return g.select(*keys, "x", "y", F.col("m.b_loc_id").alias("parent_id"),
                    F.col("m.dist").alias("parent_dist"))


def lowest_cells(cands: DataFrame, keys: list[str]) -> DataFrame:
    """``cands`` (keys, x, y, side, ...) with cx and cy, the cell of a grid that suits the group.

    The grid of side ``side`` shows how crowded the group's locations are, and
    its side is changed so that about ``CELL_LOCATIONS`` share a cell.
    """
    counts = with_cell(cands, F.col("side")).groupBy(*keys, "cx", "cy").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.max("side").alias("side"))
    crowd = F.sum(F.col("n") * F.col("n")) / F.sum("n")
    sides = per_group(counts.groupBy(*keys).agg((F.max("side") * F.sqrt(F.lit(CELL_LOCATIONS) / crowd)).alias("side")))
    return with_cell(cands.drop("side").join(sides, keys), F.col("side")).drop("side")


def _merged(cells: DataFrame, keys: list[str], level: int) -> DataFrame:
    """The cells ``level`` steps up the pyramid."""
    if level == 0:
        return cells
    place = [F.shiftright(c, BITS * level).alias(c) for c in ("cx", "cy")]
    return cells.groupBy(*keys, *place).agg(
        F.sum("n").alias("n"), F.max("top").alias("top"), F.min("x0").alias("x0"), F.max("x1").alias("x1"),
        F.min("y0").alias("y0"), F.max("y1").alias("y1"))


def _outside(v: Column, low: Column, high: Column) -> Column:
    """How far ``v`` lies outside of [low, high]."""
    return F.greatest(low - v, v - high, F.lit(0.0))


def cells_to_search(pending: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest cells that can hold the nearest denser location of each pending one.

    ``pending``: keys, x, y, density; ``places``: keys, cx, cy, x, y, density.
    Columns: keys, x, y, density, cx, cy, n (locations in the cell) and bound,
    the distance to some denser location.  Rounding can't lose the nearest one:
    no location in a box is computed to be nearer than the box itself.
    """
    cells = places.groupBy(*keys, "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("density", "x", "y")).alias("top"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).transform(stored)
    # The search begins as far up as needed for every group to have few cells.
    steps = F.explode(F.sequence(F.lit(0), F.lit(62 // BITS))).alias("level")
    tiers = cells.select(*keys, "cx", "cy", steps).select(
        *keys, "level", F.expr(f"shiftright(cx, {BITS} * level)").alias("cx"), F.expr(f"shiftright(cy, {BITS} * level)").alias("cy")).distinct()
    most = tiers.groupBy(*keys, "level").count().groupBy("level").agg(F.max("count").alias("most"))
    levels = most.where(F.col("most") <= TOP_CELLS).agg(F.min("level")).first()[0] or 0

    left = pending.select(*keys, "x", "y", "density")
    box = distance(_outside(F.col("x"), F.col("x0"), F.col("x1")), _outside(F.col("y"), F.col("y0"), F.col("y1")), F.lit(0.0), F.lit(0.0))
    bound = F.min("step").over(Window.partitionBy(*keys, "x", "y"))
    for level in range(levels, -1, -1):
        tier = _merged(cells, keys, level)
        if level == levels:
            found = left.join(per_group(tier), keys)
        else:
            tier = tier.withColumn("ux", F.shiftright("cx", BITS)).withColumn("uy", F.shiftright("cy", BITS))
            upper = left.select(*keys, "x", "y", "density", F.col("cx").alias("ux"), F.col("cy").alias("uy"))
            found = upper.join(tier, [*keys, "ux", "uy"])
        found = found.where(F.col("top.density") > F.col("density")).select(
            *keys, "x", "y", "density", "cx", "cy", "n", box.alias("box"), distance(F.col("x"), F.col("y"), F.col("top.x"), F.col("top.y")).alias("step"))
        # Stored at every step, or Spark would plan all steps as one query, which takes it long.
        left = found.withColumn("bound", bound).where(F.col("box") <= F.col("bound")).drop("box", "step").transform(stored)
    return left


def search_nearest(pending: DataFrame, cands: DataFrame, keys: list[str]) -> DataFrame:
    """Nearest candidate of strictly greater density for each pending location that has one.

    ``pending``: keys, x, y, cutoff, density (distinct (keys, x, y)), where
    ``cutoff`` only has to be of the order of the distance between locations;
    ``cands``: keys, x, y, density, loc_id.
    Columns: keys, x, y, parent_id, parent_dist.
    """
    floors = per_group(pending.groupBy(*keys).agg(F.min("density").alias("floor"), F.max("cutoff").alias("side")))
    denser = cands.join(floors, keys).where(F.col("density") > F.col("floor")).drop("floor")
    places = lowest_cells(denser, keys)
    cells = cells_to_search(pending, places, keys).drop("n")
    # Mostly few, so they are sent to the places, not the places to them.
    cells = F.broadcast(cells) if cells.count() <= BROADCAST_GROUPS else cells
    places = places.select(*keys, "cx", "cy", F.col("x").alias("b_x"), F.col("y").alias("b_y"),
                           F.col("density").alias("b_density"), F.col("loc_id").alias("b_loc_id"))
    j = cells.join(places, [*keys, "cx", "cy"]).where(F.col("b_density") > F.col("density"))
    j = j.withColumn("dist", distance(F.col("x"), F.col("y"), F.col("b_x"), F.col("b_y"))).where(F.col("dist") <= F.col("bound"))
    g = j.groupBy(*keys, "x", "y").agg(F.min(F.struct("dist", "b_loc_id")).alias("m"))
    # The hits are few and used by several later steps, so they are stored.
    return g.select(*keys, "x", "y", F.col("m.b_loc_id").alias("parent_id"), F.col("m.dist").alias("parent_dist")).transform(stored)


def with_parents(dens: DataFrame, keys: list[str]) -> DataFrame:
    """``dens`` with parent_id and parent_dist, the nearest location of strictly greater density in its group.

    ``dens``: keys, x, y, cutoff, loc_id, density, side (a length in which few
    locations lie) and others; a stored table, since it is read several times.
    With a column ``offered``, only locations where it is true can be parents.
    Both are NULL for the group's densest locations.
    """
    near, crowded = near_denser(dens, keys)
    if crowded is not None:
        near = near.unionByName(crowded.join(within_side(crowded, keys), [*keys, "x", "y"], "left"))
    return _with_far_parents(near.transform(stored), _offered(dens), keys, F.col("density"))


def _with_far_parents(near: DataFrame, dens: DataFrame, keys: list[str], height: Column) -> DataFrame:
    """``near`` (a stored table) with the parents that are still missing, the nearest locations of ``dens`` of greater ``height``."""
    open_ = near.where(F.col("parent_id").isNull()).drop("parent_id", "parent_dist")
    top = per_group(dens.groupBy(*keys).agg(F.max(height).alias("top")))
    pending = (open_.join(top, keys).where(height < F.col("top"))
               .select(*keys, "x", "y", F.col("side").alias("cutoff"), height.alias("density"))).transform(stored)
    if pending.isEmpty():
        return near
    found = search_nearest(pending, dens.select(*keys, "x", "y", height.alias("density"), "loc_id"), keys)
    return near.where(F.col("parent_id").isNotNull()).unionByName(open_.join(found, [*keys, "x", "y"], "left"))


def densities_and_parents(locs: DataFrame, keys: list[str], ranked: bool = False) -> DataFrame:
    """``densities`` followed by ``with_parents``, in one step where groups can be cut into strips.

    If ``ranked``, locations of equal density rank by the lower loc_id, and the parent is the
    nearest location of higher rank; only the top-ranked one of a group has none.

    ``locs``: keys, x, y, cutoff, weight, loc_id; a stored table.
    Columns: those of ``locs``, density, side, parent_id, parent_dist.
    """
    near, crowded = near_peaks(locs, keys, ranked)
    near = near.withColumn("side", F.col("cutoff")).transform(stored)
    # Structs compare field by field.
    height = F.struct("density", (-F.col("loc_id")).alias("order")) if ranked else F.col("density")
    found = _with_far_parents(near, near, keys, height)
    if crowded is None:
        return found
    dens = densities(crowded.transform(stored), keys)
    if not ranked:
        return found.unionByName(with_parents(dens.transform(stored), keys))
    # The rank stands in for the density while parents are searched.
    dens = group_rank(dens.withColumnRenamed("density", "points_near"), keys, [F.col("points_near"), F.col("loc_id").desc()], "density")
    return found.unionByName(with_parents(dens.transform(stored), keys).drop("density").withColumnRenamed("points_near", "density"))


def nearest_denser_locations(dens: DataFrame, keys: list[str]) -> DataFrame:
    """Parent of every location that has a strictly denser one in its group: keys, x, y, parent_id, parent_dist.

    ``dens``: see ``with_parents``; without ``side``, the cutoff is taken.
    """
    side = F.col("side" if "side" in dens.columns else "cutoff").alias("side")
    found = with_parents(dens.select(*keys, "x", "y", "cutoff", side, "loc_id", "density"), keys)
    return found.where(F.col("parent_id").isNotNull()).select(*keys, "x", "y", "parent_id", "parent_dist")
