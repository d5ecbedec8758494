"""Densities and nearest denser locations, computed strip by strip.

A group of few locations is one strip.  A larger one is cut along x into strips
that hold about as many locations each, and locations within the cutoff of a cut are
copied to its other side.  A location is thus shuffled about once, however many
neighbours it has, and a task sees all neighbours of the locations of its strip.

Where the cutoff is so wide that a strip would hold most of a large group, or so
narrow that cells can't be numbered, the group is left to the joins on a grid.

These operators run a few small Spark jobs when called; the tables given are read several times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakflow.functions import PAD
from peakflow.operators.spread import per_group
from peakflow.session import ship_package

# Locations of a strip without copies, and at most with them.  On the grid, each would be copied to hundreds
# of cells, so strips may hold as many as a task can well keep in memory.
STRIP = 400_000
MOST = 3_000_000
# Equal parts of a group between which it can be cut.
PARTS = 256
# Greatest coordinate in cutoffs at which rows of cells can still be numbered exactly.
MAX_SCALE = 2.0 ** 40
# Pairs compared at once, and pairs per location that a strip's search for denser ones may compare.
PAIRS = 4_000_000
PAIRS_EACH = 2_000


def in_strips(locs: DataFrame, keys: list[str], reach: int = 1) -> tuple[DataFrame, DataFrame | None]:
    """``locs`` (keys, x, y, cutoff, ...) by ``strip``, and the locations of the groups that can't be cut, if any.

    Locations within ``reach`` cutoffs of a cut are copied to its other side.
    ``spare`` is a distance within which the strip holds all locations of the group (for a reach
    of 2, all of those that are ``whole``), a little less than true to allow for rounding; it is
    NULL for copies from another strip.  ``whole`` tells that the strip holds all locations within the cutoff.
    """
    fits = F.max(F.greatest(F.abs("x"), F.abs("y")) / F.col("cutoff")) < MAX_SCALE
    groups = per_group(locs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), fits.alias("fits")))
    if groups.where((F.col("n") > STRIP) | ~F.col("fits")).isEmpty():
        return locs.select("*", F.lit(0).alias("strip"), F.lit(float("inf")).alias("spare"), F.lit(True).alias("whole")), None
    step = F.ceil(PARTS / F.ceil(F.first("n") / STRIP))
    cuts = (locs.join(groups.where((F.col("n") > STRIP) & F.col("fits")), keys).groupBy(*keys)
            .agg(F.percentile_approx("x", [i / PARTS for i in range(1, PARTS)], 10_000).alias("at"), step.alias("step"))
            .select(*keys, F.array_distinct(F.filter("at", lambda _, i: (i + 1) % F.col("step") == 0)).alias("cuts")))
    cuts = per_group(groups.join(cuts, keys, "left").select(*keys, "fits", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts")))

    def strip(x: Column) -> Column:
        return F.size(F.filter("cuts", lambda cut: cut <= x))

    near = F.col("cutoff") * F.lit(PAD)
    both = F.explode(F.sequence(strip(F.col("x") - near * reach), strip(F.col("x") + near * reach)))
    rows = locs.join(cuts, keys).withColumn("own", strip(F.col("x"))).withColumn("strip", both)
    whole = F.col("strip").between(strip(F.col("x") - near), strip(F.col("x") + near)) if reach > 1 else F.lit(True)
    counts = rows.groupBy(*keys, "strip").agg(F.count(F.lit(1)).alias("n"), F.first("fits").alias("fits"))
    # With a reach of 2, the copies cost as much time as the strip's own locations.
    crowded = per_group(counts.where((F.col("n") > MOST / reach) | ~F.col("fits")).select(*keys).distinct())
    # Beyond the first and the last cut there is nothing to miss.
    spare = F.least(F.coalesce(F.col("x") - F.get("cuts", F.col("own") - 1), F.lit(float("inf"))),
                    F.coalesce(F.get("cuts", F.col("own")) - F.col("x"), F.lit(float("inf")))) + F.col("cutoff") * 0.999
    rows = rows.select(*locs.columns, "strip", F.when(F.col("strip") == F.col("own"), spare).alias("spare"), whole.alias("whole"))
    if crowded.isEmpty():
        return rows, None
    return rows.join(crowded, keys, "left_anti"), locs.join(crowded, keys, "left_semi")


class Rows:
    """Points sorted by rows of height ``height`` and then by x, to find those in a stretch of a row."""

    def __init__(self, x: np.ndarray, y: np.ndarray, height: float):
        self.height = height
        self.x = np.sort(x)
        self.numbers, row = np.unique(np.floor(y / height), return_inverse=True)
        place = row * (len(x) + 1) + np.searchsorted(self.x, x)
        self.order = np.argsort(place, kind="stable")
        self.place = place[self.order]

    def below(self, row: np.ndarray, x: np.ndarray, side: str) -> np.ndarray:
        """How many sorted points come before x (side left) or up to it (right) in the given rows."""
        return np.searchsorted(self.place, row * (len(self.x) + 1) + np.searchsorted(self.x, x, side))

    def find(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these row numbers have points, and the place of those rows."""
        row = np.minimum(np.searchsorted(self.numbers, number), len(self.numbers) - 1)
        held = np.flatnonzero(self.numbers[row] == number)
        return held, row[held]


def pairs(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """All (i, j) with first[i] <= j < last[i], for some i at a time: these i, then i (from 0) and j of each pair."""
    ends = np.cumsum(last - first)
    start = 0
    while start < len(first):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS)))
        count = (last - first)[start:stop]
        i = np.repeat(np.arange(stop - start), count)
        yield slice(start, stop), i, np.arange(len(i)) + np.repeat(first[start:stop] - (np.cumsum(count) - count), count)
        start = stop


def distances(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    dx, dy = ax - bx, ay - by
    return np.sqrt(dx * dx + dy * dy)


def crowd(x: np.ndarray, y: np.ndarray, side: float) -> float:
    """Points in the cell of an average point."""
    column, row = (np.unique(np.floor(v / side), return_inverse=True)[1] for v in (x, y))
    counts = np.unique(column * (row.max() + 1) + row, return_counts=True)[1].astype(float)
    return (counts * counts).sum() / counts.sum()


def weight_within(x: np.ndarray, y: np.ndarray, weight: np.ndarray, own: np.ndarray, cutoff: float) -> np.ndarray:
    """Weight of all points nearer than ``cutoff`` to each point where ``own`` is true.

    In every row of cells, a stretch around the point surely lies within the
    cutoff and is counted as a whole; only the points at its two ends are compared.
    """
    parts = int(np.clip(np.sqrt(crowd(x, y, cutoff) / 8), 1, 64))
    rows = Rows(x, y, cutoff / parts)
    sx, sy, sw = x[rows.order], y[rows.order], weight[rows.order]
    before = np.concatenate([[0], np.cumsum(sw)])
    at = rows.order[own[rows.order]]
    px, py = x[at], y[at]
    number, result = np.floor(py / rows.height), np.zeros(len(at), dtype=np.int64)
    slack = 1e-6 * cutoff + 1e-15 * max(np.abs(x).max(), np.abs(y).max())
    for step in range(-parts - 1, parts + 2):
        i, row = rows.find(number + step)
        low = (number[i] + step) * rows.height
        near = np.maximum(np.maximum(low - py[i], py[i] - low - rows.height) - slack, 0)
        far = np.maximum(np.abs(py[i] - low), np.abs(py[i] - low - rows.height)) + slack
        i, row, far, near = (v[near < cutoff] for v in (i, row, far, near))
        outer = np.sqrt(cutoff * cutoff - near * near) + slack
        inner = np.sqrt(np.maximum((cutoff - slack) ** 2 - far * far, 0)) - slack
        first, last = rows.below(row, px[i] - outer, "left"), rows.below(row, px[i] + outer, "right")
        start, stop, sure = first.copy(), first.copy(), inner > 0
        start[sure] = rows.below(row[sure], (px[i] - inner)[sure], "left")
        stop[sure] = rows.below(row[sure], (px[i] + inner)[sure], "right")
        result[i] += before[stop] - before[start]
        for a, b in ((first, start), (stop, last)):
            for some, p, q in pairs(a, b):
                k = i[some]
                close = distances(px[k][p], py[k][p], sx[q], sy[q]) < cutoff
                sums = np.concatenate([[0], np.cumsum(np.where(close, sw[q], 0))])
                ends = np.cumsum((b - a)[some])
                result[k] += sums[ends] - sums[ends - (b - a)[some]]
    found = np.zeros(len(x), dtype=np.int64)
    found[at] = result
    return found[own]


def nearest_above(x: np.ndarray, y: np.ndarray, density: np.ndarray, ids: np.ndarray, own: np.ndarray, side: float,
                  offered: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The nearest denser point of each point where ``own`` is true: its id and distance (infinite if not found).

    Only points where ``offered`` is true can be found.  Points look around in ever wider squares.  The search ends early where
    the squares of many points have become crowded.
    """
    best, parent = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
    left = np.flatnonzero(own & (density < np.max(density, where=offered, initial=density.min())))
    side *= min(1.0, 2 / np.sqrt(crowd(x, y, side)))
    allowed = PAIRS_EACH * len(x) + 10 * PAIRS
    while len(left):
        above = np.flatnonzero(offered & (density > density[left].min()))
        rows = Rows(x[above], y[above], side)
        above = above[rows.order]
        number = np.floor(y[left] / side)
        ranges = []
        for step in (-1, 0, 1):
            i, row = rows.find(number + step)
            ranges.append((i, rows.below(row, x[left[i]] - side, "left"), rows.below(row, x[left[i]] + side, "right")))
        allowed -= sum(int((last - first).sum()) for _, first, last in ranges)
        if allowed < 0:
            break
        for i, first, last in ranges:
            held = last > first
            i, first, last = i[held], first[held], last[held]
            for some, p, q in pairs(first, last):
                k, q = left[i[some]], above[q]
                d = np.where(density[q] > density[k][p], distances(x[k][p], y[k][p], x[q], y[q]), np.inf)
                starts = np.cumsum((last - first)[some]) - (last - first)[some]
                least = np.minimum.reduceat(d, starts)
                lowest = np.minimum.reduceat(np.where(d == least[p], ids[q], np.iinfo(np.int64).max), starts)
                parent[k] = np.where(least < best[k], lowest, np.where(least == best[k], np.minimum(parent[k], lowest), parent[k]))
                best[k] = np.minimum(best[k], least)
        # Farther points can be outside of the square.
        open_ = best[left] >= side * (1 - 1e-6)
        left = left[open_]
        best[left] = np.inf
        side *= 2
    return parent[own], best[own]


def _each_strip(rows: DataFrame, keys: list[str], columns: dict[str, str], found: Callable[[pa.Table, np.ndarray], list]) -> DataFrame:
    """The own locations of every strip with the columns that ``found`` computes for them."""
    ship_package(rows.sparkSession)
    schema = rows.drop("strip", "spare", "whole").schema
    for name, kind in columns.items():
        schema = schema.add(name, kind)

    def search(table: pa.Table) -> pa.Table:
        own = table["spare"].is_valid().to_numpy()
        values = found(table, own) if own.any() else [pa.nulls(0)] * len(columns)
        kept = table.filter(pa.array(own)).drop_columns(["strip", "spare", "whole"])
        for name, value in zip(columns, values):
            kept = kept.append_column(name, value)
        return kept

    return rows.groupBy(*keys, "strip").applyInArrow(search, schema)


def near_weight(locs: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """``locs`` (keys, x, y, cutoff, weight, ...) with their density, the weight of all locations strictly within the cutoff.

    The second table holds the locations of groups that can't be cut into strips, if any.
    """
    rows, crowded = in_strips(locs, keys)

    def counted(table: pa.Table, own: np.ndarray) -> list[pa.Array]:
        x, y, weight = (table[name].to_numpy() for name in ("x", "y", "weight"))
        return [pa.array(weight_within(x, y, weight, own, table["cutoff"][0].as_py()))]

    return _each_strip(rows, keys, {"density": "long"}, counted), crowded


def near_denser(dens: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """``dens`` (keys, x, y, cutoff, loc_id, density, ...) with the nearest denser location, where it is nearby.

    Adds parent_id and parent_dist, both NULL where a strip doesn't tell.  With a column
    ``offered``, only locations where it is true can be parents.  The second
    table holds the locations of groups that can't be cut into strips, if any.
    """
    rows, crowded = in_strips(dens, keys)

    def searched(table: pa.Table, own: np.ndarray) -> list[pa.Array]:
        x, y, density, ids = (table[name].to_numpy() for name in ("x", "y", "density", "loc_id"))
        offered = table["offered"].to_numpy() if "offered" in table.column_names else True
        parent, dist = nearest_above(x, y, density, ids, own, table["cutoff"][0].as_py(), offered)
        open_ = ~(dist < table["spare"].drop_null().to_numpy())
        return [pa.array(parent, mask=open_), pa.array(dist, mask=open_)]

    return _each_strip(rows, keys, {"parent_id": "long", "parent_dist": "double"}, searched), crowded


def near_peaks(locs: DataFrame, keys: list[str], ranked: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """``near_weight`` and ``near_denser`` at once, so that locations are brought together only once.

    If ``ranked``, equal densities rank by the lower loc_id, and parents are the nearest locations of higher rank.
    """
    rows, crowded = in_strips(locs, keys, 2)

    def searched(table: pa.Table, own: np.ndarray) -> list[pa.Array]:
        whole = table["whole"].to_numpy()
        x, y, weight, ids = (table[name].to_numpy() for name in ("x", "y", "weight", "loc_id"))
        cutoff = table["cutoff"][0].as_py()
        density = weight_within(x, y, weight, whole, cutoff)
        x, y, ids, own = x[whole], y[whole], ids[whole], own[whole]
        height = density
        if ranked:
            height = np.empty_like(density)
            height[np.lexsort((-ids, density))] = np.arange(len(density))
        parent, dist = nearest_above(x, y, height, ids, own, cutoff)
        open_ = ~(dist < table["spare"].drop_null().to_numpy())
        return [pa.array(density[own]), pa.array(parent, mask=open_), pa.array(dist, mask=open_)]

    return _each_strip(rows, keys, {"density": "long", "parent_id": "long", "parent_dist": "double"}, searched), crowded
