"""Distance and grid-cell expressions.

Every operator computes distances with the same expression,
``sqrt(dx * dx + dy * dy)`` in doubles, so that a pair that is just inside
the cutoff in one stage is also inside it in every other stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid cells are padded by this factor so that floating-point rounding of
# x / side never puts two points closer than the radius two cells apart.
PAD = 1.0 + 1e-6
# Outermost cell index; adding a cell offset to it can't overflow.
LAST_CELL = 2.0 ** 62


def distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance in doubles, exactly as the brute-force definition."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def is_finite(c: Column) -> Column:
    """True when ``c`` is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (c < F.lit(float("inf"))) & (c > F.lit(float("-inf")))


def cell(v: Column, side: Column) -> Column:
    """Index of the grid cell of side ``side`` (padded) holding coordinate ``v``.

    Coordinates too far out for a 64-bit index share the outermost cell.
    """
    index = v / (side * F.lit(PAD))
    return F.floor(F.greatest(F.least(index, F.lit(LAST_CELL)), F.lit(-LAST_CELL)))


def neighbour_offsets() -> Column:
    """The nine (dx, dy) cell offsets of a 3 x 3 block, as an array of structs."""
    return F.array(*[
        F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
        for i in (-1, 0, 1) for j in (-1, 0, 1)
    ])
