"""Deterministic uniform hashing for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def unit_hash(seed: int, c: Column) -> Column:
    """h(seed, v) in [0, 1): the low 53 bits of ``xxhash64(seed, v)`` over 2^53.

    It depends only on the seed and the value, never on partitioning, so
    samples drawn with ``h < f`` are nested in ``f`` and reproducible.
    """
    return (F.xxhash64(F.lit(int(seed)), c).bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))
