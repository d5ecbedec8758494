"""Text normalisation and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_mode(c: Column) -> Column:
    """Delta-mode spelling rule: trim, lower-case, read '-' and ' ' as '_'.

    NULL stays NULL; callers decide the default.
    """
    return F.regexp_replace(F.lower(F.trim(c)), "[- ]", "_")


def round_half_up(c: Column, scale: int) -> Column:
    """``floor(v * 10^scale + 0.5) / 10^scale`` in doubles."""
    p = float(10 ** scale)
    return F.floor(c * F.lit(p) + F.lit(0.5)) / F.lit(p)
