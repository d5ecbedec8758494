"""Column expressions shared by the operators; all are Spark built-ins."""

from peakflow.functions.geometry import PAD, cell, distance, is_finite, neighbour_offsets
from peakflow.functions.text import normalize_mode, round_half_up
from peakflow.functions.hashing import unit_hash

__all__ = [
    "PAD", "cell", "distance", "is_finite", "neighbour_offsets",
    "normalize_mode", "round_half_up", "unit_hash",
]
