"""Density-peaks operators on grouped point tables.

Every operator works on a table of points carrying the group columns
``keys`` (a point set, or a set and a sample fraction, or a request), a
``point_id`` and double ``x``/``y``, plus a per-row ``cutoff``.  Groups never
interact, so all joins and aggregations include the group columns.
"""
