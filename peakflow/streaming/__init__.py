"""Structured Streaming versions of the ingest and refresh jobs."""

from peakflow.streaming.jobs import (
    stream_apply_edits,
    stream_clean_points,
    stream_cluster_refresh,
    stream_point_lines,
    stream_set_day_counts,
)

__all__ = ["stream_apply_edits", "stream_clean_points", "stream_cluster_refresh",
           "stream_point_lines", "stream_set_day_counts"]
