"""Validation of set defaults and of clustering requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakflow.functions import is_finite, normalize_mode

MODES = ("nearest_denser", "farthest")


def _good_cutoff(c: Column) -> Column:
    return is_finite(c) & (c > 0)


def resolve_set_parameters(point_sets: DataFrame) -> DataFrame:
    """Normalise each set's defaults and give the first failing check.

    status: 'ok', or 'bad_cutoff', 'bad_k', 'bad_mode' in that order.
    Sets with status 'ok' are the ones the clustering jobs process.
    """
    mode = F.coalesce(normalize_mode(F.col("delta_mode")), F.lit("nearest_denser"))
    status = (F.when(~_good_cutoff(F.col("cutoff")), "bad_cutoff")
              .when(F.col("k").isNull() | (F.col("k") < 1), "bad_k")
              .when(~mode.isin(*MODES), "bad_mode")
              .otherwise("ok"))
    return point_sets.select(
        "set_id", "cutoff", "k", mode.alias("delta_mode"), status.alias("status"))


def profile_parameters(point_sets: DataFrame) -> DataFrame:
    """Sets that can be profiled (good cutoff and mode; k not needed).

    Columns: set_id, cutoff, delta_mode, include_self, k (k may be NULL or < 1).
    """
    p = resolve_set_parameters(point_sets)
    return (p.where(_good_cutoff(F.col("cutoff")) & F.col("delta_mode").isin(*MODES))
            .select("set_id", "cutoff", "delta_mode", F.lit(True).alias("include_self"), "k"))


def cluster_parameters(point_sets: DataFrame) -> DataFrame:
    """Sets that can be clustered: status 'ok'."""
    p = resolve_set_parameters(point_sets)
    return (p.where(F.col("status") == "ok")
            .select("set_id", "cutoff", "delta_mode", F.lit(True).alias("include_self"), "k"))


def skipped_sets(point_sets: DataFrame, need_k: bool) -> DataFrame:
    """Sets a job leaves out, with the reason (the failing check)."""
    p = resolve_set_parameters(point_sets)
    if need_k:
        return p.where(F.col("status") != "ok").select("set_id", F.col("status").alias("reason"))
    reason = (F.when(~_good_cutoff(F.col("cutoff")), "bad_cutoff")
              .when(~F.col("delta_mode").isin(*MODES), "bad_mode"))
    return p.select("set_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def resolve_cluster_requests(requests: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Fill each request's parameters from its set's defaults and validate.

    One row per request; identical requests stay separate.
    status: 'ok', or 'unknown_set', 'bad_k', 'bad_cutoff', 'bad_mode' in that order.
    """
    s = point_sets.select(
        "set_id", F.col("cutoff").alias("set_cutoff"),
        F.col("delta_mode").alias("set_mode"), F.lit(True).alias("known"))
    r = requests.join(s, "set_id", "left")
    k_to = F.coalesce(F.col("k_max"), F.col("k_min"))
    cutoff = F.coalesce(F.col("cutoff"), F.col("set_cutoff"))
    mode = F.coalesce(normalize_mode(F.col("delta_mode")), normalize_mode(F.col("set_mode")),
                      F.lit("nearest_denser"))
    out = r.select(
        "request_id", "set_id", F.col("k_min").alias("k_from"), k_to.alias("k_to"),
        cutoff.alias("cutoff"), mode.alias("delta_mode"),
        F.coalesce(F.col("include_self"), F.lit(True)).alias("include_self"), "known")
    status = (F.when(F.col("known").isNull(), "unknown_set")
              .when((F.col("k_from") < 1) | (F.col("k_to") < F.col("k_from")), "bad_k")
              .when(~_good_cutoff(F.col("cutoff")), "bad_cutoff")
              .when(~F.col("delta_mode").isin(*MODES), "bad_mode")
              .otherwise("ok"))
    return out.select("request_id", "set_id", "k_from", "k_to", "cutoff", "delta_mode",
                      "include_self", status.alias("status"))
