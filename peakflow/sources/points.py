"""Cleaning of raw point deliveries and the reports on them.

A point may be delivered several times.  Its *current row* is the one with
the latest ``ingested_at``; ties go to the greatest x, then y, with NULL and
NaN ranking lowest.  The point is kept when that row has finite x and y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakflow.functions import is_finite, utc_date

_LATE_MICROS = 24 * 3600 * 1_000_000


def _rank_key(c: Column) -> Column:
    """Sort key where NULL and NaN tie below every number, -inf included."""
    bad = c.isNull() | F.isnan(c)
    return F.struct(F.when(bad, 0).otherwise(1).alias("ok"),
                    F.when(bad, F.lit(None)).otherwise(c).alias("v"))


def current_order(with_truth: bool = False) -> Column:
    """Ordering struct whose maximum over a point's rows is its current row.

    ingested_at first, then x and y with NULL and NaN lowest; it ends with
    the row's other fields so that exact ties resolve the same way whatever
    the row order.
    """
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        _rank_key(F.col("x")).alias("kx"),
        _rank_key(F.col("y")).alias("ky"),
        F.isnan(F.col("x")).alias("nan_x"),
        F.isnan(F.col("y")).alias("nan_y"),
        F.col("set_id").alias("set_id"),
        F.col("observed_at").alias("observed_at"),
        F.col("x").alias("x"),
        F.col("y").alias("y"),
        *([F.col("truth").alias("truth")] if with_truth else []),
    )


CURRENT_FIELDS = ["set_id", "x", "y", "observed_at", "ingested_at"]


def current_rows(points: DataFrame, with_truth: bool = False) -> DataFrame:
    """One row per point_id: its current row plus ``n_copies``.

    A single aggregation keyed by point_id (partial aggregation runs before
    the shuffle).
    """
    order = current_order(with_truth)
    g = points.groupBy("point_id").agg(
        F.max(order).alias("cur"), F.count(F.lit(1)).alias("n_copies"))
    return g.select(
        "point_id", F.col("cur.set_id").alias("set_id"), F.col("cur.x").alias("x"),
        F.col("cur.y").alias("y"), F.col("cur.observed_at").alias("observed_at"),
        F.col("cur.ingested_at").alias("ingested_at"), "n_copies",
        *([F.col("cur.truth").alias("truth")] if with_truth else []))


def place_order() -> Column:
    """``current_order`` with no more fields than tell set_id, x and y where both are numbers; other coordinates are NULL."""
    x, y = (F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("x", "y"))
    return F.struct("ingested_at", x, y, "set_id")


def placed_points(points: DataFrame) -> DataFrame:
    """``clean_points`` with set_id, point_id, x and y only, for which less has to be shuffled."""
    current = points.groupBy("point_id").agg(F.max(place_order()).alias("row"))
    return current.select("row.set_id", "point_id", "row.x", "row.y").where(is_finite(F.col("x")) & is_finite(F.col("y")))


def current_truth(points: DataFrame) -> DataFrame:
    """point_id and the truth of its current row; of tied rows, the greatest."""
    row = F.struct("ingested_at", _rank_key(F.col("x")), _rank_key(F.col("y")), "truth")
    return points.groupBy("point_id").agg(F.max(row)["truth"].alias("truth"))


def rejection_reason(x: Column, y: Column) -> Column:
    """'null', 'nan' or 'infinite' for the first that holds of x or y; NULL if finite."""
    return (F.when(x.isNull() | y.isNull(), "null")
            .when(F.isnan(x) | F.isnan(y), "nan")
            .when(~is_finite(x) | ~is_finite(y), "infinite"))


def clean_points(points: DataFrame) -> DataFrame:
    """Kept points: one current row per point_id with finite x and y.

    Columns: point_id, set_id, x, y, observed_at, ingested_at, n_copies.
    """
    cur = current_rows(points)
    return cur.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def rejected_points(points: DataFrame) -> DataFrame:
    """Point ids whose current row is not usable, with that row and the reason."""
    cur = current_rows(points)
    return (cur.withColumn("reason", rejection_reason(F.col("x"), F.col("y")))
            .where(F.col("reason").isNotNull()))


def split_clean(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) from one computation of the current rows."""
    cur = current_rows(points).withColumn("reason", rejection_reason(F.col("x"), F.col("y")))
    kept = cur.where(F.col("reason").isNull()).drop("reason")
    return kept, cur.where(F.col("reason").isNotNull())


def point_quality_report(points: DataFrame) -> DataFrame:
    """Per set: raw rows, distinct points, repeats, kept points, rejections, late rows.

    A point is counted under the set of its current row; raw counts are
    taken under the set each row names.
    """
    late = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) > _LATE_MICROS
    raw = points.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(late, 1).otherwise(0)).alias("n_late"))
    cur = current_rows(points).withColumn("reason", rejection_reason(F.col("x"), F.col("y")))
    per = cur.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("n_kept"),
        F.sum(F.when(F.col("reason") == "null", 1).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("reason") == "nan", 1).otherwise(0)).alias("n_nan"),
        F.sum(F.when(F.col("reason") == "infinite", 1).otherwise(0)).alias("n_infinite"))
    j = raw.join(per, "set_id", "full")
    z = F.lit(0).cast("bigint")
    n_rows = F.coalesce(F.col("n_rows"), z)
    n_points = F.coalesce(F.col("n_points"), z)
    return j.select(
        "set_id", n_rows.alias("n_rows"), n_points.alias("n_points"),
        (n_rows - n_points).alias("n_repeats"),
        F.coalesce(F.col("n_kept"), z).alias("n_kept"),
        F.coalesce(F.col("n_null"), z).alias("n_null"),
        F.coalesce(F.col("n_nan"), z).alias("n_nan"),
        F.coalesce(F.col("n_infinite"), z).alias("n_infinite"),
        F.coalesce(F.col("n_late"), z).alias("n_late"))


def late_point_report(points: DataFrame) -> DataFrame:
    """Deliveries that arrived more than 24 hours after observation, per set and UTC arrival day."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    late = points.where(delay > _LATE_MICROS).withColumn("delay", delay)
    return late.groupBy("set_id", utc_date(F.col("ingested_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.countDistinct("point_id").alias("n_points"),
        (F.max("delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        F.min("observed_at").alias("min_observed_at"))


def approx_distinct_points(points: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Estimated distinct point ids per set and UTC observation month.

    Each group first gets a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged across partitions, so repeated rows never raise it.
    Groups whose estimate is at most ``exact_below`` are then counted exactly
    over their own rows only, which makes every count up to 1,000 exact
    while the work for large groups stays one sketch per group.
    """
    keyed = points.select(
        "set_id", F.trunc(utc_date(F.col("observed_at")), "month").alias("month"), "point_id")
    est = keyed.groupBy("set_id", "month").agg(
        F.approx_count_distinct("point_id", rsd).alias("est"))
    small = est.where(F.col("est") <= exact_below).select("set_id", "month")
    exact = (keyed.join(small, ["set_id", "month"], "left_semi")
             .groupBy("set_id", "month").agg(F.countDistinct("point_id").alias("exact")))
    out = est.join(exact, ["set_id", "month"], "left")
    return out.select("set_id", "month",
                      F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("n_points_est"))


def coincident_groups(clean: DataFrame) -> DataFrame:
    """Spots where two or more clean points of a set share exact coordinates.

    Grouping normalises -0.0 to 0.0, so they count as equal.
    """
    g = clean.groupBy("set_id", "x", "y").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("point_id").alias("min_point_id"),
        F.max("point_id").alias("max_point_id"))
    return g.where(F.col("n_points") >= 2).select(
        "set_id", (F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"),
        "n_points", "min_point_id", "max_point_id")


def stream_day_counts(points: DataFrame) -> DataFrame:
    """Deliveries per set and UTC observation day: rows, distinct points, late rows."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    return points.groupBy("set_id", utc_date(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("point_id").alias("n_points"),
        F.sum(F.when(delay > _LATE_MICROS, 1).otherwise(0)).cast("bigint").alias("n_late"))
