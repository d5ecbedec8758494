"""Streaming jobs: tables read as streams, results kept as upsert logs.

Each job runs its stream over everything available (``availableNow``) and
returns the resulting table.  ``work`` names the job's folder (streaming
checkpoint and output logs); a rerun with the same ``work`` resumes from the
checkpoint and processes only new input, without loss or duplicates.
``files_per_batch`` splits the input into several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakflow.functions import is_finite, utc_date
from peakflow.plans import sets
from peakflow.session import path_exists, run_folder
from peakflow.sources import edits as E
from peakflow.sources import lines as L
from peakflow.sources import points as P
from peakflow.sources.tables import SCHEMAS, read_table, table_path
from peakflow.streaming.log import latest_per_key, read_log, run_available, write_epoch

_LATE_MICROS = 24 * 3600 * 1_000_000


def stream_source(spark: SparkSession, tables: str, name: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema.

    The table may be a folder of Parquet files (new files are new input) or
    a single ``name.parquet`` file in ``tables``.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    path = table_path(tables, name)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def _folder(spark: SparkSession, job: str, work: str | None) -> str:
    return work.rstrip("/") if work else run_folder(spark, job)


def _current_from(df: DataFrame) -> DataFrame:
    return df.select("point_id", *[F.col("cur." + c).alias(c) for c in P.CURRENT_FIELDS])


def stream_clean_points(spark: SparkSession, tables: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Clean point table maintained from points read as a stream.

    Streaming state holds each point's current row (maximum of the
    ordering struct); each batch's changed points are upserted into the log.
    No row is dropped for arriving late: there is no watermark.
    """
    root = _folder(spark, "stream_clean_points", work)
    src = stream_source(spark, tables, "points", files_per_batch)
    agg = src.groupBy("point_id").agg(F.max(P.current_order()).alias("cur"))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(_current_from(df), f"{root}/log", epoch)

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    cur = latest_per_key(read_log(spark, f"{root}/log", _schema_clean()), ["point_id"])
    return cur.where(is_finite(F.col("x")) & is_finite(F.col("y"))).select(
        "point_id", "set_id", "x", "y", "observed_at", "ingested_at")


def _schema_clean():
    return ("point_id bigint, set_id bigint, x double, y double, "
            "observed_at timestamp, ingested_at timestamp")


def stream_point_lines(spark: SparkSession, tables: str, work: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Parsed point table maintained from point_lines read as a stream.

    One stream keeps, per (set_id, point_id), the valid line with the lowest
    line_id and the count of valid lines; a second one appends invalid data
    lines to the quarantine with the exactly-once file sink.
    """
    root = _folder(spark, "stream_point_lines", work)
    cl = L.classify_lines(stream_source(spark, tables, "point_lines", files_per_batch))
    valid = cl.where(F.col("outcome") == "valid")
    agg = valid.groupBy("set_id", "point_id").agg(
        F.min(F.struct("line_id", "x", "y", "file_name")).alias("f"),
        F.count(F.lit(1)).alias("n_lines"))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select("set_id", "point_id", F.col("f.x").alias("x"), F.col("f.y").alias("y"),
                              F.col("f.file_name").alias("file_name"), "n_lines"),
                    f"{root}/log", epoch)

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    bad = L.invalid_lines(L.classify_lines(stream_source(spark, tables, "point_lines", files_per_batch)))
    run_available(bad.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{root}/quarantine"), f"{root}/checkpoint_quarantine")
    log = read_log(spark, f"{root}/log",
                   "set_id bigint, point_id bigint, x double, y double, file_name string, n_lines bigint")
    return latest_per_key(log, ["set_id", "point_id"]).select(
        "set_id", "point_id", "x", "y", "file_name", "n_lines")


def stream_apply_edits(spark: SparkSession, tables: str, work: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Point table after applying point_edits read as a stream to the clean points.

    Streaming state keeps each point's latest valid edit (the maximum of
    (edited_at, edit_id)), so an edit arriving after newer ones changes
    nothing, and re-delivered copies are harmless.  The clean table is a
    static side of a stream-static join.
    """
    root = _folder(spark, "stream_apply_edits", work)
    clean = P.clean_points(read_table(spark, tables, "points"))
    clean_path = f"{root}/clean"
    if not path_exists(spark, f"{clean_path}/_SUCCESS"):
        clean.write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    cl = E.classify_edits(stream_source(spark, tables, "point_edits", files_per_batch), clean, dedupe=False)
    agg = cl.where(F.col("reason").isNull()).groupBy("point_id").agg(
        F.max(F.struct("edited_at", "edit_id", "op", "set_id", "x", "y")).alias("e"))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select("point_id", F.col("e.edit_id").alias("edit_id"), F.col("e.op").alias("op"),
                              F.col("e.set_id").alias("edit_set_id"), F.col("e.x").alias("ex"),
                              F.col("e.y").alias("ey")), f"{root}/log", epoch)

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    log = read_log(spark, f"{root}/log", "point_id bigint, edit_id bigint, op string, "
                                         "edit_set_id bigint, ex double, ey double")
    return E.apply_edits(clean, latest_per_key(log, ["point_id"]))


def stream_set_day_counts(spark: SparkSession, tables: str, work: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Deliveries per set and UTC observation day from points read as a stream.

    The stream keeps counts per (set_id, day, point_id) in update mode, so a
    late row updates a day already emitted; the final table sums them.
    """
    root = _folder(spark, "stream_set_day_counts", work)
    src = stream_source(spark, tables, "points", files_per_batch)
    late = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) > _LATE_MICROS
    agg = src.groupBy("set_id", utc_date(F.col("observed_at")).alias("day"), "point_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("l"))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{root}/log", epoch)

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    log = read_log(spark, f"{root}/log", "set_id bigint, day date, point_id bigint, c bigint, l bigint")
    cur = latest_per_key(log, ["set_id", "day", "point_id"])
    return cur.groupBy("set_id", "day").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_points"),
        F.sum("l").cast("bigint").alias("n_late"))


_LABELLED = ("set_id bigint, point_id bigint, x double, y double, density bigint, parent_id bigint, "
             "delta double, gamma double, is_center boolean, cluster int, depth int, center_id bigint")


def stream_cluster_refresh(spark: SparkSession, tables: str, work: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Labelled table kept current while points arrive as a stream.

    Each micro-batch upserts the changed current rows, finds the sets they
    touch (new set and previous set of every changed point), reclusters
    only those sets from the whole clean state, and records the sets'
    new labelled rows under the batch's epoch.  The labelled table takes,
    per set, the rows of the latest epoch that touched it.
    """
    root = _folder(spark, "stream_cluster_refresh", work)
    ps = read_table(spark, tables, "point_sets")
    src = stream_source(spark, tables, "points", files_per_batch)
    agg = src.groupBy("point_id").agg(F.max(P.current_order()).alias("cur"))
    log_root = f"{root}/log"

    def batch(df: DataFrame, epoch: int) -> None:
        rows = _current_from(df).checkpoint()
        before = latest_per_key(read_log(spark, log_root, _schema_clean(), below=epoch), ["point_id"])
        moved = before.join(rows.select("point_id"), "point_id", "left_semi").select("set_id")
        touched = rows.select("set_id").unionByName(moved).distinct()
        write_epoch(rows, log_root, epoch)
        state = latest_per_key(read_log(spark, log_root, _schema_clean(), below=epoch + 1), ["point_id"])
        state = state.where(is_finite(F.col("x")) & is_finite(F.col("y")))
        lab = sets.cluster_sets(state.join(touched, "set_id", "left_semi"), ps)
        write_epoch(lab.select(*[c.split()[0] for c in _LABELLED.split(", ")]), f"{root}/labelled", epoch)
        write_epoch(touched, f"{root}/touched", epoch)

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    touched = read_log(spark, f"{root}/touched", "set_id bigint")
    last = touched.groupBy("set_id").agg(F.max("epoch").alias("epoch"))
    lab = read_log(spark, f"{root}/labelled", _LABELLED)
    return lab.join(last, ["set_id", "epoch"]).drop("epoch")
