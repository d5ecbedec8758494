"""Upsert tables kept as a log of micro-batch outputs.

A streaming aggregation in update mode emits, per micro-batch, the keys
whose aggregate changed.  Each batch is written to its own epoch folder
(overwritten if the batch is replayed after a failure, so replays are
idempotent), and the current table holds, per key, the row of the latest
epoch.  Writes are proportional to the batch, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakflow.session import list_names, path_exists


def epoch_folder(root: str, epoch: int) -> str:
    return f"{root}/epoch={int(epoch):012d}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_folder(root, epoch))


def committed_epochs(spark: SparkSession, root: str, below: int | None = None) -> list[str]:
    out = []
    for name in list_names(spark, root):
        if name.startswith("epoch=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            if below is None or int(name.split("=")[1]) < below:
                out.append(f"{root}/{name}")
    return out


def read_log(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """All committed epochs (with an ``epoch`` column) or an empty table."""
    paths = committed_epochs(spark, root, below)
    if not paths:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("int"))
    return spark.read.option("basePath", root).parquet(*paths).withColumn(
        "epoch", F.col("epoch").cast("int"))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest epoch (one row per key and epoch is assumed)."""
    last = log.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return log.join(last, [*keys, "epoch"]).drop("epoch")


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()

