"""Where jobs keep their intermediate and output tables.

All stage outputs go to the shared folder named by ``spark.checkpoint.dir``.
That folder must be visible to every executor (HDFS, S3, a cluster file
system); tables written there survive the loss of any executor, which
in-memory caching and local checkpoints do not.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  In
    local mode without either, a fresh temporary folder is used, since
    there all tasks share one machine; on a cluster a missing setting is an
    error, because a machine-local folder would lose data with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="peakflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/peakflow/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, *parts: object) -> str:
    """A folder whose name depends only on the job and its inputs.

    Used by restartable jobs: a rerun with the same inputs finds the work a
    stopped run left behind.
    """
    token = hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/peakflow/{job}/{token}"


def partitioned_writer(df: DataFrame, partition_by: list[str] | None = None, tasks: int | None = None) -> DataFrameWriter:
    """Writer of ``df`` with one folder per value of ``partition_by``.

    Rows of one value are brought together first, and Spark splits large
    values over several tasks, so the number of files follows the data.  Of many
    values with few rows, each still costs a file; ``tasks`` then says how many tasks share them.
    """
    if not partition_by:
        return df.write
    if tasks:
        return df.repartition(tasks, *partition_by).write.partitionBy(*partition_by)
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later stages and retries start from
    the written files instead of recomputing the plan.
    """
    partitioned_writer(df, partition_by).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared folder and read back; for ``df.transform(stored)``.

    Unlike a checkpointed table, the one read back carries no knowledge about its
    values along.  In loops, such knowledge grows until planning takes longer than the work.
    Its size is known, too, so Spark can send small tables to every task.
    """
    return write_table(df, run_folder(df.sparkSession, "stored"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system (HDFS, S3, local)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file under ``path``."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Python functions run on executors (pandas steps) refer to the package
    by name; the package is zipped into the checkpoint folder and added
    with ``addPyFile``, the usual way to distribute library code.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="peakflow-pkg-")
    target = os.path.join(folder, "peakflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
