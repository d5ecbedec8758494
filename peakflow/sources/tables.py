"""Explicit schemas of the input tables and readers that apply them.

Reading with a declared schema keeps a job's column types fixed whatever
the files hold, and lets streaming reads start without inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("set_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("truth", T.IntegerType()),
])

POINT_SETS = T.StructType([
    T.StructField("set_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("extent", T.DoubleType()),
    T.StructField("cutoff", T.DoubleType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("delta_mode", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

POINT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("set_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

POINT_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("set_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("edited_at", T.TimestampType()),
])

CLUSTER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("set_id", T.LongType()),
    T.StructField("k_min", T.IntegerType()),
    T.StructField("k_max", T.IntegerType()),
    T.StructField("cutoff", T.DoubleType()),
    T.StructField("delta_mode", T.StringType()),
    T.StructField("include_self", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "points": POINTS,
    "point_sets": POINT_SETS,
    "point_lines": POINT_LINES,
    "point_edits": POINT_EDITS,
    "cluster_requests": CLUSTER_REQUESTS,
}


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))
