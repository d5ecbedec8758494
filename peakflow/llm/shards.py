"""Shards of bounded size by extendible hashing.

A shard is named by the first bits of its rows' hashes.  The table starts as
one shard; only a shard that exceeds the byte limit is split on another bit.
The directory of shards is worked out from the hashes and sizes alone; then each
row goes straight to its shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder, write_table

#: Bits of a hash, and how many of them come from the key; the rest tell rows of one key apart.
BITS, KEY_BITS = 63, 40
#: Further bits looked at in one job.
STEP = 8
#: Shards whose directory is sent to every executor (32 bytes each).
BROADCAST = 1_000_000


def row_hash(key: Column, row: Column) -> Column:
    """Hash of a row as a non-negative long: bits of ``key``, then bits of ``row``."""
    low = BITS - KEY_BITS
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS), low).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(row), 64 - low))


def plan_shards(rows: DataFrame, limit: int) -> DataFrame:
    """The directory for rows of ``hash`` and ``n_bytes``: depth (bits used), prefix, shard_bytes.

    Every shard holds at most ``limit`` bytes, but for single rows that exceed
    it alone and rows whose whole hashes are equal.
    """
    spark = rows.sparkSession
    level, found = rows, []
    for depth in range(0, BITS, STEP):
        top = min(depth + STEP, BITS)
        root = F.shiftright("hash", BITS - depth) if depth else F.lit(0).cast("long")
        cells = level.groupBy(root.alias("root"), F.shiftright("hash", BITS - top).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        choice = []
        for d in range(depth + (depth > 0), top + 1):
            shard = Window.partitionBy("root", F.shiftright("cell", top - d))
            size = F.sum("n_bytes").over(shard)
            fits = (size <= limit) | (F.sum("n").over(shard) == 1) | F.lit(d == BITS)
            choice.append(F.when(fits, F.struct(F.lit(d).alias("depth"), F.shiftright("cell", top - d).alias("prefix"))))
        cells = write_table(cells.select("cell", "n_bytes", F.coalesce(*choice).alias("shard")), run_folder(spark, "shard-cells"))
        found.append(cells.where("shard is not null").groupBy("shard.depth", "shard.prefix").agg(F.sum("n_bytes").alias("shard_bytes")))
        large = cells.where("shard is null").select("cell")
        if large.isEmpty():
            break
        level = level.join(large, F.shiftright("hash", BITS - top) == F.col("cell"), "left_semi")
    return write_table(reduce(DataFrame.union, found), run_folder(spark, "shard-directory"))


def write_shards(df: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text", row: Column | None = None) -> DataFrame:
    """Write ``df`` at ``path`` with one folder for each shard, and return it read back.

    Added columns are ``n_bytes`` (UTF-8 bytes of the text, 0 if null) and
    ``shard`` (``b`` and the shard's hash bits); columns already called so are
    replaced.  ``row`` tells rows of equal keys apart; by default their texts
    do, and then exact copies of a row stay in one shard.
    """
    kept = [c for c in df.columns if c.lower() not in ("n_bytes", "shard")]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                     row_hash(F.col(key), F.col(text) if row is None else row).alias("_hash"))
    directory = plan_shards(rows.select(F.col("_hash").alias("hash"), "n_bytes"), limit)
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())
    entries = directory.select(F.col("depth").alias("_depth"), F.col("prefix").alias("_prefix"), F.concat(
        F.lit("b"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise("")).alias("shard"))
    shards = directory.count()
    if shards <= BROADCAST:
        entries = F.broadcast(entries)
    # Of the depths in use, exactly one finds a row's shard.
    placed = rows.withColumn("_depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>"))).withColumn(
        "_prefix", F.when(F.col("_depth") > 0, F.expr(f"shiftright(_hash, {BITS} - _depth)")).otherwise(0))
    placed = placed.join(entries, ["_depth", "_prefix"]).select(*[F.col(f"`{c}`") for c in kept], "n_bytes", "shard")
    # Twice as many tasks as shards, so few shards meet in one task, however large the table is.
    placed.repartition(2 * shards + 1, "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
