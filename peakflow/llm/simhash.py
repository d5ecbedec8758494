"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64 bits, seen as eight bytes.  If two differ in at most
``max_bits`` bits, at least ``8 - max_bits`` of their bytes are equal in place.
The inverted index therefore has one posting list for each choice of that many
positions and their bytes: fingerprints that reach the guaranteed number of
matches meet in a list, others rarely do, and the bits decide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import run_folder, write_table
from .batches import map_texts
from .components import components

#: Words of a document that are hashed at a time.
BLOCK = 1 << 16
#: Posting lists above this size are searched by neighbouring values instead of by pairs.
PAIRED = 600


def simhash(text: str | None, shingle: int = 3) -> int:
    """SimHash of a whole text over its word shingles, repeats included; 0 without words.

    A-Z are lowered and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.  A bit is set if it is set in more
    than half of the shingles' XXH64 hashes (seed 42).
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total, counts = max(len(words) - shingle + 1, 1), np.zeros(64, dtype=np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        runs = zip(*[part[i:] for i in range(shingle)]) if len(part) >= shingle else [part]
        hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, runs)], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(df: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``df`` with the ``fingerprint`` of each whole text (64 bits in a long) in place of the text."""
    return map_texts(df, text, {"fingerprint": LongType()},
                     lambda: lambda texts: [pa.array([simhash(t, shingle) for t in texts], pa.int64())])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, paired: int = PAIRED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has one row for each different ``fingerprint``.  Every
    returned link is within the distance.  Lists of up to ``paired`` values
    give all such pairs.  In a longer list, each value is filed under its
    neighbours within half the distance and within the other half; two values
    within the distance share a neighbour, and one link from each value filed
    there to one of the near ones connects them, so the work stays in
    proportion to the list.
    """
    spark = fingerprints.sparkSession
    choices = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << 8 * position for position in choice) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask")) \
        .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
    length = F.count("*").over(Window.partitionBy("choice", "bytes"))
    shared = write_table(postings.withColumn("length", length).where("length > 1"), run_folder(spark, "postings"))

    short = shared.where(F.col("length") <= paired).drop("length")
    a, b = (short.withColumnRenamed("fingerprint", name) for name in "ab")
    links = a.join(b, ["choice", "bytes"]).where("a < b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")
    long = shared.where(F.col("length") > paired)
    if not long.isEmpty():
        near, rows = max_bits // 2, []
        for k, mask in enumerate(masks):
            free = [i for i in range(64) if not mask >> i & 1]
            for size in range(max_bits - near + 1):
                for bits in combinations(free, size):
                    flip = sum(1 << i for i in bits)
                    rows.append((k, flip - (1 << 64) if flip >> 63 else flip, size <= near))
        flips = spark.createDataFrame(rows, "choice int, flip long, near boolean")
        filed = long.join(F.broadcast(flips), "choice").withColumn("place", F.col("fingerprint").bitwiseXOR(F.col("flip")))
        centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("choice", "place"))
        links = links.union(filed.select(centre.alias("a"), F.col("fingerprint").alias("b")).where("a != b"))
    return links.distinct()


def near_duplicates(df: DataFrame, max_bits: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """``df`` with ``component_id``: the smallest ``doc_id`` reachable over links of ``max_bits`` bits or fewer.

    ``df`` has a ``fingerprint``.  Equal fingerprints are linked, those of
    empty texts too, and a document alone is its own component.  Copies count
    once in the search, so a large group of them costs no more than one.
    A null ``doc_id`` belongs to a component but never names it.
    """
    groups = write_table(df.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), run_folder(df.sparkSession, "fingerprints"))
    linked = components(fingerprint_links(groups.select("fingerprint"), max_bits))
    groups = groups.join(linked, F.col("fingerprint") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.select("fingerprint", "component").join(names, "component").drop("component")
    return df.drop("component_id").join(named, "fingerprint")
