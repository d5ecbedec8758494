"""Benchmark passages inside documents, found with DataFrame functions alone.

A window is a run of consecutive words of a benchmark item.  A document that
holds the window holds each of its shingles, so it is enough to look for the
rarest one: shingles are counted over all documents, every window is filed
under its rarest shingle, and documents are looked up by their shingles.
Wherever one is found, the window must fit between the document's ends and is
compared word for word.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder, write_table

#: Everything that isn't part of a word: ASCII but for letters and digits.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Bytes of entries that are looked up at once; each such block is small enough to send to every executor.
BLOCK = 64 << 20


def plain_words(text: Column) -> Column:
    """The words of a text in order, ASCII letters lowered, with one space between them; empty if it is null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BETWEEN + ascii_uppercase, " " * len(BETWEEN) + ascii_lowercase)
    return F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")


def words(plain: Column) -> Column:
    return F.array_remove(F.split(plain, " "), "")


def _shingle(at: Column, size: int) -> Column:
    """The shingle of ``words`` that begins at a position."""
    return F.concat_ws(" ", *[F.get("words", at + i) for i in range(size)])


def _lookup(documents: DataFrame, entries: DataFrame, sizes: list[int]) -> DataFrame:
    """Each position of the documents joined with the entries that share its shingle.

    Entries are taken in blocks that fit in memory, so their number has no limit.
    """
    size = entries.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 1
    blocks = -(-size // BLOCK)
    # The outer form lets the words be found once; the inner one tests them beforehand.
    places = documents.select("*", F.posexplode_outer("words").alias("at", "_word"))
    key = _shingle(F.col("at"), sizes[0]) if len(sizes) == 1 else F.explode(
        F.array(*[_shingle(F.col("at"), size) for size in sizes]))
    places = places.withColumn("shingle", key).drop("_word")
    if blocks == 1:
        return places.join(F.broadcast(entries), "shingle")
    parts = [entries.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == i) for i in range(blocks)]
    return reduce(DataFrame.union, [places.join(F.broadcast(part), "shingle") for part in parts])


def window_index(benchmark: DataFrame, documents: DataFrame, item_id: str, text: str, window: int, shingle: int) -> tuple[DataFrame, list[int]]:
    """Windows of all items by their rarest shingle, and the lengths of shingles in use.

    Items shorter than a window are one window; those shorter than a shingle
    are one shingle.  Windows with a shingle that no document has are left out.
    """
    n = F.size("words")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(plain_words(F.col(text))).alias("words")) \
        .where(n > 0).distinct() \
        .withColumn("length", F.least(n, F.lit(window))).withColumn("size", F.least("length", F.lit(shingle)))
    places = items.select("*", F.explode(F.sequence(F.lit(0), n - F.col("size"))).alias("offset"))
    key = reduce(lambda rest, k: F.when(F.col("size") == k, _shingle(F.col("offset"), k)).otherwise(rest),
                 range(1, shingle), _shingle(F.col("offset"), shingle))
    places = write_table(places.withColumn("shingle", key), run_folder(benchmark.sparkSession, "shingles"))
    sizes = sorted(r[0] for r in places.select("size").distinct().collect())
    if not sizes:
        return places.select("shingle", "offset", "item", F.array().alias("windows")), []
    counts = _lookup(documents, places.select("shingle").distinct(), sizes).groupBy("shingle").count()

    first = F.greatest(F.lit(0), F.col("offset") + F.col("size") - F.col("length"))
    starts = F.sequence(first, F.least(F.col("offset"), n - F.col("length")))
    rarest = (places.join(counts, "shingle", "left").withColumn("start", F.explode(starts))
              .groupBy("item", "words", "length", "start")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("key"))
              .where("key.count > 0"))
    content = F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("length")))
    index = rarest.groupBy("key.shingle", "key.offset", "item").agg(
        F.collect_list(F.struct("start", "length", content.alias("content"))).alias("windows"))
    return write_table(index, run_folder(benchmark.sparkSession, "windows")), sizes


def find_contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13, shingle: int = 3) -> DataFrame:
    """For each document: doc_id, n_words, n_hit and ``items``, the ids of the items found in it.

    ``n_hit`` counts the document's words that lie in any occurrence of a
    window of ``window`` words.  ``items`` holds different ids, sorted as
    strings.  Documents keep one row each, repeated ones too; null and empty
    texts have no words.  Other columns are left out.
    """
    # Rows with the same id and text are found together.
    key = [F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("hash")]
    # Texts are cut into words once; the searches read the stored words.
    plain = documents.select(*key, plain_words(F.col(text)).alias("plain"))
    plain = write_table(plain.withColumn("n_words", F.size(words(F.col("plain"))).cast("long")), run_folder(documents.sparkSession, "words"))
    every = plain.select("doc_id", "hash", "n_words")
    source = plain.select("doc_id", "hash", words(F.col("plain")).alias("words"))
    index, sizes = window_index(benchmark, source, item_id, item_text, window, shingle)
    none = F.array().cast("array<string>")
    if not sizes or index.isEmpty():
        return every.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))

    # Only the words around a shingle can be part of its windows.
    low = F.greatest(F.col("at") - window + 1, F.lit(0))
    places = _lookup(source, index, sizes).select(
        "doc_id", "hash", "item", "windows", (F.col("at") - F.col("offset")).alias("shift"), F.size("words").alias("n"),
        low.alias("low"), F.slice("words", low + 1, F.lit(2 * window)).alias("around"))

    def occurs(w: Column) -> Column:
        start, length = F.col("shift") + w["start"], w["length"]
        same = F.concat_ws(" ", F.slice("around", start - F.col("low") + 1, length)) == w["content"]
        return F.when((start >= 0) & (start + length <= F.col("n")), same).otherwise(False)

    # The windows of one entry all hold its shingle, so those that occur together cover one span.
    found = F.filter("windows", occurs)
    span = F.when(F.size(found) > 0, F.struct(
        (F.col("shift") + F.array_min(found["start"])).alias("start"),
        (F.col("shift") + F.array_max(F.transform(found, lambda w: w["start"] + w["length"]))).alias("stop")))
    # As a generator, the comparison stays behind the lookup; as a filter, it would be made part of it and slow it down.
    spans = places.select("doc_id", "hash", "item", F.explode_outer(F.array(span)).alias("span")).where("span is not null")
    hits = spans.groupBy("doc_id", "hash").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                               F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("stop")), lambda done, span: F.struct(
        (done["total"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["stop"]))).alias("total"),
        F.greatest(span["stop"], done["stop"]).alias("stop")), lambda done: done["total"])
    hits = hits.select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), covered.alias("n_hit"), "items")
    return every.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
