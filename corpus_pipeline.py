"""From raw documents to the token ids of clean ones.

Each stage takes (spark, docs, tables folder) and returns a table; ``run``
writes it to the shared folder and reads it back as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakflow.llm import queries
from peakflow.llm.bpe import encode_decode
from peakflow.llm.contamination import find_contamination
from peakflow.llm.langid import UNKNOWN, fit_languages, identify
from peakflow.llm.simhash import fingerprint, near_duplicates
from peakflow.session import run_folder, write_table

#: Probability from which a document's language is clear enough to fill it in.
SURE = 0.5
#: Row keys that are sent to every executor; more are joined by a shuffle.
BROADCAST = 1_000_000


def row_key() -> Column:
    """What tells rows apart, also those without a doc_id or with a shared one; ordered by doc_id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose key is in the column ``key`` of ``keys``."""
    keys = write_table(keys.select("key").distinct(), run_folder(docs.sparkSession, "dropped"))
    return docs.withColumn("key", row_key()).join(F.broadcast(keys) if keys.count() <= BROADCAST else keys, "key", "left_anti").drop("key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters; where ``lang`` is missing, it is filled in if it is clear.

    Null texts go.  Repeated rows stay, as do all texts with letters if no row has a ``lang`` to learn from.
    """
    found = identify(docs, fit_languages(docs), keep_text=True)
    kept = found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", F.when((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE), F.col("lang_pred")))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest doc_id, from each group of near duplicates.

    Null and empty texts are one group, and so are repeated rows.
    """
    marked = write_table(fingerprint(docs.select(row_key().alias("key"), "text")), run_folder(spark, "simhash"))
    kept = without(docs, near_duplicates(marked, doc_id="key").where("key != component_id"))
    if marked.groupBy("key").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn("key", row_key()).dropDuplicates(["key"]).drop("key")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more; null texts stay."""
    found = find_contamination(docs.select(row_key().alias("key"), "text"), queries.table(spark, folder, "benchmark"), doc_id="key")
    return without(docs, found.where(queries.is_contaminated()).withColumnRenamed("doc_id", "key"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, the token ids of the whole text, and what they decode to; null texts have none."""
    return encode_decode(docs.select("doc_id", "text"), queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_folder(spark, name.replace(" ", "-")))
    return docs
