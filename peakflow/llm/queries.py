"""The operators applied to the tables of a folder, each a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, write_table
from .bpe import encode_decode
from .contamination import find_contamination
from .counts import count_tokens
from .infill import fill_in_middle, restored
from .langid import fit_languages, identify
from .quality import COUNTS, judge_quality, with_counts
from .shards import write_shards
from .simhash import fingerprint, near_duplicates
from .tokenfile import read_token_file, with_checksum, write_token_file
from .webtext import extract_text


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the remaining quarter, on which accuracy can be measured.
    """
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in a token file written from all documents, with their checksum."""
    path = run_folder(spark, "tokens")
    write_token_file(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return with_checksum(read_token_file(spark, path))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    documents = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(documents, tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_decode(documents, tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def is_contaminated():
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages of 13 words or more, and of which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    marked = write_table(fingerprint(table(spark, folder, "documents").select("doc_id", "text")), run_folder(spark, "simhash"))
    return near_duplicates(marked).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that every document was written to, with at most 64 MiB of text in each."""
    documents = table(spark, folder, "documents")
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    return write_shards(documents, run_folder(spark, "shards"), limit=64 << 20, row=row).select("doc_id", "shard", "n_bytes")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed rules and resembles documents that were labelled good."""
    counted = write_table(with_counts(table(spark, folder, "documents").select("doc_id", "text")), run_folder(spark, "counts"))
    judged = judge_quality(counted, table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")


def document_infill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged to fill in its middle, with digests of the result and of the text restored from it."""
    documents = table(spark, folder, "documents").select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "text")
    arranged = fill_in_middle(documents)
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
