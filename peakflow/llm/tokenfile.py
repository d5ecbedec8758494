"""Token files: the token ids of all documents, in Parquet.

Each document is one row with its ids as a list column, in ascending order of
document id.  Ids repeat, so they are dictionary-encoded; positions grow, so
they are delta-encoded.  Row groups and pages have a set size and every page is
indexed: a reader that asks for some documents, or for the metadata columns
alone, skips the rest.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from .batches import int_lists, map_texts
from .wordcache import OTHER, SPACE

#: Bytes of a row group and of a page.
ROW_GROUP, PAGE = 32 << 20, 256 << 10
#: Words whose ids are remembered.
REMEMBERED = 700_000
#: Patterns of an ASCII punctuation mark and of a Latin letter.
MARK, LETTER = r"[!-/:-@\[-`{-~]", "[A-Za-zÀ-ÖØ-öø-ɏ]"


class WordEncoder:
    """Encodes texts with one file of the tokenizers library, each different word once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        split, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        # This split never puts white space after another character in one piece, so words encode apart.
        apart = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                 and not spec["normalizer"]
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added))
        self.special = [t["content"] for t in added]
        self.words = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+").findall if apart else lambda text: [text]
        # Nor does it put punctuation after a letter; only special tokens may do that.
        self.parts = re.compile(f"{SPACE}*{MARK}*{LETTER}++(?={MARK}|{SPACE}|\\Z)|{SPACE}*{OTHER}+|{SPACE}+").findall if apart else self.words
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Pieces of a text that encode apart."""
        return self.words(text) if any(name in text for name in self.special) else self.parts(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text (null: none) as little-endian 32-bit integers, without added special tokens."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, split = self.known, [self.split(text or "") for text in texts]
        new = list({word for words in split for word in words if word not in known})
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = array("i", encoding.ids).tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_file(df: DataFrame, path: str, tokenizer_file: str, end_id: int,
                     doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text, add ``end_id`` and write the table at ``path``.

    Rows come in ascending order of ``doc_id`` (null first; equal ids by
    text), and every row is written, repeated or not.  A null or empty text
    has the end id only.  Other columns are left out.
    """
    end = array("i", [end_id]).tobytes()

    def make():
        encoder, part, written = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0

        def run(texts):
            nonlocal written
            ids = [i + end for i in encoder.encode(texts)]
            sizes = [len(i) // 4 for i in ids]
            starts = [*accumulate([written, *sizes])]
            written = starts[-1]
            return [pa.array([part] * len(ids), pa.int32()), pa.array(starts[:-1], pa.int64()),
                    pa.array(sizes, pa.int64()), int_lists(ids)]
        return run

    ordered = (df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    added = {"part": IntegerType(), "part_start": LongType(), "n_tokens": LongType(), "tokens": ArrayType(IntegerType(), False)}
    (map_texts(ordered, "text", added, make).write.mode("errorifexists")
     .option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP).option("parquet.page.size", PAGE).parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start, n_tokens, tokens.

    ``start`` counts the tokens of all documents before.  Filters on
    ``doc_id`` reach the page index, and unread columns stay on disk.
    """
    table = spark.read.parquet(path)
    # One row for each written part, however long the parts are.
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (table.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "tokens"))


def with_checksum(df: DataFrame, tokens: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """``df`` with the unsigned CRC-32 of each id list, as little-endian 32-bit integers, in its place."""
    from zlib import crc32

    def crc(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends, values = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy()).cast("B")
            sums = pa.array([crc32(values[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [sums], names=names)

    kept = [c for c in df.columns if c not in (tokens, name)]
    names = kept + [name]
    schema = df.select(*kept, F.lit(0).cast("long").alias(name)).schema
    return df.select(*kept, tokens).mapInArrow(crc, schema)
