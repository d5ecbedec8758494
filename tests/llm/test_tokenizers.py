"""Token counts, BPE and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from peakflow.llm.bpe import WordEndBpe, encode_decode
from peakflow.llm.counts import PieceCounter, count_tokens
from peakflow.llm.tokenfile import read_token_file, with_checksum, write_token_file
from peakflow.session import run_folder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

ODD = ["", " ", "  x", "x  ", "\n \n", "it's we'll", "the<|endoftext|>X", "<s>a</s>", "Σς Ó İK ﬁ 日本 ́a", "a\x1cb c\x85d", "a" * 5001,
       "ab" * 3000 + "c", "the cat\n\n  sat, 12345 times."]


def texts() -> list[str]:
    """Odd texts and random ones."""
    rng = random.Random(7)
    letters = "abcdeé ßΣς'’1234٣ \n\t  ▁İK日́<|endoftext|>sdthe"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)] + [
        "".join(rng.choice("etaoinshr") for _ in range(20_000))]


def library(name: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(TOKENIZERS, name))


def test_counts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    counter, model = PieceCounter(path), SentencePieceProcessor(model_file=path)
    assert [t for t in texts() if counter.count_text(t) != len(model.encode(t))] == []


def test_bpe_equals_the_library():
    bpe, tokenizer = WordEndBpe(os.path.join(TOKENIZERS, "word_bpe_49k.json")), library("word_bpe_49k.json")
    for text in texts():
        ids = np.frombuffer(bpe.encode(text), "<i4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_joined_runs_equal_one_merge():
    bpe, rng = WordEndBpe(os.path.join(TOKENIZERS, "word_bpe_49k.json")), random.Random(3)
    for _ in range(100):
        symbols = [bpe.inner[rng.choice(b"aaabnthe=")] for _ in range(rng.randrange(2, 700))]
        assert bpe.encode_symbols(symbols) == bpe.merge(symbols)


def test_tables_keep_rows_and_replace_clashing_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "the the", "b"), (2, "the the", "b"), (None, "", None)],
                               "doc_id long, text string, TOKENS string")
    encoded = encode_decode(df, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rows = sorted((r.doc_id or 0, len(r.tokens), r.decoded) for r in encoded.collect())
    assert encoded.columns == ["doc_id", "tokens", "decoded"]
    assert rows == [(0, 0, ""), (1, 0, ""), (2, 2, "the</w> the</w>"), (2, 2, "the</w> the</w>")]
    counted = count_tokens(df, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]
    assert count_tokens(df.limit(0), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0


def test_token_file_round_trip(spark):
    tokenizer, rows = library("byte_bpe_50k.json"), [*enumerate(texts()), (10_000, None)]
    random.Random(1).shuffle(rows)
    path = run_folder(spark, "tokens")
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path,
                     os.path.join(TOKENIZERS, "byte_bpe_50k.json"), end_id=2)
    table = read_token_file(spark, path)
    read, start = sorted(table.collect()), 0
    assert len(read) == len(rows)
    sums = {r.doc_id: r.ids_crc32 for r in with_checksum(table).collect()}
    for row, (_, text) in zip(read, sorted(rows)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.tokens, row.n_tokens, row.start) == (ids, len(ids), start)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_token_file(spark):
    path = run_folder(spark, "tokens")
    write_token_file(spark.createDataFrame([], "doc_id long, text string"), path, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), end_id=2)
    assert read_token_file(spark, path).count() == 0
