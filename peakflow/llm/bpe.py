"""Byte-pair encoding and decoding with word ends, by tree concatenation.

Most words are short and merge at once.  A long stretch without any split is
cut into short runs that are encoded independently; neighbouring runs are then
joined pair by pair up a tree.  A join encodes a window around the cut anew
and widens it until its first and last tokens agree with what both sides
already had there.  An encoding is right exactly when each two adjacent tokens
are right together, so the joined run equals that of the uncut text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .batches import int_lists, map_texts
from .wordcache import OTHER, WordCache

#: Symbols in a run that merges at once, and tokens on either side of a cut in the first window.
RUN, WINDOW = 64, 4


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones themselves, the others from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEndBpe:
    """One tokenizer file: lower-cased words, each ending in a marked symbol."""

    def __init__(self, tokenizer_file: str):
        import regex

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [name for name, _ in sorted({**vocab, **self.special}.items(), key=lambda x: x[1])]
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + end] for c in byte_symbols()]
        self.made = [vocab[a + b] for a, b in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.parts = {i: [i] for i in self.inner + self.last}
        for (a, b), new in zip(self.ranks, self.made):
            self.parts[new] = self.parts[a] + self.parts[b]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.chunks = re.compile(OTHER + "+").findall
        self.known, self.known_pieces = WordCache(self.encode_chunk), WordCache(self.encode_piece)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.chunks(text or "")))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, special ones too, joined by spaces."""
        return " ".join(map(self.names.__getitem__, ids))

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a stretch of text without white space."""
        ids = b""
        for part in self.at_special(chunk):
            if part in self.special:
                ids += array("i", [self.special[part]]).tobytes()
            else:
                # Letters are lowered one by one, so a capital sigma never becomes a final one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids += b"".join(map(self.known_pieces.__getitem__, self.pieces(part)))
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece that the split pattern leaves whole."""
        *inner, last = piece.encode("utf-8", "surrogatepass")
        return array("i", self.encode_symbols([*map(self.inner.__getitem__, inner), self.last[last]])).tobytes()

    def encode_symbols(self, symbols: list[int]) -> list[int]:
        """Tokens of one unsplit piece, however long."""
        runs = [self.merge(symbols[i:i + RUN]) for i in range(0, len(symbols), RUN)]
        while len(runs) > 1:
            runs = [self.join(*runs[i:i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
        return runs[0]

    def merge(self, tokens: list[int]) -> list[int]:
        """Join the leftmost adjacent pair of lowest rank until no pair can be joined."""
        rank, never, tokens = self.ranks.get, len(self.ranks), tokens[:]
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours as one text."""
        size = WINDOW
        while True:
            a, b = left[-size:], right[:size]
            new = self.merge([symbol for token in a + b for symbol in self.parts[token]])
            if (size >= len(left) or new[0] == a[0]) and (size >= len(right) or new[-1] == b[-1]):
                return left[:-size] + new + right[size:]
            size *= 2


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordEndBpe:
    return WordEndBpe(tokenizer_file)


def encode_decode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``tokens`` and ``decoded`` in place of the text.

    ``tokens`` holds the ids of the whole text without added special tokens,
    ``decoded`` what they decode to.  ``tokenizer_file`` must lie at the same
    path on every machine.  Null and empty texts give an empty list and an
    empty string; columns already called so are replaced.
    """
    def make():
        bpe = _tokenizer(tokenizer_file)

        def run(texts):
            ids = [bpe.encode(t) for t in texts]
            return [int_lists(ids), pa.array([bpe.decode(np.frombuffer(i, "<i4").tolist()) for i in ids], pa.string())]
        return run

    return map_texts(df, text, {"tokens": ArrayType(IntegerType(), False), "decoded": StringType()}, make)
