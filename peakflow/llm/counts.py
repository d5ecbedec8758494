"""Token counts by byte-pair merging, without producing any token ids.

The adjacent pairs of a word wait in a heap, best piece first, while the
symbols form a linked list.  Each pop joins two neighbours and queues the two
pairs this creates.  The count is the number of initial symbols less the
number of merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from .batches import map_texts
from .wordcache import WordCache

SPACE = "▁"


class PieceCounter:
    """Counts the tokens of texts for one sentencepiece byte-pair model.

    The model must leave texts as they are but for white space (identity
    normaliser with a leading space), as models with byte fallback do.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.cost = {model.id_to_piece(i).replace(SPACE, " "): -model.get_score(i)
                     for i in range(model.get_piece_size())
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        # No piece has a space after another character or holds a newline, so no merge crosses these places.
        assert not any(re.search(r"[^ ] |\n", piece) for piece in self.cost)
        self.words = re.compile(r"\n| +[^ \n]*|[^ \n]+").findall
        self.adjacent = {piece[i:i + 2] for piece in self.cost for i in range(len(piece) - 1)}
        self.known, self.stretches = WordCache(self.count_word), WordCache(self.count_stretch)

    def count_text(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null and for the empty text."""
        if not text:
            return 0
        return sum(map(self.known.__getitem__, self.words(" " + text.replace(SPACE, " "))))

    def count_word(self, word: str) -> int:
        """Tokens of a word, cut wherever no piece holds the two characters side by side."""
        cuts = [i + 1 for i in range(len(word) - 1) if word[i:i + 2] not in self.adjacent]
        return sum(self.stretches[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)]))

    def count_stretch(self, word: str) -> int:
        """Tokens of a stretch of text that no merge leaves."""
        cost, n = self.cost, len(word)
        # A character outside the vocabulary is spelled out in bytes, none of which merges.
        symbols = sum(1 if c in cost else len(c.encode("utf-8", "surrogatepass")) for c in word)
        end, back = list(range(1, n + 1)), list(range(-1, n))  # end[i]: where the symbol at i stops; 0 once merged
        heap = [(cost[pair], i, i + 2) for i in range(n - 1) if (pair := word[i:i + 2]) in cost]
        heapify(heap)
        merges = 0
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has merged with another neighbour since
            merges += 1
            end[start], end[middle], back[stop] = stop, 0, start
            if start and (pair := word[(before := back[start]):stop]) in cost:
                heappush(heap, (cost[pair], before, stop))
            if stop < n and (pair := word[start:end[stop]]) in cost:
                heappush(heap, (cost[pair], start, end[stop]))
        return symbols - merges


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(df: DataFrame, model_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the tokens of each whole text counted in ``name`` in place of the text.

    ``model_file`` must lie at the same path on every machine.  Null and
    empty texts have 0 tokens; rows that repeat are counted each; a column
    already called ``name`` is replaced.
    """
    def make():
        count = _counter(model_file).count_text
        return lambda texts: [pa.array(map(count, texts), pa.int64())]

    return map_texts(df, text, {name: LongType()}, make)
