"""Results of a slow function of a word, kept while a task works.

Texts repeat most of their words, so tokenizing each different word once per
worker and looking it up afterwards gives the same result much sooner.
"""

from __future__ import annotations

from collections.abc import Callable

#: Characters that Python counts as white space and the tokenizers' patterns do not.
SEPARATORS = r"\x1c-\x1f"
#: Patterns of one white space character and of one other character, as the tokenizers see them.
SPACE, OTHER = rf"[^\S{SEPARATORS}]", rf"[\S{SEPARATORS}]"


class WordCache(dict):
    """``cache[word]`` computes a missing entry; long words are never kept."""

    def __init__(self, compute: Callable, limit: int = 500_000, longest: int = 64):
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word: str):
        result = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = result
        return result
