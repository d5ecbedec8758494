"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the polynomial hash of the
code points before it.  Any span's hash follows from two entries, so equal
spans are found without comparing characters, and the longest common
extension of two positions is found by binary search.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base of the polynomial (odd, so that it can be divided out) and its inverse, modulo 2**64.
BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)
#: Code points in a window, windows in a fingerprint, and code points hashed at a time.
WINDOW, KEPT, BLOCK = 12, 64, 1 << 15


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept and extended by doubling."""
    p = known.get(base, np.ones(1, dtype=np.uint64))
    while len(p) < n:
        p = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
    known[base] = p
    return p[:n]


class PrefixHashes:
    """Hashes of every span of one text, modulo 2**64."""

    def __init__(self, text: str):
        self.text = text
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        codes += np.uint64(1)
        codes *= _powers(BASE, len(codes))
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes, out=self.sums[1:])

    def span(self, start: int, stop: int) -> int:
        """Hash of the span [start, stop)."""
        return (int(self.sums[stop]) - int(self.sums[start])) * pow(INVERSE, start, 1 << 64) % (1 << 64)

    def windows(self, size: int) -> np.ndarray:
        """For each position, the hash of the up to ``size`` code points that end there."""
        n = len(self.text)
        hashes = self.sums[1:].copy()
        if n > size:
            hashes[size:] -= self.sums[1:n - size + 1]
            hashes[size:] *= _powers(INVERSE, n)[1:n - size + 1]
        return hashes

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common span that starts at the two positions."""
        def search(same) -> int:
            low, high = 0, min(len(self.text) - start, len(other.text) - other_start)
            while low < high:
                mid = (low + high + 1) // 2
                low, high = (mid, high) if same(mid) else (low, mid - 1)
            return low

        def equal(n: int) -> bool:
            return self.text[start:start + n] == other.text[other_start:other_start + n]

        found = search(lambda n: self.span(start, start + n) == other.span(other_start, other_start + n))
        # Spans built to collide modulo a power of two are told apart by their characters.
        return found if equal(found) else search(equal)


@lru_cache(maxsize=512)  # a text that comes up again soon, such as that of the row before, is not hashed twice
def fingerprint_text(text: str | None) -> str:
    """Hash of the whole text, then its smallest window hashes, in hexadecimal.

    Every code point closes one window of up to WINDOW code points.  Equal
    texts give equal fingerprints; null counts as the empty text.
    """
    text = text or ""
    whole, least = len(text), np.empty(0, dtype=np.uint64)
    for at in range(0, len(text), BLOCK):
        lead = min(at, WINDOW - 1)
        block = PrefixHashes(text[at - lead:at + BLOCK])
        whole = (whole * 0x100000001B3 + block.span(lead, len(block.text))) % ((1 << 61) - 1)
        values = block.windows(WINDOW)[lead:]
        values *= np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values >>= np.uint64(32)
        # Hashes are spread evenly, so those below this bound nearly always hold enough different ones.
        few = np.unique(values[values < (4 * KEPT << 32) // len(values)])
        least = np.union1d(least, few if len(few) >= KEPT else values)[:KEPT]
    return f"{whole:016x}" + least.astype(">u4").tobytes().hex()


def fingerprint_likeness(a: str, b: str) -> float:
    """Estimated share of windows that two texts have in common, from their fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s[16:]), dtype=">u4") for s in (a, b))
    both = np.union1d(x, y)[:KEPT]
    return float(np.isin(both, np.intersect1d(x, y)).mean()) if len(both) else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text; that of a null text equals the empty text's."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_text)
    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1."""
    @F.pandas_udf("double")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(p, q) for p, q in zip(x, y)], dtype="float64")
    return run(a, b)


def shared_start(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two texts, in code points (null: empty)."""
    @F.pandas_udf("long")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([_shared_start(p or "", q or "") for p, q in zip(x, y)], dtype="int64")
    return run(a, b)


def _shared_start(a: str, b: str) -> int:
    total = 0
    for at in range(0, min(len(a), len(b)), BLOCK):
        p, q = PrefixHashes(a[at:at + BLOCK]), PrefixHashes(b[at:at + BLOCK])
        total += (same := p.extension(0, q, 0))
        if same < BLOCK:
            break
    return total
