"""SimHash groups, components and text fingerprints against brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from peakflow.llm.components import components
from peakflow.llm.simhash import fingerprint, fingerprint_links, near_duplicates, simhash
from peakflow.llm.spans import PrefixHashes, fingerprint_likeness, fingerprint_text, likeness, shared_start
from peakflow.llm import spans


def groups(nodes, links) -> dict:
    """Smallest reachable node of each node, one link after the other."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def close(values: list[int], bits: int) -> list[tuple[int, int]]:
    return [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits]


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] + [(7, 7), (200, 3)]
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in groups({n for link in links for n in link}, links).items() if n in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_by_definition():
    for text in ["A b C d", "one two", "x y  Z\n\x0bw q w q w q", "É é"]:
        words = text.translate({i: i + 32 for i in range(65, 91)}).replace("\n", " ").replace("\x0b", " ").split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash(text) & (1 << 64) - 1 == expected
    assert simhash(None) == simhash(" \n") == 0


@pytest.mark.parametrize("paired", [600, 1])
def test_links_connect_all_close_fingerprints(spark, paired):
    """Both ways of searching a posting list give the same groups."""
    rng, values = random.Random(2), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.choice((1, 2, 3, 3, 4))):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, paired).collect()
    pairs = close(values, 3)
    assert {tuple(sorted(link, reverse=True)) for link in links} <= set(pairs)
    assert groups(values, links) == groups(values, pairs)


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (3, base), (9, base + " end"), (1, None), (2, ""), (None, " "), (4, "something else here now")]
    df = fingerprint(spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("old")))
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(df).collect())
    marks = [(i or 0, simhash(t)) for i, t in rows]
    assert (marks[0][1] ^ marks[3][1]).bit_count() <= 3
    assert found == [(0, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 3), (9, 3)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_spans_and_extensions():
    rng = random.Random(1)
    a = "".join(rng.choice("abé😀") for _ in range(3000))
    b = a[500:900] + "x" + a[901:]
    left, right = PrefixHashes(a), PrefixHashes(b)
    assert left.span(500, 900) == right.span(0, 400) != left.span(501, 901)
    for i, j in [(500, 0), (0, 0), (600, 100), (2999, len(b) - 1), (3000, 0)]:
        assert left.extension(i, right, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_fingerprints(spark):
    long = " ".join(f"w{i * i}" for i in range(30_000))
    marks = [fingerprint_text(t) for t in ("", "a", "ab", long, long[1:])]
    assert len(set(marks)) == 5 and fingerprint_text(None) == marks[0]
    assert fingerprint_likeness(marks[3], marks[4]) > 0.9 and fingerprint_likeness(marks[0], marks[3]) == 0
    df = spark.createDataFrame([(long, long[:-80_000] + "!" * 80_000), (None, None), (None, "x")], "a string, b string")
    rows = df.select(likeness(spans.fingerprint(F.col("a")), spans.fingerprint(F.col("b"))), shared_start(F.col("a"), F.col("b"))).collect()
    assert 0.5 < rows[0][0] < 1 and rows[0][1] == len(long) - 80_000
    assert [tuple(r) for r in rows[1:]] == [(1.0, 0), (0.0, 0)]
