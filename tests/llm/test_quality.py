"""Quality rules and rearranged texts on small made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakflow.llm.infill import CHARACTER, fill_in_middle, restored, unit_ends
from peakflow.llm.quality import COUNTS, IsolationForest, count_rules, with_counts


def brute_counts(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words, lines = re.findall(word, text), [line for line in text.split("\n") if re.search(word, line)]
    runs = [words[i:i + 3] for i in range(len(words) - 2)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), len(lines))


def test_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a a a", "  é x\x1c y\r\nz", *("".join(rng.choices("ab \n#|é ", k=rng.randrange(80))) for _ in range(300))]
    assert [count_rules(t) for t in texts] == [brute_counts(t) for t in texts]
    rows = with_counts(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, N_Words string")).collect()
    assert {r.doc_id: tuple(r[name] for name in COUNTS) for r in rows} == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_forest_finds_single_rows():
    rng = np.random.default_rng(0)
    rows = np.concatenate([rng.normal(size=(500, 2)), [[9.0, 9.0], [-9.0, -9.0]]])
    scores = IsolationForest(rows, trees=100, sample=256).score(rows)
    assert set(np.argsort(scores)[-2:]) == {500, 501}
    assert (IsolationForest(np.ones((5, 2)), 3, 256).score(np.ones((2, 2))) > 0).all()


def test_rearranged_texts_are_restored(spark):
    texts = [None, "", "a", "é😀\n", "has <S> inside", "<", "ends <P", "a\r\nb\x00c", "x" * 3000]
    rows = [(i if i < 300 else None, texts[i % len(texts)], "old") for i in range(310)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Form string")
    found = fill_in_middle(df.withColumn("same", F.coalesce("text", F.lit("")))).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == 310 and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.restored == r.same
        if r.form == "plain":
            assert r.output == r.same and r.prefix_chars is r.middle_chars is None
        else:
            start, stop = r.prefix_chars, r.prefix_chars + r.middle_chars
            prefix, suffix = "<P>" + r.same[:start], "<S>" + r.same[stop:]
            assert r.output == (prefix + suffix if r.form == "psm" else suffix + prefix) + "<M>" + r.same[start:stop]
    with pytest.raises(ValueError):
        fill_in_middle(df, marks=("<a<", "<b>", "<c>"))


def test_ends_of_units():
    text = "Äb c\n\n d😀" * 50
    for unit in (CHARACTER, r"\w+\W*", r"[^\n]*\n|[^\n]+", r"\X"):
        ends = unit_ends(text, unit)
        assert ends[-1] == len(text)
        for window in (7, 64):
            assert (unit_ends(text, unit, window) == ends).all(), unit
    assert unit_ends("a b", r"\w") is None and unit_ends("aaaa b", r"\w", 2) is None
    assert len(unit_ends("x" * 5_000_000)) == 5_000_000
