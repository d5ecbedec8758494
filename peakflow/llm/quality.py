"""Documents that are unlike others by simple counts, found with an isolation forest.

Counts of words, symbols and repeats make every document a short row of rates.
A tree splits a sample of such rows at random until each is alone; unusual
documents end up alone after few splits (Liu, Ting and Zhou, 2008).  Labelled
documents decide how unusual one may be.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..functions import unit_hash
from .batches import map_texts, prepare

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: Steps between the least and the greatest score that a threshold can take.
STEPS = 1000


def count_rules(text: str | None) -> tuple[int, ...]:
    """The counts of one whole text, in the order of ``COUNTS``; all 0 for null.

    Words end at ASCII white space.  ``word_chars`` are their code points.
    ``n_lines`` are lines with a word, ``n_dup_lines`` those equal to an earlier
    one.  ``n_repeat_words`` lie in a run of three words that occurs again.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    repeated = 0
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) < len(runs):
        times, marked = Counter(runs), bytearray(len(words))
        for at, run in enumerate(runs):
            if times[run] > 1:
                marked[at:at + 3] = b"\1\1\1"
        repeated = sum(marked)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of each text in place of it."""
    def make():
        return lambda texts: [pa.array(column, pa.int64()) for column in zip(*map(count_rules, texts))] \
            if texts else [pa.array([], pa.int64())] * len(COUNTS)
    return map_texts(df, text, {name: LongType() for name in COUNTS}, make)


def rates(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: letters of a word, and the shares of symbols, repeated words and repeated lines.

    Rates don't depend on length, so a long document isn't unusual for being
    long.  Some repeats are normal, so their shares are rounded down, to tenths
    and fifths; a repeated line counts less where there are few lines.
    """
    words, chars, symbols, dup_lines, repeated, lines = np.asarray(counts, dtype=float).T
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / np.maximum(chars, 1), np.floor(10 * repeated / some) / 10,
                     np.floor(5 * dup_lines / (lines + 2)) / 5], axis=1)


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean number of splits that leave one of ``n`` rows alone in a random tree."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


class IsolationForest:
    """Random trees over rows of numbers, each grown from ``sample`` of them.

    A node's children lie at twice its place plus one and two.  A leaf sends
    every row to the left, so all rows take equally many steps.
    """

    def __init__(self, rows: np.ndarray, trees: int, sample: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        inner, every = 2 ** self.depth - 1, 2 ** (self.depth + 1) - 1
        self.column = np.zeros((trees, inner), dtype=np.int64)
        self.split = np.full((trees, inner), np.inf)
        self.path = np.zeros((trees, every))
        self.typical = max(float(mean_path(sample)), 1e-9)
        for tree in range(trees):
            self._grow(tree, rows[rng.choice(len(rows), sample, replace=False)], 0, 0, rng)

    def _grow(self, tree: int, rows: np.ndarray, node: int, level: int, rng: np.random.Generator) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if level == self.depth or not len(spread):
            while node < self.split.shape[1]:
                node = 2 * node + 1
            self.path[tree, node] = level + mean_path(len(rows))
            return
        column = rng.choice(spread)
        low, high = rows[:, column].min(), rows[:, column].max()
        split = rng.uniform(low, high)
        split = high if split <= low else split  # rounding must not leave a side empty
        self.column[tree, node], self.split[tree, node] = column, split
        right = rows[:, column] >= split
        self._grow(tree, rows[~right], 2 * node + 1, level + 1, rng)
        self._grow(tree, rows[right], 2 * node + 2, level + 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (like the others) to 1 (alone at once)."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, split, path in zip(self.column, self.split, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, column[node]] >= split[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.typical)


def base_failed():
    """Too short, or more than half of the words are repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_scores(counted: DataFrame, trees: int = 100, sample: int = 512, seed: int = 0) -> DataFrame:
    """``counted`` with ``score``: how unusual a document's rates are.

    The forest grows from about ``trees * sample`` different rows at most, chosen
    by their hash; documents that fail the base rules aren't among them, and copies
    count once.  Rows that are equal in all counts score equally.
    """
    spark = counted.sparkSession
    prepare(spark)
    usable = counted.where(~base_failed()).select(*COUNTS)
    different = usable.agg(F.approx_count_distinct(F.xxhash64(*COUNTS))).first()[0]
    share = trees * sample / max(different, 1)
    rows = sorted(usable.where(unit_hash(seed, F.xxhash64(*COUNTS)) < share).distinct().collect())
    if not rows:
        return counted.withColumn("score", F.lit(0.0))
    forest = spark.sparkContext.broadcast(IsolationForest(rates(np.array(rows)), trees, sample, seed))

    @F.pandas_udf("double")
    def score(*counts):
        import pandas as pd

        return pd.Series(forest.value.score(rates(np.stack(counts, axis=1))))

    return counted.withColumn("score", score(*COUNTS))


def find_threshold(scored: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", care: float = 10.0) -> float:
    """The score above which documents are unlike the good ones.

    ``labels`` has 1 for good documents and 0 for bad ones.  The threshold
    keeps most of the good and finds most of the bad; to lose a share of the good
    is ``care`` times as bad as to keep that share of the bad.  All labelled documents count, except those that fail the base
    rules.  Without documents of both kinds, nothing is unusual (infinity).
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    step = F.ceil(F.col("score") * STEPS).cast("int")
    steps = scored.where(~base_failed()).join(known, F.col(key) == F.col("_key")).groupBy(step.alias("step")).agg(
        F.count_if(F.col("_label") == 1).alias("good"), F.count_if(F.col("_label") == 0).alias("bad")).collect()
    counts = np.zeros((STEPS + 2, 2))
    for row in steps:
        counts[row.step] = row.good, row.bad
    if not counts.sum(axis=0).all():
        return float("inf")
    below = np.cumsum(counts, axis=0) / counts.sum(axis=0)
    gain = care * below[:, 0] - below[:, 1]
    # Of several best steps, the greatest removes the least.
    return float(len(gain) - 1 - np.argmax(gain[::-1])) / STEPS


def judge_quality(counted: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", trees: int = 100, sample: int = 512) -> DataFrame:
    """``counted`` with score, ``base_failed`` and ``kept``.

    ``counted`` comes from ``with_counts`` and should be a stored table, since it
    is read three times.  Null and empty texts have no words and so fail.
    Repeated rows are judged each, alike; columns already called by an added name
    are replaced.
    """
    scored = with_scores(counted, trees, sample)
    threshold = find_threshold(scored, labels, key, label)
    return scored.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("score") <= threshold))
