"""Language identification with a sparse linear model on character n-grams.

Texts become hashed counts of one to three characters, weighted by inverse
document frequency.  A multinomial logistic regression is trained on them by
following the regularised leader: its elastic-net penalty leaves most weights
at zero.  A temperature fitted on texts kept out of training makes the
predicted probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .batches import map_texts, prepare

#: Buckets that n-grams are hashed into, and characters that are counted at a time.
BUCKETS, SLICE = 1 << 16, 1 << 20
#: Language of a text without any letter.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams by bucket; None if it has no letters.

    Letters are lowered and everything between two words counts as one space.
    Very long texts are counted in slices; n-grams don't cross their borders.
    """
    counts, found = np.zeros(BUCKETS, dtype=np.int64), False
    for at in range(0, len(text or ""), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        found = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        grams = np.where(letter, codes, 32)[keep].astype(np.uint32)
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + last[size - 1:]
            else:
                last = grams
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(16), minlength=BUCKETS)
    return counts if found else None


@dataclass
class LanguageModel:
    """Languages, the inverse document frequency of each bucket, its weights by language, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = counts * self.rarity[buckets]
        return values @ self.weights[buckets] / np.sqrt(values @ values) + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability."""
        if not self.languages or (counts := gram_counts(text)) is None:
            return UNKNOWN, 0.0
        buckets = np.flatnonzero(counts)
        chances = softmax(self.logits(buckets, counts[buckets]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequency(df: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows, and the number of texts with letters."""
    def count(batches):
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if (counts := gram_counts(value)) is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "texts"])

    rows = (df.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    seen = np.zeros(BUCKETS + 1, dtype=np.int64)
    seen[rows.bucket] = rows.texts
    return seen[:-1], int(seen[-1])


def fit_languages(df: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  sample: int = 4000, epochs: int = 3) -> LanguageModel:
    """Fit a model on the rows of ``df`` that have a language.

    Document frequencies cover all these rows.  The weights are fitted on
    about ``sample`` of them, the same number for each language as far as
    there are, chosen by a hash of ``key``, so the sample's size does not
    depend on the table's.  Without labelled rows every prediction is ``und``.
    """
    prepare(df.sparkSession)
    rows = df.where(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    languages = sorted(sizes)
    seen, texts = document_frequency(rows, text)
    rarity = np.log((1 + texts) / (1 + seen)) + 1
    model = LanguageModel(languages, rarity, np.zeros((BUCKETS + 1, len(languages))))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, sample / len(languages) / sizes[l])])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003
    chosen = rows.where(draw < share[F.col(language)]).select(language, F.col(key).cast("string"), F.col(text).cast("string"))

    def features(batches):
        for batch in batches:
            out = []
            for label, name, value in zip(*[c.to_pylist() for c in batch.columns]):
                if (counts := gram_counts(value)) is not None:
                    used = np.flatnonzero(counts)
                    out.append((label, name or "", used.astype("<u2").tobytes(), counts[used].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=pa.schema(
                [(names[0], pa.string()), (names[1], pa.string()), (names[2], pa.binary()), (names[3], pa.binary())]))

    names = ["label", "name", "buckets", "counts"]
    table = chosen.mapInArrow(features, "label string, name string, buckets binary, counts binary").toPandas()
    table = table.sort_values(["name", "label", "counts"]).sample(frac=1, random_state=0)
    examples = [(languages.index(label), np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(c, "<u4").astype(np.float64))
                for label, b, c in zip(table.label, table.buckets, table.counts)]
    held, learned = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    follow_leader(model, learned or held, epochs)
    calibrate(model, held)
    return model


def follow_leader(model: LanguageModel, examples: list, epochs: int, rate: float = 1.0, smooth: float = 1.0,
                  l1: float = 0.02, l2: float = 0.5) -> None:
    """Train the weights: after each example they minimise the sum of all gradients so far plus both penalties."""
    sums, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(rows):
        z, spread = sums[rows], (smooth + np.sqrt(squares[rows])) / rate + l2
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / spread)

    for _ in range(epochs):
        for label, buckets, counts in examples:
            values = counts * model.rarity[buckets]
            rows, values = np.append(buckets, BUCKETS), np.append(values / np.sqrt(values @ values), 1.0)
            weights = leader(rows)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            sums[rows] += gradient - (np.sqrt(squares[rows] + gradient ** 2) - np.sqrt(squares[rows])) / rate * weights
            squares[rows] += gradient ** 2
    model.weights = leader(slice(None))


def calibrate(model: LanguageModel, examples: list) -> None:
    """Choose the temperature under which the given examples are likeliest."""
    if not examples:
        return
    labels = np.array([e[0] for e in examples])
    logits = np.stack([model.logits(b, c) for _, b, c in examples])
    choices = np.geomspace(0.05, 20, 200)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` for each whole text.

    A text that is null or has no letters is ``und`` with score 0.  Columns
    already called so are replaced; the text itself stays only if
    ``keep_text`` is set.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(texts):
            found = [shared.value.predict(t) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return run

    return map_texts(df, text, {"lang_pred": StringType(), "score": DoubleType()}, make, keep_text)
