"""Texts rearranged so that a model learns to fill in a missing middle.

A pattern says what the units of a text are, such as characters, words or
lines.  One match of ``(unit)*`` over the whole text keeps the end of every
repetition, which gives the number of units and both places to cut.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import prepare

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: A unit that is one code point.
CHARACTER = "(?s:.)"
#: Code points that are matched at once.  Every repetition takes some 230 bytes while the match lasts.
WINDOW = 1 << 18


@lru_cache(maxsize=8)
def _repeated(unit: str):
    import regex

    return regex.compile(f"({unit})*")


def unit_ends(text: str, unit: str = CHARACTER, window: int = WINDOW) -> np.ndarray | None:
    """Where each unit of a text ends, or None if the text isn't made of units alone.

    A text beyond the window is matched in several steps, each of which begins
    with the last unit of the one before, since the window may have cut it.
    """
    pattern = _repeated(unit)
    if len(text) <= window:
        found = pattern.fullmatch(text)
        return found and np.array(found.ends(1), dtype=np.int64)
    parts, at, size = [], 0, window
    while at < len(text):
        stop = min(at + size, len(text))
        ends = pattern.match(text, at, stop).ends(1)
        if stop == len(text):
            if not ends or ends[-1] != stop:
                return None
        elif len(ends) < 2 or ends[-2] == at:
            size *= 2
            continue
        else:
            ends.pop()
        parts.append(np.array(ends, dtype=np.int64))
        at = ends[-1]
    return np.concatenate(parts)


def rearrange(text: str | None, draws: tuple[int, int, int, int], unit: str = CHARACTER, marks: tuple[str, str, str] = MARKS,
              plain: int = 10, suffix_first: int = 20) -> tuple[str, int | None, int | None, str]:
    """Form, code points of the prefix and of the middle, and the rearranged text.

    The first two draws choose the cuts, the others the form: in ``plain`` of
    100 cases the text stays as it is, and in ``suffix_first`` of 100 others the
    suffix comes before the prefix.  Null counts as empty.  Texts that are
    empty, hold a mark or aren't made of units stay plain.
    """
    text = text or ""
    ends = None
    if text and draws[2] % 100 < 100 - plain and not any(mark in text for mark in marks):
        ends = unit_ends(text, unit)
    if ends is None:
        return "plain", None, None, text
    first, second = sorted(draw % (len(ends) + 1) for draw in draws[:2])
    start, stop = (int(ends[n - 1]) if n else 0 for n in (first, second))
    before, behind, between = marks
    head, tail = before + text[:start], behind + text[stop:]
    spm = draws[3] % 100 < suffix_first
    return "spm" if spm else "psm", start, stop - start, (tail + head if spm else head + tail) + between + text[start:stop]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, unit: str = CHARACTER,
                   marks: tuple[str, str, str] = MARKS, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``df`` with form, prefix_chars, middle_chars and output in place of the text.

    ``form`` is plain, psm (prefix, suffix, middle) or spm (suffix, prefix,
    middle); the counts are null if it is plain.  What happens to a text depends
    on the seed and its ``key`` alone (a null key counts as empty), so repeated rows
    have equal results.  Columns already called by an added name are replaced.
    Marks must differ and not overlap, or a text could not be restored.
    """
    if any(a[-n:] == b[:n] for a in marks for b in marks for n in range(1, min(len(a), len(b)))) or \
            any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j):
        raise ValueError("marks must not overlap")
    prepare(df.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(df[f"`{key}`"].cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    added = ["form", "prefix_chars", "middle_chars", "output"]
    kept = [name for name in df.columns if name != text and name.lower() not in added]
    source = df.select(*[df[f"`{name}`"] for name in kept], draws.alias("_draws"), df[f"`{text}`"].cast("string").alias("_text"))
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches):
        for batch in batches:
            texts, numbers = batch.column(len(kept) + 1), batch.column(len(kept)).to_pylist()
            rows = [rearrange(t.as_py(), n, unit, marks, plain, suffix_first) for t, n in zip(texts, numbers)]
            new = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + new, names=[*kept, *added])

    schema = source.drop("_draws", "_text").schema.add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return source.mapInArrow(run, schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged to ``output``."""
    # Split at each mark, psm gives "", prefix, suffix, middle and spm gives "", suffix, prefix, middle.
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
