"""Repair of conversations, compared with trying every edit, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from peakflow.llm.repair import audit_conversations, cheapest_edits, repaired_digests, repaired_turns


def try_all(turns: str) -> tuple[int, str]:
    """Least cost and first audit of all edits that give a sound conversation."""
    best = (4 * len(turns), "D" * len(turns))

    def go(i, roles, cost, audit):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(i, roles + role, cost + 3, audit + "I")
        if i < len(turns):
            go(i + 1, roles, cost + 4, audit + "D")
            if turns[i] != "-":
                cost += 3 * turns[i].isupper()
                go(i + 1, roles + turns[i].lower(), cost, audit + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 3, audit + "R")

    go(0, "", 0, "")
    return best


def test_cheapest_edits_equal_all_edits():
    rng = random.Random(3)
    cases = ["".join(c) for n in range(4) for c in product("suaxUA-", repeat=n)]
    cases += ["".join(rng.choices("suaxSUAX-", k=rng.choice((4, 5)))) for _ in range(60)]
    for turns in cases:
        assert cheapest_edits(turns) == try_all(turns), turns


def test_long_conversation():
    assert cheapest_edits("ua" * 30_000) == (0, "K" * 60_000)
    cost, audit = cheapest_edits("u" * 3001)
    assert cost == 3 * 1501 and audit.count("I") + audit.count("R") == 1501


def repair_by_hand(rows):
    """Faults, audit and repaired lines of one conversation, row by row."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        counts.update({fault: counts[fault] + 1} if fault else {})
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        turns += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    numbers = {n for known, n, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = try_all(turns)
    left, lines = iter(rows), []
    for edit in audit:
        role, text = next(left)[2:] if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    return (gaps, *counts.values(), illegal, cost, audit), lines


def test_conversations_equal_repair_by_hand(spark):
    rng = random.Random(5)
    texts = ["Yes.", "Why?", "It br", "", None, " \n", "Wait!\t", "é", "x "]
    rows = [(conv, rng.choice((None, *range(6))), rng.choice(("user", "assistant", "system", "tool", "", None)), rng.choice(texts), 1)
            for conv in [None, *range(40)] for _ in range(rng.randrange(1, 6))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    expected = {conv: repair_by_hand(turns) for conv, turns in by_conv.items()}
    audits = audit_conversations(df).checkpoint()
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {conv: found for conv, (found, _) in expected.items()}
    lines = {}
    for r in repaired_turns(df, audits).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {conv: turns for conv, (_, turns) in expected.items() if turns}
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(df, audits).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(turns).encode()).hexdigest() for conv, (_, turns) in expected.items()}
    assert audit_conversations(df.limit(0)).count() == repaired_turns(df.limit(0), audits.limit(0)).count() == 0
