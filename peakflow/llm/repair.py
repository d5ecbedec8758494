"""Conversations with missing, empty, repeated or cut turns, repaired with the fewest changes.

A sound conversation may begin with a system turn, and then user and assistant
take turns, the assistant last.  Each turn is kept, given another role or deleted,
and empty turns are inserted.  Every edit has a cost.  A dynamic program over the turns
finds the least cost from each place to the end; among the cheapest ways, the one
whose edits come first in alphabetical order is taken.  To find it, places are ranked
by their next edit, the next two, four and so on, while pointers double their reach.

Rows are dealt out and sorted by conversation and then streamed.  Besides the
current batch of rows, a task holds one letter for each turn of one conversation and
some hundred bytes for each while it looks for the edits, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import prepare
from .wordcache import WordCache

#: Edits in alphabetical order: delete, insert, keep, and give another role.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added for every turn that breaks off and isn't deleted.
CUT_COST = 3
#: What a conversation has come to: nothing, a system turn, a user's turn or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The turn that can always follow, which is the one to insert or to change a role to.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept turn leads, by the first letter of its role.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "x": (None,) * 4}
#: White space at the end of a text, and what a finished text ends with.
SPACES, STOPS = " \t\n\v\f\r", (".", "!", "?")
FAR = 1 << 60


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and the edits for the turns of one conversation.

    A turn is a letter: s, u, a or x for the role (capital if its text breaks
    off), or ``-`` if it must be deleted.
    """
    n = len(turns)
    # Node 4 * i + state stands before turn i; each edit is an arc to another node.
    arcs = np.full((4 * n + 4, len(EDITS)), -1, dtype=np.int32)
    ahead = [0, FAR, FAR, 0]
    for i in range(n, -1, -1):
        found = [[-1] * len(EDITS) for _ in STATES]
        if i == n:
            here = ahead
        else:
            turn, here, base = turns[i], [], 4 * i + 4
            cut = CUT_COST if turn.isupper() else 0
            for state in STATES:
                ways = [(ahead[state] + COST[DELETE], 0, base + state)]
                if turn != "-":
                    to, kept = FOLLOWING[state], KEPT[turn.lower()][state]
                    ways.append((ahead[to] + COST[REROLE] + cut, 3, base + to))
                    if kept is not None:
                        ways.append((ahead[kept] + COST[KEEP] + cut, 2, base + kept))
                least = min(ways)[0]
                here.append(least)
                for price, edit, to in ways:
                    if price == least:
                        found[state][edit] = to
        # An empty turn may come first; two of them lead back to where they began.
        for state in (USER, ASSISTANT, SYSTEM, NOTHING):
            to = FOLLOWING[state]
            price = here[to] + COST[INSERT]
            if price < here[state]:
                here[state], found[state] = price, [-1] * len(EDITS)
            if price == here[state] and price < FAR:
                found[state][1] = 4 * i + to
        arcs[4 * i:4 * i + 4], ahead = found, here
    return ahead[NOTHING], least_path(arcs)


def least_path(arcs: np.ndarray) -> str:
    """The edits on the way from node 0 to an end that come first in alphabetical order.

    ``arcs`` has, for each node and edit, the next node or -1.
    """
    # The arcs themselves are ranked, at first by their edit; the last one stands for the end.
    start, edit = np.nonzero(arcs >= 0)
    end, first = len(start), np.searchsorted(start, np.arange(len(arcs) + 1))
    if first[0] == first[1]:
        return ""
    follower = np.where(first[:-1] < first[1:], first[:-1], end).astype(np.int32)
    rank = np.append(edit + 1, 0)
    # After an arc, the one of the least rank goes on; arcs are in the order of their edits.
    jumps = [np.append(follower[arcs[start, edit]], end).astype(np.int32)]
    while (jumps[-1] != end).any():
        rank = np.unique(rank * (end + 2) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    path = np.array([rank[:first[1]].argmin()])
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=1).ravel()
    return "".join(EDITS[i] for i in edit[path[path != end]])


def first_letter(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _turns(rows: DataFrame) -> DataFrame:
    """The columns in use, nulls of role and text being empty."""
    return rows.select("conv_id", "turn", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of each value of the first column, read one by one."""
    rows = chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)
    return groupby(rows, itemgetter(0))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the edits that repair it.

    ``rows`` has conv_id, turn, role and text.  Turns go by ``turn`` (null first),
    then role and text.  Columns: conv_id; gaps, the turn numbers missing between the
    least and the greatest; blank, duplicate and truncated, the turns whose first fault
    is to have no text, to repeat an earlier turn or to break off; illegal, the neighbours
    whose roles can't follow each other; cost and ``audit``, one letter for each edit.  Null
    roles and texts are empty; the rows of a null conv_id are one conversation.
    """
    prepare(rows.sparkSession)
    turns = _turns(rows).repartition("conv_id")
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(*STOPS), "truncated")
    letter = first_letter(F.col("role"))
    known = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    marked = turns.withColumn("fault", fault).withColumn("before", F.lag(letter).over(talk)).withColumn("place", F.row_number().over(talk))
    marked = marked.select(
        "conv_id", "place", F.col("turn").cast("long").alias("turn"), "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("letter"),
        F.coalesce(~F.concat("before", letter).isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    schema = rows.select("conv_id").schema
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string")

    def audits(batches):
        edits = WordCache(cheapest_edits)
        for conv, group in _groups(batches):
            counts, letters, low, last, numbers = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), [], None, None, 0
            for _, _, turn, fault, letter, illegal in group:
                letters.append(letter)
                counts["illegal"] += illegal
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    low, last, numbers = turn if low is None else low, turn, numbers + 1
            yield (conv, last - low + 1 - numbers if numbers else 0, *counts.values(), *edits["".join(letters)])

    def run(batches):
        yield from _in_batches(audits(batches), types)

    types = _arrow(schema)
    return marked.sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def _arrow(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its repaired turns: edit, role and text."""
    def repaired(audit: str, group: Iterator[tuple]) -> Iterator[tuple]:
        state = NOTHING
        for edit in audit:
            role = text = ""
            if edit != INSERT:
                *_, role, text = next(group)
            if edit == DELETE:
                continue
            if edit == KEEP:
                state = KEPT[role[0]][state]
            else:
                state = FOLLOWING[state]
                role = ROLES[state]
            yield edit, role, text

    for conv, group in _groups(batches):
        yield conv, repaired(next(group)[-1], group)


def _with_audits(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns in order, each conversation led by its audit in place of a text."""
    prepare(rows.sparkSession)
    heads = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    turns = _turns(rows).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    return heads.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text")


def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 1), edit, role and text.

    ``audits`` comes from ``audit_conversations``.  Conversations whose turns are all deleted have no rows.
    """
    schema = rows.select("conv_id").schema.add("place", "long").add("edit", "string").add("role", "string").add("text", "string")
    types = _arrow(schema)

    def run(batches):
        yield from _in_batches(((conv, place, *turn) for conv, turns in _replay(batches) for place, turn in enumerate(turns, 1)), types)

    return _with_audits(rows, audits).mapInArrow(run, schema)


def repaired_digests(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the lines ``role:text`` of each repaired conversation."""
    schema = rows.select("conv_id").schema.add("repaired_sha256", "string")
    types = _arrow(schema)

    def digest(turns: Iterator[tuple]) -> str:
        total = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            total.update(("\n" * (i > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        return total.hexdigest()

    def run(batches):
        yield from _in_batches(((conv, digest(turns)) for conv, turns in _replay(batches)), types)

    return _with_audits(rows, audits).mapInArrow(run, schema)
