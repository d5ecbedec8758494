"""Conversations from reply trees, formatted for training.

Messages answer one another and so form trees.  Every way from a first message
to one without an answer is a conversation.  Repeated self-joins find these
ways, each reaching twice as far up as the one before; branches are ranked by
the scores of their messages, and the chosen ones are written out with turn
marks and with the places that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder, write_table

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    r"""A text without control strings: each ``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Like ``escape``, on one line."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def branches(messages: DataFrame) -> DataFrame:
    """``conv``, ``leaf``, ``node``, ``above``: the messages on the way up from each one without an answer.

    ``messages`` has ``conv``, ``node`` and ``parent``.  A message whose parent
    is null or missing is a first one.  Ways that run into a circle have no
    first message and are left out.
    """
    spark, folder = messages.sparkSession, run_folder(messages.sparkSession, "branches")
    nodes = messages.select("conv", "node")
    up = write_table(messages.select("conv", F.col("node").alias("child"), F.col("parent").alias("node")).join(nodes, ["conv", "node"])
                     .select("conv", F.col("child").alias("node"), F.col("node").alias("up")), f"{folder}/up0")
    firsts = nodes.join(up, ["conv", "node"], "left_anti")
    leaves = nodes.join(up.select("conv", F.col("up").alias("node")), ["conv", "node"], "left_anti")
    ways = leaves.select("conv", F.col("node").alias("leaf"), "node", F.lit(0).alias("above"))
    longest = nodes.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest and not up.isEmpty():
        higher = ways.join(up, ["conv", "node"]).select("conv", "leaf", F.col("up").alias("node"), F.col("above") + reach)
        ways = write_table(ways.union(higher), f"{folder}/ways{reach}")
        further = up.select("conv", F.col("node").alias("from"), F.col("up").alias("node")).join(up, ["conv", "node"])
        up = write_table(further.select("conv", F.col("from").alias("node"), "up"), f"{folder}/up{reach}")
        reach *= 2
    if not up.isEmpty():
        ways = ways.join(ways.join(firsts, ["conv", "node"]).select("conv", "leaf"), ["conv", "leaf"], "left_semi")
    return ways


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One row for each branch: conv_id, leaf_id, score, formatted, loss.

    ``messages`` has conv_id, node_id, parent_id, role, text and score; other
    columns are left out.  ``score`` is the sum over the branch, and ``best``
    keeps that many branches of each conversation (equal scores: smaller
    leaf_id first), all by default.  ``loss`` lists where the assistant's
    texts lie in ``formatted``: start (from 0) and length in code points.
    Null roles and texts are empty, a null score is 0.  Of rows that share
    conv_id and node_id, which should not occur, the smallest counts.
    """
    # Structs make null ids equal to each other in joins.
    found = messages.select(F.struct("conv_id").alias("conv"), F.struct("node_id").alias("node"),
                            F.when(F.col("parent_id").isNotNull(), F.struct(F.col("parent_id").alias("node_id"))).alias("parent"),
                            "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    single = found.groupBy("conv", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m")).select("conv", "node", "m.*")
    single = write_table(single, run_folder(messages.sparkSession, "messages"))

    branch = Window.partitionBy("conv", "leaf")
    turns = branches(single).join(single, ["conv", "node"])
    if best is not None:
        totals = turns.groupBy("conv", "leaf").agg(F.sum("score").alias("total"))
        place = F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("total"), "leaf"))
        turns = turns.join(totals.withColumn("place", place).where(F.col("place") <= best), ["conv", "leaf"], "left_semi")

    turns = turns.withColumn("head", F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))) \
        .withColumn("body", escape(F.col("text"))).withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = branch.orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn").cast("long")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    ordered = turns.select("conv", "leaf", "score", F.struct((-F.col("above")).alias("at"), "turn", span.alias("span")).alias("t"))
    return ordered.groupBy("conv", "leaf").agg(F.sum("score").alias("score"), F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv.conv_id", F.col("leaf.node_id").alias("leaf_id"), "score", F.array_join("t.turn", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        return F.struct(unescape_role(F.substring(head, F.lit(len(START) + 1), F.length(head))).alias("role"),
                        unescape(F.substring(turn, F.length(head) + 2, F.length(turn))).alias("text"))
    return F.transform(turns, parse)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text that counts for the loss, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
