"""Conversations for training from trees of replies.

Each leaf of a tree ends one possible conversation: the messages from the root down to it. Joins of
the table with itself find them all at once. First each message learns its ancestors 1, 2, 4, 8 and so on levels up, with the sum of the scores on the way.
Each leaf then learns the mean score of its branch, and the chosen ones collect
their whole paths. The number of joins grows with the logarithm of the depth. Each chosen branch is written as one text.

A turn is written as ``<turn ROLE>``, a line end, its text, ``</turn>`` and a line end. A text that itself holds ``<turn`` or ``</turn``
gets a backslash after the ``<``, and one more if there are some already, so that reading takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from marketsignals.session import settled

#: The role whose texts are learned.
LEARNED = "assistant"
END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """(tree, leaf, node, height): the messages of root-to-leaf paths of ``messages(tree, node, parent, score)``.

    ``height`` counts up from the leaf, 0. With ``per_tree``, only that many paths with the highest mean score are listed for each
    tree. They are chosen before any path is listed, by sums that the joins carry along: all paths of a deep tree with many leaves
    together are far longer than the tree. A message whose parent is missing is a root. Messages that reply to each other in a circle
    reach no root, and neither do replies to them; they form no path.
    """
    known = settled(messages.select("tree", "node", F.col("parent").alias("up"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
                                    F.col("score").isNotNull().cast("long").alias("scored")))
    at_parent = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_node"))
    # Each level has only the messages with an ancestor so far up: few are deep. Sums leave out that ancestor.
    above = known.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"))
    levels, most = [settled(known.join(above, at_parent).select(known.columns))], known.count()
    while 2 ** (len(levels) - 1) <= most and not levels[-1].isEmpty():
        above = levels[-1].select(*[F.col(c).alias(f"_{c}") for c in known.columns])
        levels.append(settled(levels[-1].join(above, at_parent).select(
            "tree", "node", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"), (F.col("scored") + F.col("_scored")).alias("scored"))))
    rootless = levels[-1].select(F.col("tree").alias("_tree"), F.col("node").alias("_node"))
    parents = levels[0].select(F.col("tree").alias("_tree"), F.col("up").alias("_node")).distinct()
    at_node = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node"))
    leaves = known.join(parents.union(rootless), at_node, "left_anti").select("tree", F.col("node").alias("leaf"), "node")
    if per_tree is not None:
        leaves = settled(_best(leaves, known, levels, per_tree))
    paths = leaves.withColumn("height", F.lit(0))
    for level in reversed(range(len(levels) - 1)):
        jump = levels[level].select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), "up")
        step = F.array(F.struct("node", "height"), F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("height") + 2 ** level).alias("height"))))
        paths = paths.join(jump, at_node, "left").select("tree", "leaf", F.inline(F.filter(step, lambda x: x.isNotNull())))
    return paths


def _best(leaves: DataFrame, known: DataFrame, levels: list[DataFrame], per_tree: int) -> DataFrame:
    """The ``leaves`` of the ``per_tree`` paths with the highest mean score of each tree; each climbs to its root in growing sums."""
    at_node = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node"))
    climbing = leaves.withColumns({"total": F.lit(0.0), "scored": F.lit(0).cast("long")})
    for part in [*reversed(levels[:-1]), known]:  # the last step adds the root itself
        jump = part.select(*[F.col(c).alias(f"_{c}") for c in known.columns])
        climbing = climbing.join(jump, at_node, "left").select(
            "tree", "leaf", F.coalesce("_up", "node").alias("node"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("total", "scored")])
    order = W.partitionBy("tree").orderBy(F.try_divide("total", "scored").desc_nulls_last(), "leaf")
    return climbing.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_tree).select("tree", "leaf", F.col("leaf").alias("node"))


def format_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """One row per chosen branch: tree, leaf, score, ``formatted`` and ``learned``, the (start, length)
    spans of the texts of :data:`LEARNED`, in characters.

    ``messages`` has the columns tree, node, parent, role, text and score; a node's number is unique in its tree. Null roles and
    texts count as empty, null scores as none. ``per_tree`` branches with the highest mean score are chosen, of
    equal ones that with the least leaf; None takes all. An empty table gives an empty result.
    """
    full = messages.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), "score",
                           F.url_encode(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    at_node = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node"))
    head = F.concat(F.lit("<turn "), F.col("role"), F.lit(">\n"))
    down = W.partitionBy("tree", "leaf").orderBy(F.col("height").desc())
    turns = branches(messages, per_tree).join(full, at_node).withColumn("piece", F.concat(head, "text", F.lit(END))) \
        .withColumn("start", F.sum(F.length("piece")).over(down) - F.length("piece") + F.length(head)) \
        .withColumn("span", F.when(F.col("role") == LEARNED, F.struct("start", F.length("text").alias("length"))))
    one = turns.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "piece", "span"))).alias("turns"))
    return one.select("tree", "leaf", "score", F.array_join("turns.piece", "").alias("formatted"),
                      F.filter("turns.span", lambda span: span.isNotNull()).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) from a formatted conversation."""
    parts = F.filter(F.split(formatted, END), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>", 1)).alias("role"), unescape(F.regexp_replace(part, "^<turn [^>]*>\n", "")).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the learned spans, as it was before it was written."""
    return F.array_join(F.transform(learned, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"]))), "")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Messages for :func:`format_branches` from rows (conv_id, turn, role, text) in which each turn replies to the one before.

    Null turns come first; equal turns are ordered by role and text, nulls first.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text") \
        .withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(None).cast("double")})
