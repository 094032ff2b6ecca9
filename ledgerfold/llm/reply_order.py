"""Compute the preorder traversal of reply trees, for conversations of any size or shape.

An Euler tour enters and exits each message once. Each step's predecessor is derived from the message's parent,
previous sibling or last reply. Pointer jumping then counts all preceding steps in a logarithmic number of joins
(Tarjan and Vishkin, 1985). No task has to hold an entire conversation.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.ordering import number_rows
from ledgerfold.plans.workspace import materialize, materialize_with_count


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build the Euler tour, in which step ``n`` enters message ``n`` and step ``-n`` exits it."""
    sibling_keys = ["conv_id", "parent"]
    ranked = materialize(number_rows(replies, sibling_keys, ["number"], "birth"))
    prev_siblings = ranked.selectExpr(
        *sibling_keys, "birth + 1 AS birth", "number AS elder"
    )
    last_replies = ranked.groupBy("conv_id", col("parent").alias("replied")).agg(
        F.max("number").alias("last_reply")
    )
    tour_lengths = ranked.groupBy("conv_id").agg((2 * F.count("*")).alias("n_steps"))
    nodes = null_safe_join(ranked, prev_siblings, [*sibling_keys, "birth"], "left")
    nodes = null_safe_join(
        nodes,
        last_replies.withColumnRenamed("replied", "number"),
        ["conv_id", "number"],
        "left",
    )
    enter_step = "struct(number AS step, coalesce(-elder, parent) AS before, 1L AS entered, 1L AS open)"
    exit_step = "struct(-number AS step, coalesce(-last_reply, number) AS before, 0L AS entered, -1L AS open)"
    return null_safe_join(nodes, tour_lengths, ["conv_id"]).selectExpr(
        "conv_id", "n_steps", f"inline(array({enter_step}, {exit_step}))"
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling the range of the tour that each step's counts cover."""
    predecessors = steps.selectExpr(
        "conv_id", "step AS before", "struct(before, entered, open) AS earlier"
    )
    extended = null_safe_join(
        steps.filter("before IS NOT NULL"), predecessors, ["conv_id", "before"]
    ).selectExpr(
        "conv_id",
        "n_steps",
        "step",
        "earlier.before",
        "entered + earlier.entered AS entered",
        "open + earlier.open AS open",
    )
    return extended.unionByName(steps.filter("before IS NULL"))


def compute_reply_order(replies: DataFrame) -> DataFrame:
    """Return the zero-based ``position`` and ``depth`` of each message (conv_id, one-based number, parent).

    Each conversation must have exactly one root message, which has no parent. Messages are ordered depth-first
    (preorder), with siblings sorted by number.
    """
    steps = _build_euler_tour(replies.select("conv_id", "number", "parent"))
    finished = []
    for iteration in count(1):
        is_unfinished = f"n_steps > {2**iteration}"
        steps, n_unfinished = materialize_with_count(
            _jump_pointers(steps), is_unfinished
        )
        finished.append(steps.filter(f"step > 0 AND NOT {is_unfinished}"))
        if not n_unfinished:
            break
        steps = steps.filter(is_unfinished)
    return union_all(finished).selectExpr(
        "conv_id", "step AS number", "entered - 1 AS position", "open - 1 AS depth"
    )
