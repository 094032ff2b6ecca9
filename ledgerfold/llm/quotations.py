"""Turning mail or forum threads, where replies quote what they answer, into chats. Built-in functions only.

A line's quote level is the number of ``>`` before it. The lines of each level are unwrapped and cut into
sentences, the *passages*, which are normalised and hashed. A quoted passage is joined to the message of its
conversation that first wrote it, so quotes still match when they are trimmed, wrapped anew or changed in case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    expr,
    flatten,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerfold.llm.corpus import evaluate_once
from ledgerfold.llm.reply_order import compute_reply_order
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.ordering import number_rows
from ledgerfold.plans.workspace import materialize_and_clean_up, materialize

_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
_ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"
_PASSAGE_END = r"[.!?]\s|\n[ \t]*+\n"

_MESSAGE_KEY = ["conv_id", "number"]

# How a message's parent was found, the strongest evidence first.
LINK_TYPES = ("quote", "nested_quote", "order")


def _lines(text: Column) -> Column:
    """Each line's quote ``level`` and ``content``, less the lines like "Ann wrote:" that introduce a quote."""

    def parsed(line: Column) -> Column:
        marks = regexp_extract(line, _QUOTE_MARKS, 0)
        level = length(translate(marks, " \t", ""))
        return struct(
            level.alias("level"), substr(line, length(marks) + 1).alias("content")
        )

    def without_attributions(lines: Column) -> Column:
        def stays(line: Column, at: Column) -> Column:
            following = get(
                lines, at + when(get(lines, at + 1)["content"] == "", 2).otherwise(1)
            )
            return when(
                following["level"] > line["level"], ~line["content"].rlike(_ATTRIBUTION)
            ).otherwise(True)

        return F.filter(lines, stays)

    return evaluate_once(transform(split(text, r"\r?\n"), parsed), without_attributions)


def _extract_passages(lines: Column) -> Column:
    """The ``level``, ``digest`` and ``weight`` (its length) of every passage."""

    def at_level(level: Column) -> Column:
        text = array_join(
            transform(
                lines, lambda line: when(line["level"] == level, line["content"])
            ),
            "\n",
            "",
        )
        sentences = split(lower(text), _PASSAGE_END)
        bare = array_remove(
            transform(
                sentences, lambda raw: regexp_replace(raw, r"[\s\p{Punct}]+", "")
            ),
            "",
        )
        described = transform(
            bare, lambda words: struct(level, xxhash64(words), length(words))
        )
        return described.cast("array<struct<level: int, digest: long, weight: int>>")

    return array_distinct(flatten(transform(array_distinct(lines["level"]), at_level)))


def _parse_messages(messages: DataFrame) -> DataFrame:
    def described(lines: Column) -> Column:
        own = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["content"], "\n"
        )
        return struct(
            btrim(own, lit("\n")).alias("text"),
            _extract_passages(lines).alias("passages"),
        )

    parsed = messages.select(
        monotonically_increasing_id().alias("row"),
        "conv_id",
        "turn",
        "role",
        xxhash64(isnull("role"), "role", "text").alias("content_digest"),
        inline(array(evaluate_once(_lines(coalesce("text", lit(""))), described))),
    )
    return materialize(parsed)


def _build_quote_chains(passages: DataFrame) -> DataFrame:
    """Per quoting message, the ``chain`` of the earlier messages that wrote most of each level, outermost first."""
    originals = (
        passages.filter("level = 0")
        .groupBy("conv_id", "digest")
        .agg(F.min("number").alias("source"))
    )
    quoted = null_safe_join(
        passages.filter("level > 0"), originals, ["conv_id", "digest"]
    ).filter("source < number")
    votes = quoted.groupBy(*_MESSAGE_KEY, "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        votes.repartition(*_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(expr("max((weight, source)) AS best"))
    )
    return sources.groupBy(*_MESSAGE_KEY).agg(
        expr("sort_array(collect_list((level, best.source))).source AS chain")
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Each message's ``row`` in ``parsed``, ``number`` in its conversation, ``parent`` and kind of ``link``."""
    distinct = parsed.groupBy("conv_id", "turn", "content_digest").agg(
        F.min("row").alias("row")
    )
    numbered = number_rows(distinct, ["conv_id"], ["turn", "content_digest"], "number")
    numbered = materialize(numbered.select(*_MESSAGE_KEY, "row"))
    chains = _build_quote_chains(
        parsed.select("row", inline("passages")).join(numbered, "row")
    )
    by_quotes = chains.selectExpr(
        "*", "posexplode(chain) AS (nesting, parent)"
    ).selectExpr(
        "conv_id",
        "coalesce(get(chain, nesting - 1), number) AS number",
        "least(nesting, 1) AS link",
        "parent",
    )
    claims = [
        by_quotes.filter("parent < number").withColumn("row", lit(None)),
        numbered.selectExpr("*", "2 AS link", "nullif(number - 1, 0) AS parent"),
    ]
    strongest = (
        "max(row) AS row",
        "max_by(parent, (-link, parent)) AS parent",
        "min(link) AS link",
    )
    return union_all(claims).groupBy(*_MESSAGE_KEY).agg(*map(expr, strongest))


def link_messages(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) with the quotes taken out of their texts, and their place in the thread.

    A message replies to the message that it quotes; failing that, to the one that a later message shows it
    quoting; failing that, to the one before it. ``linked_by`` says which. ``position`` counts from 0 in reply
    order, in which each message is followed by its replies. ``reply_to`` is the position of its parent and
    ``depth`` its number of ancestors. Of equally quoted messages the later is the parent, and a quote of
    something unknown is only removed.

    A null text is empty, a null turn comes first, a null role stays, and a null conv_id is a conversation like
    any other. Equal rows count once; others with the same turn are ordered by a hash of their content. Other
    columns are ignored, and no messages give no rows.
    """
    parsed = _parse_messages(messages)

    def build() -> DataFrame:
        replies = materialize(_resolve_parents(parsed))
        order = compute_reply_order(replies)
        parents = order.selectExpr(
            "conv_id", "number AS parent", "position AS reply_to"
        )
        placed = null_safe_join(
            null_safe_join(replies, order, _MESSAGE_KEY),
            parents,
            ["conv_id", "parent"],
            "left",
        )
        linked_by = when(col("parent").isNotNull(), lit(list(LINK_TYPES))[col("link")])
        return placed.select(
            "row", "position", "reply_to", "depth", linked_by.alias("linked_by")
        )

    places = materialize_and_clean_up(messages.sparkSession, build)
    return (
        parsed.select("row", "conv_id", "turn", "role", "text")
        .join(places, "row")
        .drop("row")
    )


def format_chats(
    linked: DataFrame, template: str = "<|%s|>\n%s\n", max_messages: int = 256
) -> DataFrame:
    """The result of ``link_messages`` as conversations, a long one in several parts of ``max_messages``.

    Returns conv_id, part (from 0), the messages' ``turns`` and ``reply_to`` in reply order, ``n_quoting``, and
    the ``chat``: ``template`` filled with each role (``unknown`` if null) and text.
    """
    in_order = expr(
        "sort_array(collect_list((position, turn, reply_to, role, text))) AS messages"
    )
    parts = linked.groupBy("conv_id", expr(f"position div {max_messages} AS part"))
    parts = parts.agg(in_order, expr("count_if(linked_by = 'quote') AS n_quoting"))
    turns = transform(
        "messages",
        lambda said: format_string(
            template, coalesce(said["role"], lit("unknown")), said["text"]
        ),
    )
    columns = [col("messages.turn").alias("turns"), "messages.reply_to", "n_quoting"]
    return parts.select(
        "conv_id", "part", *columns, array_join(turns, "").alias("chat")
    )
