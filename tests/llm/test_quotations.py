"""Tests for quote-based message threading. All messages are synthetic."""

import random
from collections import defaultdict

from ledgerfold.llm.quotations import format_chats, link_messages
from ledgerfold.llm.reply_order import compute_reply_order
from tests.llm.support import random_prose
from tests.support import assert_same_rows, collect_rows, create_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    "Which tent should I take? It has to stand a storm.",
    "Ann wrote:\n\n> WHICH tent should\n> I take?\n\nThe green one. It is light.",
    "> It has to stand a storm.\r\nThen book a hut.",
    "Green fades in the sun.",
    "> > Which tent should I take?\n>\n> The green one.\nHow light is it?\n> It is light.\nIn grams, 2 > 1.",
    ">> The green one.\n> Green fades in the sun.\nMine did not.",
    "> Nobody here said this.\nAs someone wrote:",
]


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [
        (2, 0, "user", "Hello."),
        (2, 1, "assistant", "Hi."),
        (2, 2, None, "> The green one.\nWrong thread."),
    ]
    linked_df = link_messages(create_df(spark, MESSAGE_SCHEMA, rows))
    thread_df = linked_df.filter("conv_id = 1").select(
        "position", "turn", "reply_to", "depth", "linked_by", "text"
    )
    assert sorted(collect_rows(thread_df)) == [
        (0, 0, None, 0, None, THREAD[0]),
        (1, 1, 0, 1, "quote", "The green one. It is light."),
        (2, 3, 1, 2, "nested_quote", "Green fades in the sun."),
        (3, 5, 2, 3, "quote", "Mine did not."),
        (4, 6, 3, 4, "order", "As someone wrote:"),
        (5, 4, 1, 2, "quote", "How light is it?\nIn grams, 2 > 1."),
        (6, 2, 0, 1, "quote", "Then book a hut."),
    ]
    assert sorted(
        collect_rows(format_chats(linked_df, max_messages=2).filter("conv_id = 2"))
    ) == [
        (2, 0, [0, 1], [None, 0], 0, "<|user|>\nHello.\n<|assistant|>\nHi.\n"),
        (2, 1, [2], [1], 0, "<|unknown|>\nWrong thread.\n"),
    ]


def test_handles_nulls_duplicates_ties_long_texts_and_column_name_collisions(spark):
    long_text = random_prose("long", 20_000)
    rows = [
        (None, None, None, None),
        *[(None, 1, "user", long_text)] * 2,
        (None, 2, "user", ""),
        (
            None,
            3,
            "user",
            "> "
            + long_text.replace("\n", "\n> ")
            + "\n"
            + ">" * 5000
            + " deep\nToo long.",
        ),
        (4, 0, "user", "Aaa."),
        (4, 1, "user", "Bbb."),
        (4, 2, "user", "Aaa."),
        (4, 3, "user", "> Aaa. Bbb.\nBoth."),
        (5, 0, "user", "Same turn."),
        (5, 0, "user", "Same turn too."),
    ]
    messages_df = create_df(
        spark,
        f"{MESSAGE_SCHEMA}, row string, position string",
        [(*row, "x", "x") for row in rows],
    )
    linked_df = link_messages(messages_df)
    assert_same_rows(
        linked_df.select("conv_id", "turn", "position", "reply_to"),
        [(None, None, 0, None), (None, 1, 1, 0), (None, 2, 2, 1), (None, 3, 3, 1)]
        + [
            (4, 0, 0, None),
            (4, 1, 1, 0),
            (4, 2, 2, 1),
            (4, 3, 3, 1),
            (5, 0, 0, None),
            (5, 0, 1, 0),
        ],
    )
    assert_same_rows(
        linked_df.filter("conv_id IS NULL").select("text"),
        [("",), (long_text,), ("",), ("Too long.",)],
    )


def test_empty_input_returns_no_chats(spark):
    assert (
        collect_rows(format_chats(link_messages(create_df(spark, MESSAGE_SCHEMA, []))))
        == []
    )


def test_reply_order_is_depth_first_for_chains_stars_and_random_trees(spark):
    rng = random.Random(2)
    tree_specs = {
        1: (1, min),
        2: (64, max),
        3: (40, min),
        4: (90, rng.choice),
        5: (9, rng.choice),
    }
    rows, expected = [], []
    for conv_id, (size, choose_parent) in tree_specs.items():
        children = defaultdict(list)
        for node in range(1, size + 1):
            parent = choose_parent(range(1, node)) if node > 1 else None
            rows.append((conv_id, node, parent))
            children[parent].append(node)
        stack = [(1, 0)]
        for position in range(size):
            node, depth = stack.pop()
            expected.append((conv_id, node, position, depth))
            stack += [(child, depth + 1) for child in reversed(children[node])]
    assert_same_rows(
        compute_reply_order(
            create_df(spark, "conv_id long, number long, parent long", rows)
        ),
        expected,
    )
