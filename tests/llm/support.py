"""Small test corpora. All texts, credentials and messages in this directory are synthetic."""

import random
import re
import string

from tests.support import collect_rows, create_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = ["the", "of", "and", "to", "in"]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.2 else generate_word()
        for _ in range(count)
    ]


def random_prose(seed, count: int = 120, per_line: int = 40) -> str:
    words = [
        word + "." * (i % 10 == 9) for i, word in enumerate(random_words(seed, count))
    ]
    return "\n".join(
        " ".join(words[start : start + per_line]).capitalize()
        for start in range(0, count, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "ÉCOLE İ ẞ K ΣΑΣ",
    "école i̇ ß k σας",
    "no break em\x1cseparator\x85next   line",
    "\x00 nul \x7f and 😀😀 字字字 é",
    "a a a a a a a",
    "line\nline\n\n\nline\r\nLine\n",
    "<|endoftext|> it's  1234567 don't",
    "x" * 30_000,
    random_prose("long", 20_000),
]


def documents(spark, texts):
    """Create a documents DataFrame. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", rows)


def collect_by_id(df) -> dict:
    """Collect the rows as dicts keyed by the first column, which must be unique."""
    rows = collect_rows(df)
    rows_by_id = {row[0]: dict(zip(df.columns, row)) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


# Names that collide with the operators' internal columns, and names that need quoting.
CLASHING_COLUMNS = "count row old new edit doc change kept name line words votes length offset end a.b `c`".split()


def make_messy_documents(spark, texts: dict):
    """Create a DataFrame with each document twice, a null-text row per ID, one null-ID row and colliding columns."""
    pairs = [
        *texts.items(),
        *texts.items(),
        *((doc_id, None) for doc_id in texts),
        (None, random_prose("no id")),
    ]
    schema = ", ".join(
        [
            *(f"c{i} string" for i in range(len(CLASHING_COLUMNS))),
            "d long, t string, n long",
        ]
    )
    df = create_df(spark, schema, [(*CLASHING_COLUMNS, *pair, None) for pair in pairs])
    return df.toDF(*CLASHING_COLUMNS, "doc_id", "text", "n_chars")
