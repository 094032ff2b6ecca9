import hashlib
import itertools
from collections import defaultdict

from pyspark.sql.functions import length

from ledgerfold.llm import exact_dedup
from ledgerfold.llm.queries import exact_duplicate_groups
from ledgerfold.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_ascii
from tests.support import assert_matches_sql, assert_same_rows

# All strings over "ab" up to length 5, covering every way that blocks and block pairs can be equal or incomplete.
ALL_SHORT_TEXTS = [
    "".join(letters)
    for size in range(6)
    for letters in itertools.product("ab", repeat=size)
]


def expected_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower_ascii(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_duplicate_groups_match_reference_sql(spark, sample_corpus):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_corpus),
        sample_corpus,
        EXACT_DUPLICATE_GROUPS,
    )


def test_handles_edge_case_texts_and_single_byte_differences(spark, corpus_folder):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        long_text[:-1],
        long_text + "\x00",
        "é" * 1024,
        "é" * 1025,
        "x" + "é" * 1024,
    ]
    expected = [
        (*row, hashlib.sha256(lower_ascii(texts[row[0]]).encode()).hexdigest())
        for row in expected_duplicate_groups(texts)
    ]
    assert_same_rows(exact_duplicate_groups(spark, corpus_folder(texts)), expected)


def test_block_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_shelf", lambda block: length(block).cast("long"))
    texts = ALL_SHORT_TEXTS + [text.upper() for text in ALL_SHORT_TEXTS[::3]]
    assert_same_rows(
        exact_dedup.exact_duplicates(documents(spark, texts), block_bytes=2),
        expected_duplicate_groups(texts),
    )


def test_handles_skewed_duplicate_group_across_partitions(spark, configured):
    texts = ["Same again" if i % 3 == 0 else f"text {i}" for i in range(900)]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = exact_dedup.exact_duplicates(
            documents(spark, texts).repartition(5), block_bytes=3
        )
        assert_same_rows(result_df, expected_duplicate_groups(texts))
