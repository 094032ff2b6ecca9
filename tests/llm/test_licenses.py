import re

import pytest

from ledgerfold.llm.license_templates import KEY_PHRASES, NOTICES, Template
from ledgerfold.llm.licenses import license_spans
from ledgerfold.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    random_prose,
)
from tests.support import assert_same_rows, collect_rows

NOTICE = "one may copy this work and pass it on to anybody for any purpose as long as this note stays with every copy"


def expected_license_matches(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
    phrases = [(label, phrase.split()) for label, phrase in KEY_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, ngram in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_key_phrases_match_consecutive_words_at_any_position(
    spark, corpus_folder, sample_texts
):
    phrase_texts = [
        "CC BY-NC",
        "cc by nc cc by nc, CC_BY_NC",
        "under the under the MIT\nLicense; Apache License, Version 2.0",
        "under the mit. x the mit license",
        "under the MİT license, apache license version 20, écc by nc",
        EDGE_CASE_TEXTS[-1] + " under the mit license",
    ]
    texts = [*phrase_texts, *EDGE_CASE_TEXTS, *sample_texts]
    labels_df = license_labels(spark, corpus_folder(texts))
    rows = collect_by_id(labels_df).values()
    expected = [
        (doc_id, *expected_license_matches(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([list(row.values())[:6] for row in rows], expected)
    for row in rows:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0.8 <= row["score"] <= 1) if row["labels"] else row["score"] == 0
        assert ("gpl-3" in row["labels"]) == (
            "general public license, version 3" in lower_ascii(texts[row["doc_id"]])
        )


def test_labels_every_default_notice(spark):
    texts = [
        f"{random_prose(seed)}\n{notice.text}\n{random_prose(-seed)}"
        for seed, notice in enumerate(NOTICES)
    ]
    labels_df = (
        license_spans(documents(spark, texts)).select("doc_id", "label").distinct()
    )
    assert_same_rows(labels_df, enumerate(notice.label for notice in NOTICES))


def test_matches_edited_notices_as_one_span_and_ignores_fragments(spark):
    edited_notices = [
        NOTICE,
        NOTICE.replace("pass it", "freely pass it"),
        NOTICE.replace(" to anybody", ""),
        NOTICE.replace("anybody", "others").replace("note", "very short note"),
    ]
    words = NOTICE.split()
    non_matching_texts = [
        " ".join(words[:9]),
        " ".join(words[12:] + words[:12]),
        " ".join(words[:7] + ["zzzzzz"] * 9 + words[16:]),
    ]
    texts = [
        f"It says: {text}. So there." for text in edited_notices + non_matching_texts
    ]
    spans = collect_by_id(
        license_spans(documents(spark, texts), [Template("free", NOTICE)])
    )
    assert sorted(spans) == [0, 1, 2, 3]
    for doc_id, text in enumerate(edited_notices):
        span = spans[doc_id]
        assert (span["first_word"], span["last_word"], span["matched"]) == (
            2,
            len(text.split()) + 1,
            text,
        )
        assert span["verbatim"] == (doc_id == 0) == (span["score"] == 1)
    assert spans[1]["score"] == pytest.approx(len(NOTICE) / len(edited_notices[1]))


def test_repeated_notice_produces_two_spans(spark):
    text = f"{NOTICE} {NOTICE.replace('pass it', 'then pass it')}"
    spans_df = license_spans(documents(spark, [text]), [Template("free", NOTICE)])
    assert sorted(collect_rows(spans_df.select("first_word", "verbatim"))) == [
        (0, True),
        (len(NOTICE.split()), False),
    ]


def test_tolerates_insertions_and_deletions_within_score_threshold(spark):
    words = re.findall("[a-z]+", NOTICES[0].text.lower())
    longer = " ".join([*words[:14], "and also any later form", *words[14:]])
    longest = " ".join([*words[:14], *"x" * 20, *words[14:]])
    shorter = " ".join(words[:7] + words[13:])
    texts = [
        longer,
        longest,
        shorter,
        f"{longer} {longer}",
        f"{longer} {'unrelated ' * 8} a copy of this software",
    ]
    spans_df = license_spans(documents(spark, texts), NOTICES[:1]).select(
        "doc_id", "first_word", "matched"
    )
    expected = [
        (doc_id, 0, text)
        for doc_id, text in enumerate([longer, longest, shorter, longer, longer])
    ]
    assert_same_rows(spans_df, [*expected, (3, len(words) + 5, longer)])


def test_rejects_invalid_templates(spark):
    docs_df = documents(spark, ["text"])
    with pytest.raises(ValueError, match="at least 3 words"):
        license_spans(docs_df, [Template("short", "two words")])
    with pytest.raises(ValueError, match="characters"):
        license_spans(docs_df, [Template("vast", "word " * 500_000)])
