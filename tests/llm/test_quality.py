import random
from collections import Counter

import pytest

from ledgerfold.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from ledgerfold.llm.quality import score_quality
from ledgerfold.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    split_words,
)
from tests.support import assert_same_rows, read_parquet_rows, create_df


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, corpus_folder, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        *sample_texts,
    ]
    verdicts_df = quality_verdicts(spark, corpus_folder(texts))
    expected = [
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:7]), expected)
    assert verdicts_df.filter(
        "base_failed AND kept OR kept IS NULL OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, sample_corpus):
    verdicts = collect_by_id(quality_verdicts(spark, sample_corpus))
    labels = read_parquet_rows(sample_corpus, "labels", ["doc_id", "quality"])
    confusion = Counter(
        (label, verdicts[doc_id]["kept"])
        for doc_id, label in labels
        if not verdicts[doc_id]["base_failed"]
    )
    assert confusion[1, True] >= 0.99 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.95 * (confusion[0, True] + confusion[0, False]) > 0


def test_keeps_document_failing_one_rule_and_drops_document_failing_several(spark):
    clean_texts = [random_prose(seed) for seed in range(60)]
    unpunctuated_text = random_prose("bare").replace(".", "")
    all_caps_text = " ".join(
        word.upper() + "!!" for word in random_prose("loud").split()
    )
    scored = collect_by_id(
        score_quality(
            documents(spark, [unpunctuated_text, all_caps_text, *clean_texts])
        )
    )
    assert (scored[0]["objections"], scored[0]["kept"]) == ("sentences", True)
    assert [doc_id for doc_id, row in scored.items() if not row["kept"]] == [1]


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        score_quality(
            documents(spark, [random_prose(seed, 60 + seed) for seed in range(300)])
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes(spark):
    rng = random.Random(3)
    good_accuracies = (0.95, 0.9, 0.8, 0.6, 0.99)
    bad_accuracies = (0.9, 0.6, 0.8, 0.55, 0.4)

    def sample_votes(is_good):
        label, accuracies = (
            (GOOD, good_accuracies) if is_good else (BAD, bad_accuracies)
        )
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        ]

    model = fit_label_model(
        create_df(
            spark,
            "votes array<int>",
            [(sample_votes(rng.random() < 0.7),) for _ in range(20_000)],
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.on_good + model.on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.04
    )
