import hashlib
import json
import random

import pytest

import corpus_pipeline
from ledgerfold.errors import InvalidInputError
from ledgerfold.llm import line_dedup
from ledgerfold.llm.tokens import tokenize_into_pieces
from ledgerfold.plans.workspace import materialize
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    random_prose,
    make_messy_documents,
)
from tests.support import assert_same_rows, collect_rows

# Not a real credential.
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()

CLEAN_DOCS = {doc_id: random_prose(doc_id) for doc_id in range(20)} | {
    20: random_prose("long", 20_000)
}
DIRTY_DOCS = {
    21: None,
    22: "",
    23: " ".join(word + "###" for word in random_prose("junk").split()),
    24: CLEAN_DOCS[0],
    25: CLEAN_DOCS[1].splitlines()[0] + "\n" + random_prose("own"),
    26: random_prose(2, per_line=7),
    27: random_prose("leak") + f' token = "{FAKE_TOKEN}"',
}


def expected_stage_outputs():
    texts = CLEAN_DOCS | {doc_id: DIRTY_DOCS[doc_id] for doc_id in (24, 25, 26, 27)}
    yield dict(texts)
    del texts[24]
    texts[25] = random_prose("own")
    yield dict(texts)
    del texts[26]
    yield dict(texts)
    yield texts | {27: DIRTY_DOCS[27].replace(FAKE_TOKEN, "[REDACTED]")}


def test_each_stage_removes_its_target_defect_from_messy_input(spark):
    docs = input_df = make_messy_documents(spark, CLEAN_DOCS | DIRTY_DOCS)
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_stage_outputs()):
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        lengths = {
            doc_id: len(text)
            for doc_id, text in expected.items()
            if text != (CLEAN_DOCS | DIRTY_DOCS)[doc_id]
        }
        assert_same_rows(
            docs,
            [
                (*CLASHING_COLUMNS, *pair, lengths.get(pair[0]))
                for pair in expected.items()
            ],
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {doc_id for doc_id, *_ in collect_rows(packed_df)} == set(expected)


def test_oversized_buckets_need_no_extra_comparison_passes(spark, monkeypatch):
    link_fn, calls = line_dedup._links, []
    monkeypatch.setattr(
        line_dedup, "_links", lambda df, *args: calls.append(df) or link_fn(df, *args)
    )
    rng = random.Random(1)
    passage = [f"fixed{i}" for i in range(30)]
    dissimilar_lines = [
        " ".join([*passage, *rng.choices("abcdefghij", k=30)]) for _ in range(300)
    ]
    deduped_df = corpus_pipeline.dedup_lines(
        spark,
        documents(spark, [*dissimilar_lines, dissimilar_lines[150] + " more"]),
        "",
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), list(enumerate(dissimilar_lines))
    )
    assert len(calls) == 3


def test_run_packs_cleaned_documents(spark, corpus_folder):
    packed_df = corpus_pipeline.run(
        spark, corpus_folder(list((CLEAN_DOCS | DIRTY_DOCS).values()))
    )
    *_, cleaned_texts = expected_stage_outputs()
    expected_df = tokenize_into_pieces(documents(spark, cleaned_texts))
    assert_same_rows(packed_df.select(expected_df.columns), expected_df)


def test_run_resumes_from_failed_stage(
    spark, corpus_folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, folder):
        return docs.selectExpr("doc_id", "string(raise_error('stopped')) AS text")

    corpus_dir = corpus_folder(list((CLEAN_DOCS | DIRTY_DOCS).values()))
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, corpus_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(["--corpus", corpus_dir, "--output", output_dir])
    stage_outputs = list(expected_stage_outputs())
    expected_df = tokenize_into_pieces(documents(spark, stage_outputs[-1]))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/best_fit_packing").select(
            expected_df.columns
        ),
        expected_df,
    )
    row_counts = json.loads(capsys.readouterr().out)
    assert list(row_counts.values()) == [
        len(CLEAN_DOCS | DIRTY_DOCS),
        *map(len, stage_outputs),
        expected_df.count(),
    ]

    documents(spark, ["other"]).write.parquet(
        str(tmp_path / "other" / "documents.parquet")
    )
    with pytest.raises(InvalidInputError, match="holds the results for"):
        corpus_pipeline.run_resumably(spark, str(tmp_path / "other"), output_dir)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_run_returns_no_rows_for_empty_or_fully_filtered_corpus(
    spark, corpus_folder, texts
):
    assert collect_rows(corpus_pipeline.run(spark, corpus_folder(texts))) == []
