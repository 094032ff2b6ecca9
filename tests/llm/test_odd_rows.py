"""Test how all document operators handle null and duplicate IDs, extra columns, and empty input."""

import pytest

from ledgerfold.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ledgerfold.llm.licenses import license_spans
from ledgerfold.llm.line_dedup import repeated_lines
from ledgerfold.llm.near_dedup import near_duplicates
from ledgerfold.llm.packing import pack_documents
from ledgerfold.llm.quality import score_quality
from ledgerfold.llm.secret_scan import secret_spans
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    random_prose,
    make_messy_documents,
)
from tests.support import assert_same_rows, collect_rows

# The password is fake.
TEXT = random_prose("odd") + "\nUnder the MIT License, password=madeup123"
TEXTS = {1: TEXT, 2: TEXT, 3: None, 4: ""}

OPERATORS = [
    pack_documents,
    score_quality,
    exact_duplicates,
    license_spans,
    repeated_lines,
    near_duplicates,
    secret_spans,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_messy_input_matches_clean_result_and_empty_input_returns_no_rows(
    spark, operator
):
    clean_result = operator(documents(spark, TEXTS))
    messy_result = operator(make_messy_documents(spark, TEXTS))
    assert collect_rows(clean_result)
    assert_same_rows(messy_result, clean_result)
    empty_result = operator(make_messy_documents(spark, {}).limit(0))
    assert empty_result.dtypes == messy_result.dtypes == clean_result.dtypes
    assert collect_rows(empty_result) == []


def test_exact_dedup_preserves_all_columns(spark):
    docs = make_messy_documents(spark, TEXTS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df,
        [(*CLASHING_COLUMNS, doc_id, TEXTS[doc_id], None) for doc_id in (2, 4)],
    )
