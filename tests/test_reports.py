"""Tests for query sort order and side-output reports."""

from ledgerfold.queries import balances, legs
from ledgerfold.sources.store import Table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_parquet_rows


def test_balances_are_sorted_by_product_and_account(spark, ledger):
    sort_keys = [row[:2] for row in collect_rows(balances.sort_balances(spark, ledger))]
    assert len(sort_keys) > 5
    assert sort_keys == sorted(sort_keys)


def test_non_numeric_quantities_are_reported(spark, ledger, tmp_path):
    legs.resolve_accounts(spark, ledger, str(tmp_path))
    input_rows = read_parquet_rows(ledger, "transfer_legs", ["leg_no", "quantity"])
    expected = [
        (leg_no, text)
        for leg_no, text in input_rows
        if text is not None and brute_force.number(text) is None
    ]
    assert expected
    assert_same_rows(Table(spark, str(tmp_path)).read(), expected)
