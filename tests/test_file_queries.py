"""Test the queries on delivered files against a pure-Python reference that parses the same documents."""

import uuid
from collections import Counter

import pytest

from ledgerfold import schemas
from ledgerfold.queries import continuous, files
from ledgerfold.sources.store import Table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_parquet_rows

COLUMN_ORDER = ["ProductId", "PortfolioNumber", "Side", "TransferId", "Quantity"]


class DeliveredFiles:
    def __init__(self, folder: str):
        self.folder = folder
        deliveries = sorted(
            read_parquet_rows(folder, "transfer_files", schemas.LEG_FILES_SCHEMA)
        )
        self.named_map = {file_id: map_id for file_id, map_id, _ in deliveries}
        self.legs = {
            file_id: brute_force.parse_xml_legs(text) for file_id, _, text in deliveries
        }
        self.faults = {
            file_id: brute_force.leg_faults(legs or [])
            for file_id, legs in self.legs.items()
        }
        maps = sorted(
            read_parquet_rows(folder, "account_files", schemas.ACCOUNT_FILES_SCHEMA)
        )
        self.maps = {
            file_id: brute_force.parse_json_map(text) for file_id, text in maps
        }
        self.entries = [
            (file_id, *entry)
            for file_id, (_, accounts) in self.maps.items()
            for entry in accounts.items()
        ]

    def leg_rows(self) -> list[tuple]:
        return [
            (file_id, index, *(leg.get(name) or None for name in COLUMN_ORDER))
            for file_id, legs in self.legs.items()
            for index, leg in enumerate(legs or [])
        ]

    def first_fault(self, file_id: int) -> tuple:
        if not self.legs[file_id]:
            return (
                "xml_malformed" if self.legs[file_id] is None else "no_legs",
                None,
                None,
            )
        for index, field, fault, _ in self.faults[file_id]:
            return fault, index, field
        status, accounts = self.maps.get(self.named_map[file_id], ("absent", {}))
        if status == "ok" and not all(
            portfolio and account for portfolio, account in accounts.items()
        ):
            status = "bad_entry"
        return None if status == "ok" else f"map_{status}", None, None

    def transfers(self) -> list[tuple]:
        rejected_ids = {
            file_id
            for file_id, faults in self.faults.items()
            if {"missing", "not_number"} & {f[2] for f in faults}
        }
        legs = [
            leg
            for file_id, legs in self.legs.items()
            if file_id not in rejected_ids
            for leg in legs or []
        ]
        return brute_force.pair(
            legs, {portfolio: account for _, portfolio, account in self.entries}
        )


@pytest.fixture(scope="module", params=["sample_ledger", "odd_ledger", "empty_ledger"])
def known(request):
    return DeliveredFiles(request.getfixturevalue(request.param))


def test_read_legs_xml(spark, known):
    assert_same_rows(files.read_legs_xml(spark, known.folder), known.leg_rows())


def test_read_account_map(spark, known):
    assert_same_rows(files.read_account_map(spark, known.folder), known.entries)


def test_check_leg_files(spark, known):
    expected = [
        (
            (file_id, "malformed", None)
            if legs is None
            else (file_id, "ok" if legs else "no_legs", len(legs))
        )
        for file_id, legs in known.legs.items()
    ]
    assert_same_rows(files.check_leg_files(spark, known.folder), expected)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (files.check_leg_fields, {"missing", "empty", "not_number", "bad_side"}),
        (files.check_required_fields, {"missing", "empty"}),
        (files.check_quantity, {"not_number"}),
        (files.check_side, {"bad_side"}),
    ],
)
def test_field_checks(spark, known, query, kinds):
    expected = [
        (file_id, *fault)
        for file_id, faults in known.faults.items()
        for fault in faults
        if fault[2] in kinds
    ]
    assert_same_rows(query(spark, known.folder), expected)


def test_check_account_files(spark, known):
    expected = [
        (file_id, status, len(accounts) if status in ("ok", "empty") else None)
        for file_id, (status, accounts) in known.maps.items()
    ]
    assert_same_rows(files.check_account_files(spark, known.folder), expected)


def test_check_account_entries(spark, known):
    expected = [
        (file_id, key, "empty_portfolio")
        for file_id, key, _ in known.entries
        if key == ""
    ]
    expected += [
        (file_id, key, "account_not_string")
        for file_id, key, account in known.entries
        if account is None
    ]
    expected += [
        (file_id, key, "empty_account")
        for file_id, key, account in known.entries
        if account == ""
    ]
    assert_same_rows(files.check_account_entries(spark, known.folder), expected)


def test_validate_deliveries(spark, known):
    expected = [(file_id, *known.first_fault(file_id)) for file_id in known.legs]
    assert_same_rows(files.validate_deliveries(spark, known.folder), expected)


def test_resent_deliveries(spark, known):
    first_seen = {}
    original_file_ids = {file_id: [] for file_id in known.legs}
    for file_id, _, *fields in known.leg_rows():
        if first_seen.setdefault(tuple(fields), file_id) < file_id:
            original_file_ids[file_id].append(first_seen[tuple(fields)])
    expected = [
        (file_id, len(known.legs[file_id]), len(ids), min(ids))
        for file_id, ids in original_file_ids.items()
        if ids
    ]
    assert_same_rows(files.resent_deliveries(spark, known.folder), expected)


def test_readers_report_rejected_files(spark, known, tmp_path):
    files.read_legs_xml(spark, known.folder, f"{tmp_path}/legs")
    rejected_df = (
        Table(spark, f"{tmp_path}/legs/refused")
        .read()
        .selectExpr("bigint(file)", "left(reason, 9)")
    )
    assert_same_rows(
        rejected_df,
        [
            (file_id, "malformed")
            for file_id, legs in known.legs.items()
            if legs is None
        ],
    )

    files.read_account_map(spark, known.folder, f"{tmp_path}/maps")
    rejected_df = (
        Table(spark, f"{tmp_path}/maps/refused")
        .read()
        .selectExpr("bigint(file)", "reason")
    )
    assert_same_rows(
        rejected_df,
        [
            (file_id, status)
            for file_id, (status, _) in known.maps.items()
            if status not in ("ok", "empty")
        ],
    )


def test_load_transfers(spark, known):
    assert_same_rows(files.load_transfers(spark, known.folder), known.transfers())


def test_netting_job(spark, known):
    output_rows = collect_rows(files.netting_job(spark, known.folder))
    assert_same_rows(
        [row[:4] for row in output_rows],
        brute_force.net(brute_force.to_flows(known.transfers())),
    )
    assert len({uuid.UUID(row[4]) for row in output_rows}) == bool(output_rows)


def test_netting_job_report(spark, known):
    ledger = brute_force.to_flows(known.transfers())
    input_count = len(ledger)
    output_count = len(brute_force.net(ledger))
    removed_percent = (
        round(100 * (input_count - output_count) / input_count, 2)
        if input_count
        else None
    )
    expected = [
        (len({flow[0] for flow in ledger}), input_count, output_count, removed_percent)
    ]
    assert_same_rows(files.netting_job_report(spark, known.folder), expected)


def test_netting_job_pedantic(spark, known):
    def compute_expected_outcome(file_id: int) -> tuple:
        if known.first_fault(file_id)[0]:
            return "invalid_input", None, None, None, None
        ledger = brute_force.to_flows(
            brute_force.pair(
                known.legs[file_id], known.maps[known.named_map[file_id]][1]
            )
        )
        netted = brute_force.net(ledger)
        mismatches = brute_force.mismatches(ledger, netted)
        total_abs_balance = float(sum(map(abs, brute_force.balances(netted).values())))
        return (
            "audit_failed" if mismatches else "written",
            len(ledger),
            len(netted),
            mismatches,
            total_abs_balance,
        )

    expected = [(file_id, *compute_expected_outcome(file_id)) for file_id in known.legs]
    assert len(Counter(row[1] for row in expected)) == (3 if expected else 0)
    assert_same_rows(files.netting_job_pedantic(spark, known.folder), expected)


def test_upsert_account_map(spark, known):
    latest = {
        portfolio: (account, file_id)
        for file_id, portfolio, account in known.entries
        if portfolio and account
    }
    assert_same_rows(
        continuous.upsert_account_map(spark, known.folder),
        [(key, *row) for key, row in latest.items()],
    )


def test_stream_ingest_leg_files(spark, known):
    expected = [
        (*row[:-1], brute_force.parse_finite_number(row[-1]))
        for row in known.leg_rows()
        if not known.faults[row[0]]
    ]
    assert_same_rows(continuous.stream_ingest_leg_files(spark, known.folder), expected)
