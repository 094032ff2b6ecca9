"""End-to-end tests for the batch jobs. The malformed files are synthetic."""

import json
import uuid
from pathlib import Path
from xml.etree import ElementTree

import pytest

from ledgerfold import cli, schemas
from ledgerfold.errors import AuditFailedError, InvalidInputError
from ledgerfold.jobs import resumable
from ledgerfold.jobs.account_map import AccountMap
from ledgerfold.jobs.deliveries import net_deliveries
from ledgerfold.jobs.files import run_netting_job
from ledgerfold.jobs.incremental import IncrementalLedger
from ledgerfold.operators.file_checks import require_no_faults, validate_deliveries
from ledgerfold.queries import continuous, continuous_sql
from ledgerfold.sources.account_json import parse_account_files
from ledgerfold.sources.leg_xml import parse_leg_files
from ledgerfold.sources.parquet import LedgerFolder
from ledgerfold.sources.store import Table
from ledgerfold.sources.transfer_xml import read_transfers_xml
from tests import brute_force
from tests.odd_ledger import legs_to_xml
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    flows,
    parse_flows,
    collect_rows,
    stop,
    create_df,
)

ACCOUNTS = json.dumps({"F1": "A", "F2": "B", "F3": "B"})


def make_legs_xml(text: str) -> str:
    """Build a leg XML document from a string such as ``"t1 SELL F1 16, t1 BUY F2 16"``."""
    fields = ("transfer_id", "side", "portfolio_number", "quantity")
    return legs_to_xml(
        [
            {"product_id": "P", **dict(zip(fields, leg.split()))}
            for leg in text.split(",")
        ]
    )


TWO_TRANSFERS_XML = make_legs_xml(
    "t1 BUY F2 16.0, t1 SELL F1 16.0, t2 BUY F3 18.0, t2 SELL F1 18.0"
)


@pytest.fixture
def paths(tmp_path):
    """Write valid job inputs and return the transfers directory, accounts file and output paths."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.xml").write_text(TWO_TRANSFERS_XML)
    (tmp_path / "accounts.json").write_text(ACCOUNTS)
    return [str(tmp_path / name) for name in ("in", "accounts.json", "out")]


def test_cli_nets_two_transfers_into_one(spark, paths, capsys):
    cli_args = [
        "--transfers",
        f"{paths[0]}/1.xml",
        "--accounts",
        paths[1],
        "--output",
        paths[2],
        "--pedantic",
    ]
    assert cli.main(cli_args) == 0
    report = json.loads(capsys.readouterr().out)
    assert (
        report["transfers_in"],
        report["transfers_out"],
        report["removed_percent"],
    ) == (2, 1, 50.0)
    expected = [("P", "A", "B", 34.0, report["batch_id"])]
    assert collect_rows(read_transfers_xml(spark, paths[2])) == expected

    Path(paths[1]).write_text("[1]")
    assert cli.main(cli_args) == 1
    assert "accounts.json: map_not_object" in capsys.readouterr().err
    assert collect_rows(read_transfers_xml(spark, paths[2])) == expected


def test_default_mode_rejects_invalid_files_and_pairs_legs_across_valid_files(
    spark, paths
):
    extra_documents = [
        "<Transfers>",
        make_legs_xml("t4 SELL F1 many"),
        make_legs_xml("t3 SELL F2 4"),
        make_legs_xml("t3 BUY F1 9"),
    ]
    for file_id, text in enumerate(extra_documents, 2):
        Path(paths[0], f"{file_id}.xml").write_text(text)
    report = run_netting_job(spark, *paths)
    assert collect_rows(read_transfers_xml(spark, paths[2])) == [
        ("P", "A", "B", 30.0, report.batch_id)
    ]
    rejected_files = collect_rows(Table(spark, f"{paths[2]}/refused").read())
    reasons = {
        Path(file).name: reason.split(":")[0] for _, file, reason in rejected_files
    }
    assert reasons == {"2.xml": "malformed", "3.xml": "not_number"}
    assert report.refused_files == 2


def read_output_by_path(output_dir) -> list[tuple]:
    """Read accounts and quantities using only the output path, as an external consumer would."""
    roots = (
        ElementTree.parse(path).getroot()
        for path in Path(output_dir, "current").rglob("*.xml")
    )
    return [
        tuple(map(row.findtext, ("AccFrom", "AccTo", "Quantity")))
        for root in roots
        for row in root
    ]


def test_each_run_overwrites_output_even_if_all_transfers_cancel(spark, paths):
    run_netting_job(spark, *paths)
    subsequent_runs = {
        "t3 SELL F2 4, t3 BUY F1 4": [("A", "B", "30.0")],
        "t4 SELL F2 30, t4 BUY F1 30": [],
    }
    for file_id, (legs, expected) in enumerate(subsequent_runs.items(), 2):
        Path(paths[0], f"{file_id}.xml").write_text(make_legs_xml(legs))
        run_netting_job(spark, *paths)
        assert read_output_by_path(paths[2]) == expected


def test_net_deliveries_overwrites_previous_output(spark, tmp_path):
    parsed_maps_df = parse_account_files(
        create_df(spark, schemas.ACCOUNT_FILES_SCHEMA, [(7, ACCOUNTS)])
    )
    for delivery in [
        (1, 7, TWO_TRANSFERS_XML),
        (2, 7, make_legs_xml("t SELL F2 1, t BUY F1 1")),
    ]:
        parsed_legs_df = parse_leg_files(
            create_df(spark, schemas.LEG_FILES_SCHEMA, [delivery])
        )
        net_deliveries(
            parsed_legs_df, parsed_maps_df, str(tmp_path), folder_per_delivery=True
        )
    assert read_output_by_path(tmp_path) == [("B", "A", "1.0")]


def test_run_without_loadable_input_fails_and_preserves_previous_output(
    spark, paths, capsys
):
    cli_args = ["--transfers", paths[0], "--accounts", paths[1], "--output", paths[2]]
    assert cli.main(cli_args) == 0
    for corrupt_path, reason in [
        (Path(paths[1]), "No map entry"),
        (Path(paths[0], "1.xml"), "No leg"),
    ]:
        corrupt_path.write_text("{<")
        assert cli.main(cli_args) == 1
        assert reason in capsys.readouterr().err
        assert read_output_by_path(paths[2]) == [("A", "B", "34.0")]
    assert Table(spark, f"{paths[2]}/refused").read().count() == 2


def test_preserves_account_with_empty_name(spark, paths):
    Path(paths[1]).write_text(ACCOUNTS.replace("A", ""))
    report = run_netting_job(spark, *paths)
    assert collect_rows(read_transfers_xml(spark, paths[2])) == [
        ("P", "", "B", 34.0, report.batch_id)
    ]


@pytest.mark.parametrize(
    ("legs", "error", "message"),
    [
        (
            "t3 SELL F1 1, t3 buy F2 1",
            InvalidInputError,
            "2.xml: bad_side in field Side of leg 1",
        ),
        ("t3 SELL F1 1", AuditFailedError, "of 1 accounts"),
    ],
)
def test_pedantic_mode_writes_nothing_on_error(spark, paths, legs, error, message):
    Path(paths[0], "2.xml").write_text(make_legs_xml(legs))
    with pytest.raises(error, match=message):
        run_netting_job(spark, *paths, pedantic=True)
    assert not Path(paths[2]).exists()


@pytest.mark.parametrize("folder_per_delivery", [False, True])
def test_writes_only_valid_deliveries_with_distinct_transfer_ids(
    spark, tmp_path, folder_per_delivery
):
    deliveries = [(1, 7, TWO_TRANSFERS_XML), (2, 8, TWO_TRANSFERS_XML)]
    deliveries += [(3, 7, make_legs_xml("t SELL F1 1")), (4, None, TWO_TRANSFERS_XML)]
    parsed_legs_df = parse_leg_files(
        create_df(spark, schemas.LEG_FILES_SCHEMA, deliveries)
    )
    maps = [(7, ACCOUNTS), (8, ACCOUNTS.replace("A", "C"))]
    parsed_maps_df = parse_account_files(
        create_df(spark, schemas.ACCOUNT_FILES_SCHEMA, maps)
    )
    report_df = net_deliveries(
        parsed_legs_df,
        parsed_maps_df,
        str(tmp_path),
        folder_per_delivery=folder_per_delivery,
    )
    statuses, ids = zip(
        *collect_rows(report_df.orderBy("file_id").select("status", "transfer_id"))
    )
    assert statuses == ("written", "written", "audit_failed", "invalid_input")
    assert uuid.UUID(ids[0]) != uuid.UUID(ids[1])
    output_df = read_transfers_xml(spark, str(tmp_path))
    assert_same_rows(
        output_df, [("P", "A", "B", 34.0, ids[0]), ("P", "C", "B", 34.0, ids[1])]
    )
    with pytest.raises(InvalidInputError, match="File 4: map_absent"):
        require_no_faults(validate_deliveries(parsed_legs_df, parsed_maps_df))


def test_crashed_run_resumes_without_rerunning_completed_stages(
    spark, odd_ledger, tmp_path, monkeypatch
):
    tables = LedgerFolder(spark, odd_ledger)
    job_dirs = (f"{tmp_path}/work", f"{tmp_path}/out")
    initial_job = resumable.ResumableNetting(spark, *job_dirs)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(resumable, "drain_cycles", stop)
        initial_job.run(tables.legs(), tables.map_entries())
    with pytest.raises(FileNotFoundError):
        initial_job.output.read()

    resumed_job = resumable.ResumableNetting(spark, *job_dirs)
    empty_inputs = tables.legs().limit(0), tables.map_entries().limit(0)
    assert [resumed_job.run(*empty_inputs), resumed_job.run(*empty_inputs)] == [
        ["drain"],
        [],
    ]
    assert_matches_sql(
        resumed_job.output.read().drop("transfer_id"),
        odd_ledger,
        continuous_sql.NETTED_FEED,
    )
    assert collect_rows(resumed_job.output.read().select("transfer_id").distinct()) == [
        (initial_job.run_id,)
    ]


def test_resumed_query_matches_uninterrupted_run(spark, sample_ledger):
    result_df = continuous.netting_job_resume(spark, sample_ledger)
    assert_matches_sql(
        result_df.drop("transfer_id"), sample_ledger, continuous_sql.NETTED_FEED
    )


def test_incremental_ledger_matches_full_recompute_after_each_batch(
    spark, tmp_path, monkeypatch
):
    batch_specs = [
        {
            "P": "A>B 10, B>D 4, D>A 4, X>Y -5, U>V 6e-11",
            "GONE": "A>B 1",
            "IDLE": "A>B 1",
        },
        {"P": "B>C 10, C>A 10, X>Y 7, U>V 6e-11", "GONE": "B>A 1", None: "A>B 1"},
    ]
    batches = [
        [flow for product, text in spec.items() for flow in parse_flows(text, product)]
        for spec in batch_specs
    ]
    ledger = IncrementalLedger(spark, str(tmp_path))
    ledger.apply(flows(spark, batches[0]), 0)
    assert_same_rows(ledger.read(), brute_force.net(batches[0]))

    monkeypatch.setattr(ledger.transfers, "upsert", stop)
    with pytest.raises(SimulatedCrash):
        ledger.apply(flows(spark, batches[1]), 1)

    ledger = IncrementalLedger(spark, str(tmp_path))
    for batch_id in (1, 1, 0):
        ledger.apply(flows(spark, batches[batch_id]), batch_id)
    assert_same_rows(ledger.read(), brute_force.net(batches[0] + batches[1]))
    latest_commit_df = spark.read.parquet(ledger.transfers.commits.current()[-1])
    assert_same_rows(
        latest_commit_df.select("product_id").distinct(), [("P",), ("GONE",), (None,)]
    )


def test_account_map_is_independent_of_batch_order(spark, tmp_path):
    batches = {
        "late": [(3, '{"F1": "C", "F2": ""}'), (4, "{")],
        "early": [(1, '{"F1": "A", "F2": "A"}'), (2, '{"F2": "B"}')],
    }
    account_map = AccountMap(spark, str(tmp_path))
    for batch_id in ("late", "early", "late"):
        account_map.apply(
            create_df(spark, schemas.ACCOUNT_FILES_SCHEMA, batches[batch_id]), batch_id
        )
    assert_same_rows(account_map.read(), [("F1", "C", 3), ("F2", "B", 2)])
    assert_same_rows(
        account_map.set_aside.read(),
        [(3, "F2", "empty_account"), (4, None, "malformed")],
    )
