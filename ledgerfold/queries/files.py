"""Queries over the delivered XML and JSON files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.leg_rules import PRESENCE_RULES, QUANTITY_RULE, SIDE_RULE
from ledgerfold.jobs import files as file_jobs
from ledgerfold.jobs.deliveries import net_deliveries
from ledgerfold.operators import file_checks
from ledgerfold.plans.workspace import materialize, new_temp_folder, scratch_scope
from ledgerfold.sources.account_json import map_entries, parse_account_files
from ledgerfold.sources.leg_xml import parse_leg_files, raw_legs
from ledgerfold.sources.parquet import LedgerFolder
from ledgerfold.sources.store import Table
from ledgerfold.sources.transfer_xml import read_transfers_xml


def _load_parsed_leg_files(spark: SparkSession, folder: str) -> DataFrame:
    return parse_leg_files(LedgerFolder(spark, folder).leg_files())


def _load_parsed_account_files(spark: SparkSession, folder: str) -> DataFrame:
    return parse_account_files(LedgerFolder(spark, folder).account_files())


def _materialize_parsed_files(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the parsed leg and account files, dropping ``first_fault``, which only pedantic mode needs."""
    return materialize(
        _load_parsed_leg_files(spark, folder).drop("first_fault")
    ), materialize(_load_parsed_account_files(spark, folder))


def _net_all_files(spark: SparkSession, folder: str) -> str:
    output_folder = new_temp_folder(spark, "netted")
    with scratch_scope(spark):
        file_jobs.net_parsed_files(
            *_materialize_parsed_files(spark, folder), output_folder, allow_empty=True
        )
    return output_folder


def read_legs_xml(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Return the legs of every well-formed XML file as strings, with their source file and position.

    Rejected files are listed in the table ``<report_folder>/refused``, by default in a new folder.
    """
    leg_files = materialize(_load_parsed_leg_files(spark, folder).drop("first_fault"))
    rejected_files = file_checks.unloadable_leg_files(
        leg_files.filter("error IS NOT NULL")
    )
    file_jobs.set_aside(rejected_files, report_folder or new_temp_folder(spark, "legs"))
    return raw_legs(leg_files)


def read_account_map(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Return the entries of every account file that is a single JSON object.

    Rejected files are reported as in ``read_legs_xml``.
    """
    account_files = materialize(_load_parsed_account_files(spark, folder))
    file_jobs.set_aside(
        file_checks.unloadable_account_files(account_files),
        report_folder or new_temp_folder(spark, "accounts"),
    )
    return map_entries(account_files)


def check_leg_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each XML file is well-formed and contains legs."""
    return file_checks.check_leg_files(_load_parsed_leg_files(spark, folder))


def check_leg_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return all leg fields that fail validation."""
    return file_checks.check_leg_fields(_load_parsed_leg_files(spark, folder))


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required fields that are missing or empty."""
    return file_checks.check_leg_fields(
        _load_parsed_leg_files(spark, folder), PRESENCE_RULES
    )


def check_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-numeric quantities."""
    return file_checks.check_leg_fields(
        _load_parsed_leg_files(spark, folder), [QUANTITY_RULE]
    )


def check_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return the side values other than BUY and SELL."""
    return file_checks.check_leg_fields(
        _load_parsed_leg_files(spark, folder), [SIDE_RULE]
    )


def check_account_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each account file is a non-empty JSON object."""
    return file_checks.check_account_files(_load_parsed_account_files(spark, folder))


def check_account_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account map entries whose key or value is not a non-empty string."""
    return file_checks.check_account_entries(_load_parsed_account_files(spark, folder))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's first pedantic-mode validation error. Use ``require_no_faults`` to raise on failure."""
    return file_checks.validate_deliveries(
        _load_parsed_leg_files(spark, folder), _load_parsed_account_files(spark, folder)
    )


def resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate legs from earlier files, which separate runs would settle twice."""
    return file_checks.resent_deliveries(_load_parsed_leg_files(spark, folder))


def load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the paired transfers of all loadable files, quarantine the other files, and return the output table."""
    output_folder = new_temp_folder(spark, "transfers")
    transfers_table = Table(spark, output_folder)
    with scratch_scope(spark):
        leg_files, account_files = _materialize_parsed_files(spark, folder)
        file_jobs.quarantine_unloadable_files(leg_files, account_files, output_folder)
        transfers_table.overwrite(file_jobs.load_transfers(leg_files, account_files))
    return transfers_table.read()


def netting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net all files as one ledger and return the transfers read back from the XML output."""
    return read_transfers_xml(spark, _net_all_files(spark, folder))


def netting_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same job as ``netting_job`` and return the single row of summary metrics written with its output."""
    return Table(spark, f"{_net_all_files(spark, folder)}/summary").read()


def netting_job_pedantic(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, net, audit and write each delivery independently, and return its status and metrics."""
    report = net_deliveries(
        _load_parsed_leg_files(spark, folder),
        _load_parsed_account_files(spark, folder),
        new_temp_folder(spark, "deliveries"),
    )
    return report.select(
        "file_id", "status", "transfers_in", "transfers_out", "mismatches", "magnitude"
    )
