"""The netting job: read XML legs and JSON account maps, and write netted transfers as XML."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.errors import InvalidInputError
from ledgerfold.operators.accounts import get_current_accounts
from ledgerfold.operators.audit import DEFAULT_TOLERANCES, Tolerances, require_balanced
from ledgerfold.operators.file_checks import (
    LOADABLE_LEG_FILE,
    account_file_faults,
    find_leg_file_faults,
    require_no_faults,
    unloadable_account_files,
    unloadable_leg_files,
)
from ledgerfold.operators.flows import route_totals, stamp_batch_id
from ledgerfold.operators.netting import net_transfers, netting_summary
from ledgerfold.operators.pairing import pair_legs, paired_flows
from ledgerfold.plans.workspace import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.sources.account_files import read_account_files
from ledgerfold.sources.account_json import map_entries
from ledgerfold.sources.leg_files import read_leg_files
from ledgerfold.sources.leg_xml import raw_legs
from ledgerfold.sources.store import Table
from ledgerfold.sources.transfer_xml import write_transfers_xml

log = logging.getLogger(__name__)

_FILE_ORDER = "struct(file_id, leg_index)"


@dataclass(frozen=True)
class NettingReport:
    """Summary of a netting run. ``documents`` is the directory containing its XML output."""

    batch_id: str
    documents: str
    refused_files: int
    products: int
    transfers_in: int
    transfers_out: int
    removed_percent: float | None


def load_transfers(parsed_files: DataFrame, parsed_maps: DataFrame) -> DataFrame:
    """Pair the legs of all loadable XML files in file order, using the merged account maps.

    If maps conflict on a portfolio, the last file takes precedence.
    """
    return pair_legs(
        *_load_legs_and_accounts(parsed_files, parsed_maps), order=_FILE_ORDER
    )


def _load_legs_and_accounts(
    parsed_files: DataFrame, parsed_maps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return raw_legs(parsed_files.filter(LOADABLE_LEG_FILE)), get_current_accounts(
        map_entries(parsed_maps), "account_file_id"
    )


def set_aside(rejected_files: DataFrame, output: str) -> int:
    """Overwrite the quarantine table ``<output>/refused`` with the rejected files and return the row count."""
    count = Table(rejected_files.sparkSession, f"{output}/refused").overwrite(
        rejected_files
    )
    if count:
        log.warning(
            "%d files could not be read; see the table %s/refused", count, output
        )
    return count


def quarantine_unloadable_files(
    parsed_files: DataFrame, parsed_maps: DataFrame, output: str
) -> int:
    """Quarantine the files that ``load_transfers`` skips and return their count."""
    return set_aside(
        unloadable_leg_files(parsed_files).unionByName(
            unloadable_account_files(parsed_maps)
        ),
        output,
    )


def net_parsed_files(
    parsed_files: DataFrame,
    parsed_maps: DataFrame,
    output: str,
    *,
    pedantic: bool = False,
    depth: int = DEFAULT_DEPTH,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
    allow_empty: bool = False,
) -> NettingReport:
    """Net all files as one ledger and publish the result to ``output``, overwriting any previous result.

    By default, unloadable files are quarantined and the rest are netted; if that leaves no legs or no map
    entries, ``InvalidInputError`` is raised unless ``allow_empty`` is set. In pedantic mode, any input fault raises
    ``InvalidInputError`` and a balance mismatch raises ``AuditFailedError``. On error, previously published
    transfers remain in place. Run metrics are stored in the table ``<output>/summary``.

    Both inputs are read several times, so they should be materialized.
    """
    summary_table = Table(parsed_files.sparkSession, f"{output}/summary")
    with scratch_scope(parsed_files.sparkSession):
        if pedantic:
            require_no_faults(find_leg_file_faults(parsed_files))
            require_no_faults(account_file_faults(parsed_maps))

        legs, accounts = _load_legs_and_accounts(parsed_files, parsed_maps)
        flows = paired_flows(legs, accounts, order=_FILE_ORDER)
        totals, mapped_count = materialize_with_count(
            route_totals(flows), "acc_from IS NOT NULL"
        )
        netted = materialize(net_transfers(totals, depth, epsilon=tolerances.zero))
        if pedantic:
            require_balanced(totals, netted, tolerances)

        rejected_count = quarantine_unloadable_files(parsed_files, parsed_maps, output)
        if not (mapped_count or allow_empty) and (legs.isEmpty() or accounts.isEmpty()):
            missing_input = "leg" if legs.isEmpty() else "map entry"
            raise InvalidInputError(
                f"No {missing_input} could be loaded; {rejected_count} files are listed in {output}/refused"
            )
        batch_id = str(uuid.uuid4())
        documents_dir = write_transfers_xml(stamp_batch_id(netted, batch_id), output)
        summary_table.overwrite(netting_summary(totals, netted, weight="flows"))
    summary = summary_table.read().first().asDict()
    log.info(
        "Netted %(transfers_in)d transfers to %(transfers_out)d (%(removed_percent)s%% removed)",
        summary,
    )
    return NettingReport(batch_id, documents_dir, rejected_count, **summary)


def run_netting_job(
    spark: SparkSession,
    transfers: str,
    accounts: str,
    output: str,
    *,
    pedantic: bool = False,
    depth: int = DEFAULT_DEPTH,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
) -> NettingReport:
    """Run ``net_parsed_files`` on the ``.xml`` files at ``transfers`` and the ``.json`` files at ``accounts``.

    Each path is a file, a directory, a glob, or a bundle: a table named ``*.xml.parquet`` or ``*.json.parquet``
    with each file's ``path`` and ``content``. Files are ordered by path.
    """
    with scratch_scope(spark):
        parsed_files = read_leg_files(spark, transfers)
        parsed_maps = read_account_files(spark, accounts)
        return net_parsed_files(
            parsed_files,
            parsed_maps,
            output,
            pedantic=pedantic,
            depth=depth,
            tolerances=tolerances,
        )
