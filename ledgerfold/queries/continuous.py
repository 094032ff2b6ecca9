"""Queries that incrementally update a persisted table and return it.

The streaming jobs are driven by ``backfill``, which restarts them from their checkpoint for every batch.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs.account_map import AccountMap
from ledgerfold.jobs.incremental import IncrementalLedger
from ledgerfold.jobs.resumable import ResumableNetting
from ledgerfold.plans.workspace import materialize, new_temp_folder
from ledgerfold.queries.legs import feed_accounts
from ledgerfold.sources.parquet import LedgerFolder
from ledgerfold.streaming.backfill import backfill, split_into_batches
from ledgerfold.streaming.files import LegFileIngestion
from ledgerfold.streaming.flows import DailyNetting, LiveBalances
from ledgerfold.streaming.legs import (
    FeedQuality,
    LegPairing,
    LiveObligations,
    OverdueAlerts,
)

_BOOKING_ORDER = "unix_micros(booked_at)"

# Flows are stored in arrival order, so replaying by row index delivers some of them days after their booking time.
_ARRIVAL_ORDER = "_metadata.row_index"


def netting_job_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Net the leg feed in two runs: the first stops after pairing and the second resumes from its work folder."""
    tables = LedgerFolder(spark, folder)
    work_folder = new_temp_folder(spark, "run")
    output_folder = new_temp_folder(spark, "netted")
    legs = tables.legs()
    entries = tables.map_entries()
    ResumableNetting(spark, work_folder, output_folder).run(
        legs, entries, stop_after="pair"
    )
    resumed_job = ResumableNetting(spark, work_folder, output_folder)
    resumed_job.run(legs, entries)
    return resumed_job.output.read()


def incremental_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Build the netted ledger incrementally from batches ordered by booking time."""
    ledger = IncrementalLedger(spark, new_temp_folder(spark, "ledger"))
    for batch_id, batch in enumerate(
        split_into_batches(LedgerFolder(spark, folder).dated_flows(), _BOOKING_ORDER)
    ):
        ledger.apply(batch, batch_id)
    return ledger.read()


def upsert_account_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build the account map by upserting batches of account files."""
    account_map = AccountMap(spark, new_temp_folder(spark, "account-map"))
    for batch_id, batch in enumerate(
        split_into_batches(
            LedgerFolder(spark, folder).account_files(), "account_file_id"
        )
    ):
        account_map.apply(batch, batch_id)
    return account_map.read()


def stream_ingest_leg_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the XML files in delivery order and return the legs of all valid files."""
    job = LegFileIngestion(spark, new_temp_folder(spark, "ingestion"))
    return backfill(job, LedgerFolder(spark, folder).leg_files(), "file_id")


def stream_pair_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfers for which both legs have arrived."""
    job = LegPairing(
        spark,
        new_temp_folder(spark, "pairing"),
        materialize(feed_accounts(spark, folder)),
    )
    return backfill(job, LedgerFolder(spark, folder).legs(), "leg_no")


def stream_net_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net obligations between accounts, updated incrementally from the raw legs."""
    job = LiveObligations(
        spark,
        new_temp_folder(spark, "obligations"),
        materialize(feed_accounts(spark, folder)),
    )
    return backfill(job, LedgerFolder(spark, folder).legs(), "leg_no")


def stream_overdue_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfers whose second side was not booked within a day."""
    return backfill(
        OverdueAlerts(spark, new_temp_folder(spark, "alerts")),
        LedgerFolder(spark, folder).legs(),
        "leg_no",
    )


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly data quality metrics for the leg feed."""
    job = FeedQuality(
        spark,
        new_temp_folder(spark, "quality"),
        materialize(feed_accounts(spark, folder)),
    )
    return backfill(job, LedgerFolder(spark, folder).legs(), "leg_no")


def stream_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return all positions, updated incrementally from the flows."""
    job = LiveBalances(spark, new_temp_folder(spark, "balances"))
    return backfill(job, LedgerFolder(spark, folder).dated_flows(), _ARRIVAL_ORDER)


def stream_daily_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's netted transfers, restated as late flows arrive."""
    job = DailyNetting(spark, new_temp_folder(spark, "daily"))
    return backfill(job, LedgerFolder(spark, folder).dated_flows(), _ARRIVAL_ORDER)
