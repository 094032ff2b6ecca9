"""Queries over the raw leg feed and its account map."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs import cleansing
from ledgerfold.operators import accounts, feed_checks, orphans, pairing, positions
from ledgerfold.plans.workspace import new_temp_folder
from ledgerfold.sources.parquet import LedgerFolder
from ledgerfold.sources.store import Table

log = logging.getLogger(__name__)


def feed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current account for each portfolio in the feed's account map."""
    return accounts.get_current_accounts(LedgerFolder(spark, folder).map_entries())


def _read_legs_and_accounts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return LedgerFolder(spark, folder).legs(), feed_accounts(spark, folder)


def cast_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each leg's quantity to a number. Unparseable and non-finite values become null."""
    return pairing.cast_quantity(LedgerFolder(spark, folder).legs()).drop("booked_at")


def resolve_accounts(
    spark: SparkSession, folder: str, report: str | None = None
) -> DataFrame:
    """Return each leg with its account and numeric quantity. Write unparseable quantities to the ``report`` table."""
    legs, account_map = _read_legs_and_accounts(spark, folder)
    report = report or new_temp_folder(spark, "unreadable-quantities")
    if invalid_count := Table(spark, report).overwrite(
        feed_checks.unreadable_quantities(legs)
    ):
        log.warning(
            "The quantities of %d legs are no numbers; see the table %s",
            invalid_count,
            report,
        )
    return accounts.resolve_accounts(pairing.cast_quantity(legs), account_map).drop(
        "booked_at"
    )


def feed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's transfers as flows."""
    return pairing.paired_flows(*_read_legs_and_accounts(spark, folder))


def pair_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the feed's legs into transfers from the SELL account to the BUY account."""
    return pairing.pair_legs(*_read_legs_and_accounts(spark, folder))


def count_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct sides booked for each transfer."""
    return pairing.count_sides(LedgerFolder(spark, folder).legs())


def pair_legs_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Pair legs that pass strict validation and report the rejection reason for all other transfers."""
    return pairing.pair_legs_strict(*_read_legs_and_accounts(spark, folder))


def broken_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers that are incomplete or ambiguous under non-strict pairing."""
    return pairing.broken_pairs(*_read_legs_and_accounts(spark, folder))


def unmapped_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's portfolios whose account mapping is missing or null."""
    return accounts.find_unmapped_portfolios(*_read_legs_and_accounts(spark, folder))


def quarantine_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return each leg's status."""
    return cleansing.quarantine_legs(
        LedgerFolder(spark, folder).legs(), new_temp_folder(spark, "cleansed")
    )


def repeated_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated feed and return the groups of duplicate legs."""
    return cleansing.remove_repeated_legs(
        LedgerFolder(spark, folder).legs(), new_temp_folder(spark, "first-legs")
    )


def match_orphan_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each orphan SELL leg to its most likely BUY leg."""
    return orphans.match_orphan_legs(LedgerFolder(spark, folder).legs())


def portfolio_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return bought, sold and net quantities per portfolio and product."""
    return positions.portfolio_positions(*_read_legs_and_accounts(spark, folder))


def remap_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions that move between accounts when map entries are overridden."""
    tables = LedgerFolder(spark, folder)
    return positions.remap_impact(tables.legs(), tables.map_entries())


def internal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transfers between portfolios of the same account."""
    return positions.internal_transfers(*_read_legs_and_accounts(spark, folder))
