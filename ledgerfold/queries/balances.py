"""Queries for positions, audits and custodian reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import audit, balances
from ledgerfold.operators.netting import net_transfers
from ledgerfold.schemas import BY_PRODUCT, MAGNITUDE_TOLERANCE
from ledgerfold.sources.parquet import LedgerFolder


def _read_own_and_custodian_flows(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = LedgerFolder(spark, folder)
    return tables.flows(), tables.custodian_flows()


def _rename_comparison_columns(comparison: DataFrame, metric: str) -> DataFrame:
    column_mapping = {
        f"{metric}_before": f"own_{metric}",
        f"{metric}_after": f"custodian_{metric}",
    }
    return comparison.withColumnsRenamed(column_mapping)


def _before_and_after_netting(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    ledger = LedgerFolder(spark, folder).flows()
    return ledger, net_transfers(ledger)


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with activity in each product."""
    return balances.active_accounts(LedgerFolder(spark, folder).flows())


def account_outflows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total outflow per account and product."""
    return balances.account_outflows(LedgerFolder(spark, folder).flows())


def account_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total inflow per account and product."""
    return balances.account_inflows(LedgerFolder(spark, folder).flows())


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total inflow and outflow per active account and product."""
    return balances.account_flows(LedgerFolder(spark, folder).flows())


def sort_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net positions in report order."""
    return balances.sort_balances(
        balances.net_balances(LedgerFolder(spark, folder).flows())
    )


def net_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each net position with its line number in the sorted report."""
    return balances.number_balances(
        balances.net_balances(LedgerFolder(spark, folder).flows())
    )


def balance_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of all absolute net positions."""
    return balances.balance_magnitude(
        balances.net_balances(LedgerFolder(spark, folder).flows())
    )


def daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's daily change and closing balance."""
    return balances.daily_balances(LedgerFolder(spark, folder).dated_flows())


def audit_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Net the ledger and return an audit verdict per product. Use ``require_balanced`` to raise on failure."""
    return audit.audit(*_before_and_after_netting(spark, folder), by=BY_PRODUCT)


def check_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether netting preserves every ledger balance and count the mismatches."""
    return audit.audit(*_before_and_after_netting(spark, folder)).selectExpr(
        "mismatches = 0 AS passed", "mismatches"
    )


def check_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether netting preserves the sum of absolute balances."""
    passed_expr = (
        f"abs(magnitude_before - magnitude_after) <= {MAGNITUDE_TOLERANCE!r}D AS passed"
    )
    metrics = audit.audit(*_before_and_after_netting(spark, folder))
    return metrics.selectExpr(passed_expr, "magnitude_before", "magnitude_after")


def reconcile_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one verdict on whether the internal and custodian ledgers reconcile.

    Use ``require_balanced`` to raise on failure.
    """
    audit_result = _rename_comparison_columns(
        audit.audit(*_read_own_and_custodian_flows(spark, folder)), "magnitude"
    )
    return audit_result.select(
        "verdict", "mismatches", "own_magnitude", "custodian_magnitude"
    )


def balance_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions that differ between the internal and custodian ledgers."""
    return _rename_comparison_columns(
        audit.balance_diff(*_read_own_and_custodian_flows(spark, folder)), "balance"
    )


def explain_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfers that explain the breaks between the internal and custodian ledgers."""
    return _rename_comparison_columns(
        audit.explain_breaks(*_read_own_and_custodian_flows(spark, folder)), "copies"
    )
