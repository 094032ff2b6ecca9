"""Reconcile account balances between two ledgers.

The ledgers are called *before* and *after*: for example, a ledger and its netted form, or an internal
book and a custodian's. Their postings are unioned and summed in one aggregation, so no join is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from ledgerfold.errors import AuditFailedError
from ledgerfold.functions.exact import exact_difference, exact_sum
from ledgerfold.functions.labels import first_label
from ledgerfold.functions.quantities import is_finite, snap_to_zero
from ledgerfold.operators.balances import POSITION, to_postings
from ledgerfold.plans.joins import null_safe_join, union_with_source
from ledgerfold.schemas import (
    BALANCE_TOLERANCE,
    EPSILON,
    FLOW_COLUMNS,
    MAGNITUDE_TOLERANCE,
    ROUTE,
)


class Tolerances(NamedTuple):
    """Absolute tolerances for treating a value as zero, comparing balances and comparing sums of absolute balances."""

    zero: float = EPSILON
    balance: float = BALANCE_TOLERANCE
    magnitude: float = MAGNITUDE_TOLERANCE


DEFAULT_TOLERANCES = Tolerances()


def _union_ledgers(
    before: DataFrame, after: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    columns = dict.fromkeys([*by, *FLOW_COLUMNS])
    combined = union_with_source(
        before=before.select(*columns), after=after.select(*columns)
    )
    return combined.filter("product_id IS NOT NULL").selectExpr(
        *columns, "source = 'before' AS is_before"
    )


def _compare_balances(
    before: DataFrame, after: DataFrame, by: Sequence[str], zero_tolerance: float
) -> DataFrame:
    """Compare balances per position. Null accounts are zeroed, not dropped, to keep products with no other account."""
    postings = to_postings(_union_ledgers(before, after, by)).withColumn(
        "change", expr("if(account IS NULL, 0D, change)")
    )
    balances = postings.groupBy(*dict.fromkeys([*by, *POSITION])).agg(
        snap_to_zero(exact_sum("change", "is_before"), zero_tolerance).alias(
            "balance_before"
        ),
        snap_to_zero(exact_sum("change", "NOT is_before"), zero_tolerance).alias(
            "balance_after"
        ),
    )
    return balances.withColumn(
        "difference", F.abs(exact_difference("balance_before", "balance_after"))
    )


def balance_diff(
    before: DataFrame, after: DataFrame, tolerances: Tolerances = DEFAULT_TOLERANCES
) -> DataFrame:
    """Return positions whose balance differs between the ledgers. A missing balance is treated as 0."""
    return _compare_balances(before, after, (), tolerances.zero).filter(
        col("difference") > tolerances.balance
    )


def audit(
    before: DataFrame,
    after: DataFrame,
    by: Sequence[str] = (),
    tolerances: Tolerances = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Return a ``verdict`` and its supporting metrics per ``by`` group, or one overall row if ``by`` is empty.

    The verdict is ``balances_differ`` if any position differs, else ``magnitude_differs`` if the sum
    of absolute balances changed, else ``passed``.
    """
    metrics = (
        _compare_balances(before, after, by, tolerances.zero)
        .groupBy(*by)
        .agg(
            count_if(col("difference") > tolerances.balance).alias("mismatches"),
            exact_sum("abs(balance_before)").alias("magnitude_before"),
            exact_sum("abs(balance_after)").alias("magnitude_after"),
        )
    )
    failure_conditions = {
        "balances_differ": "mismatches > 0",
        "magnitude_differs": F.abs(
            exact_difference("magnitude_before", "magnitude_after")
        )
        > tolerances.magnitude,
    }
    return metrics.withColumn("verdict", first_label(failure_conditions, "passed"))


def require_balanced(
    before: DataFrame, after: DataFrame, tolerances: Tolerances = DEFAULT_TOLERANCES
) -> None:
    """Raise ``AuditFailedError`` unless the audit of the two ledgers passes."""
    result = audit(before, after, tolerances=tolerances).first()
    if result.verdict == "balances_differ":
        raise AuditFailedError(
            f"The balances of {result.mismatches} accounts differ", result.mismatches
        )
    if result.verdict == "magnitude_differs":
        raise AuditFailedError(
            f"Absolute balances sum to {result.magnitude_before}, then to {result.magnitude_after}"
        )


def explain_breaks(
    before: DataFrame, after: DataFrame, tolerances: Tolerances = DEFAULT_TOLERANCES
) -> DataFrame:
    """Return transfers whose row count differs between the ledgers and that affect a position with a balance break."""
    count_mismatches = (
        _union_ledgers(before, after)
        .filter(
            is_finite("quantity") & expr("quantity != 0 AND NOT acc_from <=> acc_to")
        )
        .groupBy(*FLOW_COLUMNS)
        .agg(
            expr("count_if(is_before) AS copies_before"),
            expr("count_if(NOT is_before) AS copies_after"),
        )
        .filter("copies_before != copies_after")
    )
    breaks = balance_diff(before, after, tolerances).select(*POSITION)
    return (
        null_safe_join(to_postings(count_mismatches), breaks, POSITION, "semi")
        .select(*count_mismatches.columns)
        .distinct()
    )


def changed_transfers(
    before: DataFrame, after: DataFrame, tolerances: Tolerances = DEFAULT_TOLERANCES
) -> DataFrame:
    """Diff two netted ledgers, returning each route's quantity in both and its ``change`` type."""
    ledgers = {
        "before": before.select(*FLOW_COLUMNS),
        "after": after.select(*FLOW_COLUMNS),
    }
    quantity_exprs = (
        expr(f"max(if(source = '{source}', quantity, NULL)) AS quantity_{source}")
        for source in ledgers
    )
    combined = union_with_source(**ledgers)
    change_conditions = {
        "added": "quantity_before IS NULL",
        "removed": "quantity_after IS NULL",
        "changed": f"abs(quantity_after - quantity_before) > {tolerances.balance!r}D",
    }
    return (
        combined.groupBy("product_id", *ROUTE)
        .agg(*quantity_exprs)
        .withColumn("change", first_label(change_conditions, "unchanged"))
    )
