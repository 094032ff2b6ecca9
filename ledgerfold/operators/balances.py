"""Account inflows, outflows and balances.

Only finite quantities are summed. A flow with one null account still counts toward the other account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.functions.exact import (
    EXACT_SUM_PARTS,
    exact_sum,
    combine_parts,
    exact_sum_state,
    finalize_sum_state,
)
from ledgerfold.functions.quantities import is_finite, snap_to_zero
from ledgerfold.functions.times import utc_date
from ledgerfold.operators.flows import drop_negligible
from ledgerfold.plans.ordering import number_rows
from ledgerfold.schemas import BY_PRODUCT, EPSILON

POSITION = ("product_id", "account")

_POSITION_NOT_NULL = "product_id IS NOT NULL AND account IS NOT NULL"


def to_postings(flows: DataFrame) -> DataFrame:
    """Explode each flow into two postings, adding ``account``, a ``receives`` flag and the signed ``change``."""
    return flows.selectExpr("*", "explode(array(false, true)) AS receives").selectExpr(
        "*",
        "if(receives, acc_to, acc_from) AS account",
        "if(receives, quantity, -quantity) AS change",
    )


def valid_postings(flows: DataFrame) -> DataFrame:
    """Return the postings with a non-null product and account."""
    return to_postings(flows).filter(_POSITION_NOT_NULL)


def active_accounts(flows: DataFrame) -> DataFrame:
    """Return the distinct accounts that send or receive each product."""
    return valid_postings(flows).select(*POSITION).distinct()


def _sum_by_account(
    flows: DataFrame, account_column: str, output_column: str
) -> DataFrame:
    keyed_flows = flows.withColumnRenamed(account_column, "account").filter(
        _POSITION_NOT_NULL
    )
    return keyed_flows.groupBy(*POSITION).agg(
        snap_to_zero(exact_sum("quantity")).alias(output_column)
    )


def account_outflows(flows: DataFrame) -> DataFrame:
    """Return the total outflow per product and sending account, including self-transfers."""
    return _sum_by_account(flows, "acc_from", "outflow")


def account_inflows(flows: DataFrame) -> DataFrame:
    """Return the total inflow per product and receiving account, including self-transfers."""
    return _sum_by_account(flows, "acc_to", "inflow")


def account_flows(flows: DataFrame) -> DataFrame:
    """Compute the inflow and outflow of every active account in a single aggregation."""
    positions = valid_postings(flows).groupBy(*POSITION)
    return positions.agg(
        snap_to_zero(exact_sum("quantity", "receives")).alias("inflow"),
        snap_to_zero(exact_sum("quantity", "NOT receives")).alias("outflow"),
    )


def book_balances(
    flows: DataFrame, by: Sequence[str] = BY_PRODUCT, epsilon: float = EPSILON
) -> DataFrame:
    """Return each non-zero ``balance`` (inflow minus outflow) per book and account."""
    accounts = to_postings(flows).filter("account IS NOT NULL").groupBy(*by, "account")
    return drop_negligible(
        accounts.agg(exact_sum("change").alias("balance")),
        "balance",
        epsilon,
        signed=True,
    )


def net_balances(flows: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Return each non-zero ``net_balance`` per non-null product and account."""
    flows_with_product = flows.filter("product_id IS NOT NULL")
    return book_balances(flows_with_product, epsilon=epsilon).withColumnRenamed(
        "balance", "net_balance"
    )


def balance_activity(flows: DataFrame) -> DataFrame:
    """Return the balance and flow count of every active account, including zero balances.

    This is a single aggregation, so ``flows`` may be a streaming DataFrame.
    """
    positions = valid_postings(flows).groupBy(*POSITION)
    return positions.agg(
        snap_to_zero(exact_sum("change")).alias("net_balance"),
        expr("count_if(NOT (receives AND acc_from <=> acc_to)) AS flows"),
    )


def balance_magnitude(balances: DataFrame) -> DataFrame:
    """Return a single row with the sum of all absolute balances."""
    return balances.agg(exact_sum("abs(net_balance)").alias("magnitude"))


def sort_balances(balances: DataFrame) -> DataFrame:
    """Sort balances by product, then account."""
    return balances.orderBy(*POSITION)


def number_balances(balances: DataFrame) -> DataFrame:
    """Add ``line_no``, the row number when ordered by product and account."""
    return number_rows(balances, [], POSITION, "line_no")


def daily_balances(flows: DataFrame) -> DataFrame:
    """Return the net change and closing balance per product and account for each UTC day with activity.

    Flows are pre-aggregated by day, so the running total reads one row per day even for the busiest account.
    """
    dated_flows = flows.filter(is_finite("quantity")).withColumn(
        "booked_on", utc_date("booked_at")
    )
    daily_groups = valid_postings(dated_flows.filter("booked_at IS NOT NULL")).groupBy(
        *POSITION, "booked_on"
    )
    running_window = (
        Window.partitionBy(*POSITION)
        .orderBy("booked_on")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = daily_groups.agg(
        exact_sum_state("change").alias("today")
    ).withColumns(
        {part: F.sum(f"today.{part}").over(running_window) for part in EXACT_SUM_PARTS}
    )
    return running_totals.select(
        *POSITION,
        "booked_on",
        snap_to_zero(finalize_sum_state("today")).alias("net_change"),
        snap_to_zero(combine_parts(*EXACT_SUM_PARTS)).alias("closing_balance"),
    )
