"""DuckDB reference SQL for ``queries.balances``."""

from ledgerfold.queries.shared_sql import (
    OWN_LEDGER,
    balances,
    netted,
    postings,
    snap_to_zero,
)

_POSTINGS = (
    f"{postings('paired_flows')} WHERE product_id IS NOT NULL AND account IS NOT NULL"
)

ACTIVE_ACCOUNTS = f"SELECT DISTINCT product_id, account FROM {_POSTINGS}"

ACCOUNT_OUTFLOWS = f"""
SELECT product_id, account, {snap_to_zero("fsum(sent)")} AS outflow FROM {_POSTINGS} AND NOT receives GROUP BY ALL"""

ACCOUNT_INFLOWS = f"""
SELECT product_id, account, {snap_to_zero("fsum(received)")} AS inflow FROM {_POSTINGS} AND receives GROUP BY ALL"""

ACCOUNT_FLOWS = f"""
SELECT product_id, account, {snap_to_zero("fsum(received)")} AS inflow, {snap_to_zero("fsum(sent)")} AS outflow
FROM {_POSTINGS} GROUP BY ALL"""

SORTED_BALANCES = f"""
SELECT product_id, account, balance AS net_balance FROM {balances("paired_flows")}
WHERE balance != 0 ORDER BY product_id, account"""

NUMBERED_BALANCES = f"SELECT *, row_number() OVER (ORDER BY product_id, account) AS line_no FROM ({SORTED_BALANCES})"

BALANCE_MAGNITUDE = f"SELECT coalesce(fsum(abs(balance)), 0) AS magnitude FROM {balances('paired_flows')}"

DAILY_BALANCES = f"""
WITH days AS (
    SELECT product_id, account, make_timestamp(epoch_us(booked_at))::DATE AS booked_on, fsum(received - sent) AS change
    FROM {_POSTINGS} AND isfinite(quantity) AND booked_at IS NOT NULL GROUP BY ALL
),
running AS (SELECT *, fsum(change) OVER (PARTITION BY product_id, account ORDER BY booked_on) AS total FROM days)
SELECT product_id, account, booked_on, {snap_to_zero("change")} AS net_change, {snap_to_zero("total")} AS closing_balance
FROM running"""


def _comparison_cte(table: str) -> str:
    return f"""
compared AS (
    SELECT product_id, account, coalesce(mine.balance, 0) AS own, coalesce(theirs.balance, 0) AS other,
        abs(own - other) AS difference
    FROM {balances("paired_flows")} mine FULL JOIN {balances(table)} theirs USING (product_id, account)
)"""


_WITH_NETTED = f"WITH RECURSIVE {OWN_LEDGER}, {netted()}, {_comparison_cte('netted')}"
_WITH_CUSTODIAN = f"WITH {_comparison_cte('custodian_flows')}"

_AUDIT_METRICS = """count(*) FILTER (difference > 1e-8) AS mismatches,
    coalesce(fsum(abs(own)), 0) AS magnitude_before, coalesce(fsum(abs(other)), 0) AS magnitude_after,
    CASE WHEN mismatches > 0 THEN 'balances_differ'
        WHEN abs(magnitude_before - magnitude_after) > 1e-6 THEN 'magnitude_differs' ELSE 'passed' END AS verdict"""

NETTING_AUDIT = f"""{_WITH_NETTED}
SELECT product_id, {_AUDIT_METRICS}
FROM (SELECT DISTINCT product_id FROM paired_flows WHERE product_id IS NOT NULL) LEFT JOIN compared USING (product_id)
GROUP BY product_id"""

BALANCE_CHECK = f"""{_WITH_NETTED}
SELECT mismatches = 0 AS passed, mismatches FROM (SELECT {_AUDIT_METRICS} FROM compared)"""

MAGNITUDE_CHECK = f"""{_WITH_NETTED}
SELECT abs(magnitude_before - magnitude_after) <= 1e-6 AS passed, magnitude_before, magnitude_after
FROM (SELECT {_AUDIT_METRICS} FROM compared)"""

RECONCILIATION = f"""{_WITH_CUSTODIAN}
SELECT verdict, mismatches, magnitude_before AS own_magnitude, magnitude_after AS custodian_magnitude
FROM (SELECT {_AUDIT_METRICS} FROM compared)"""

BALANCE_DIFFERENCES = f"""{_WITH_CUSTODIAN}
SELECT product_id, account, own AS own_balance, other AS custodian_balance, difference
FROM compared WHERE difference > 1e-8"""

TRANSFERS_BEHIND_BREAKS = f"""{_WITH_CUSTODIAN},
copies AS (
    SELECT product_id, acc_from, acc_to, quantity,
        count(*) FILTER (is_own) AS own_copies, count(*) FILTER (NOT is_own) AS custodian_copies
    FROM (SELECT *, true AS is_own FROM paired_flows UNION ALL BY NAME SELECT *, false AS is_own FROM custodian_flows)
    WHERE isfinite(quantity) AND quantity != 0 AND acc_from IS DISTINCT FROM acc_to GROUP BY ALL
)
FROM copies c WHERE own_copies != custodian_copies AND EXISTS (
    FROM compared WHERE difference > 1e-8 AND product_id = c.product_id AND account IN (c.acc_from, c.acc_to)
)"""
