"""DuckDB reference SQL for the final tables of ``queries.continuous``, computed in a single batch."""

from ledgerfold.queries.shared_sql import (
    EDGES,
    FEED_LEDGER,
    LEGS,
    TRANSFERS,
    netted,
    postings,
    snap_to_zero,
)

NETTED_FEED = f"WITH RECURSIVE {FEED_LEDGER}, {netted()} SELECT product_id, acc_from, acc_to, quantity FROM netted"

COMPLETED_TRANSFERS = f"""
WITH {TRANSFERS}
SELECT transfer_id, product_id, sell_leg_no, buy_leg_no, acc_from, acc_to, quantity
FROM transfers WHERE sell_leg_no IS NOT NULL AND buy_leg_no IS NOT NULL"""

FEED_OBLIGATIONS = f"WITH {FEED_LEDGER}, {EDGES} SELECT product_id, acc_from, acc_to, quantity FROM edges"

OVERDUE_TRANSFERS = """
WITH counted AS (
    SELECT transfer_id, product_id, side, make_timestamp(epoch_us(booked_at)) AS booked,
        min(booked) OVER (PARTITION BY transfer_id, product_id) AS opened_at
    FROM transfer_legs WHERE transfer_id IS NOT NULL AND booked_at IS NOT NULL AND side IN ('BUY', 'SELL')
),
transfers AS (
    SELECT transfer_id, product_id, opened_at, count(DISTINCT side) AS sides,
        list(DISTINCT side) FILTER (booked <= opened_at + INTERVAL 24 HOURS) AS in_time
    FROM counted GROUP BY ALL
)
SELECT transfer_id, product_id, opened_at, if(in_time = ['BUY'], 'SELL', 'BUY') AS missing_side,
    sides = 2 AS completed_late
FROM transfers WHERE len(in_time) = 1 AND opened_at + INTERVAL 24 HOURS < (SELECT max(booked) FROM counted)"""

HOURLY_QUALITY = f"""
WITH {LEGS}
SELECT date_trunc('hour', make_timestamp(epoch_us(booked_at))) AS hour_start, count(*) AS legs,
    count(*) FILTER (('' NOT IN (product_id, portfolio_number, side, transfer_id, quantity)) IS NOT TRUE) AS incomplete,
    count(*) FILTER (side NOT IN ('', 'BUY', 'SELL')) AS bad_side,
    count(*) FILTER (quantity != '' AND value IS NULL) AS bad_quantity,
    count(*) FILTER (account IS NULL) AS unmapped
FROM legs GROUP BY ALL"""

BALANCE_ACTIVITY = f"""
SELECT product_id, account, {snap_to_zero("fsum(received - sent)")} AS net_balance,
    count(*) - count(*) FILTER (acc_from = acc_to) // 2 AS flows
FROM {postings("paired_flows")} WHERE product_id IS NOT NULL AND account IS NOT NULL GROUP BY ALL"""

NETTED_BY_DAY = f"""
WITH RECURSIVE ledger AS (
    SELECT [make_timestamp(epoch_us(booked_at))::DATE::VARCHAR, product_id] AS book, *
    FROM paired_flows WHERE booked_at IS NOT NULL
), {netted()}
SELECT book[1]::DATE AS booked_on, product_id, acc_from, acc_to, quantity FROM netted"""
