"""DuckDB reference SQL for ``queries.legs``."""

from ledgerfold.queries.shared_sql import LEGS, TRANSFERS, snap_to_zero

TYPED_LEGS = f"""
WITH {LEGS}
SELECT leg_no, product_id, portfolio_number, side, transfer_id, amount AS quantity FROM legs"""

RESOLVED_LEGS = f"""
WITH {LEGS}
SELECT leg_no, product_id, portfolio_number, side, transfer_id, amount AS quantity, account FROM legs"""

PAIRED_TRANSFERS = f"""
WITH {TRANSFERS}
SELECT transfer_id, product_id, pair_count, acc_from, acc_to, quantity FROM transfers"""

SIDE_COUNTS = f"""
WITH {TRANSFERS}
SELECT transfer_id, product_id, pair_count FROM transfers"""

STRICT_PAIRS = f"""
WITH {LEGS},
judged AS (
    SELECT transfer_id, count(*) AS legs, CASE
        WHEN count(*) != 2 THEN 'leg_count'
        WHEN count(amount) != 2 THEN 'bad_quantity'
        WHEN count(DISTINCT side) FILTER (side IN ('BUY', 'SELL')) != 2 THEN 'missing_side'
        WHEN min(amount) != max(amount) THEN 'unequal_quantity'
        WHEN count(account) != 2 THEN 'unmapped'
        ELSE 'paired'
    END AS status,
    min(leg_no) FILTER (side = 'SELL') AS sell_leg_no,
    min(leg_no) FILTER (side = 'BUY') AS buy_leg_no
    FROM legs GROUP BY transfer_id
)
SELECT j.transfer_id, j.legs, status, s.product_id, s.account AS acc_from, b.account AS acc_to, s.amount AS quantity
FROM judged j
LEFT JOIN legs s ON s.leg_no = if(status = 'paired', sell_leg_no, NULL)
LEFT JOIN legs b ON b.leg_no = if(status = 'paired', buy_leg_no, NULL)"""

BROKEN_PAIRS = f"""
WITH {TRANSFERS},
problems AS (
    SELECT transfer_id, product_id, unnest([
        if(sell_leg_no IS NULL, 'no_sell', if(acc_from IS NULL, 'unmapped_sell', NULL)),
        if(buy_leg_no IS NULL, 'no_buy', if(acc_to IS NULL, 'unmapped_buy', NULL)),
        if(legs > 2, 'extra_legs', NULL),
        if(quantity IS NULL, 'no_quantity', NULL),
        if(amounts > 1, 'unequal_quantity', NULL)
    ]) AS problem, legs
    FROM transfers
)
FROM problems WHERE problem IS NOT NULL"""

UNMAPPED_PORTFOLIOS = f"""
WITH {LEGS}
SELECT portfolio_number,
    if(portfolio_number IN (SELECT portfolio_number FROM accounts), 'null_account', 'no_entry') AS reason,
    count(*) AS legs, count(DISTINCT product_id) AS products, min(leg_no) AS first_leg_no
FROM legs WHERE portfolio_number IS NOT NULL AND account IS NULL GROUP BY portfolio_number"""

LEG_STATUSES = f"""
WITH {LEGS},
judged AS (
    SELECT leg_no, amount, CASE
        WHEN coalesce(product_id, '') = '' THEN 'empty_product_id'
        WHEN coalesce(portfolio_number, '') = '' THEN 'empty_portfolio_number'
        WHEN coalesce(quantity, '') = '' THEN 'empty_quantity'
        WHEN coalesce(side, '') = '' THEN 'empty_side'
        WHEN coalesce(transfer_id, '') = '' THEN 'empty_transfer_id'
        WHEN value IS NULL THEN 'not_number'
        WHEN side NOT IN ('BUY', 'SELL') THEN 'bad_side'
        WHEN amount IS NULL THEN 'not_finite'
        WHEN amount <= 0 THEN 'not_positive'
    END AS reason
    FROM legs
)
SELECT leg_no,
    CASE WHEN reason IS NULL THEN 'accepted' WHEN reason IN ('not_finite', 'not_positive') THEN 'warned'
        ELSE 'rejected' END AS status,
    reason, amount AS quantity
FROM judged"""

DUPLICATE_LEGS = """
SELECT min(leg_no) AS first_leg_no, max(leg_no) AS last_leg_no, count(*) AS copies, transfer_id, product_id
FROM transfer_legs GROUP BY product_id, portfolio_number, side, transfer_id, quantity HAVING count(*) > 1"""

ORPHAN_MATCHES = f"""
WITH {LEGS},
orphans AS (
    SELECT *, epoch_us(booked_at) AS instant FROM legs
    QUALIFY count(*) OVER (PARTITION BY transfer_id, product_id) = 1
)
SELECT s.leg_no AS sell_leg_no, first(b.leg_no ORDER BY abs(s.instant - b.instant), b.leg_no) AS buy_leg_no,
    s.product_id, count(*) AS candidates
FROM orphans s JOIN orphans b ON s.product_id = b.product_id AND s.amount = b.amount
WHERE s.side = 'SELL' AND b.side = 'BUY' AND abs(s.instant - b.instant) <= 600000000
GROUP BY s.leg_no, s.product_id"""

_TRADES = """
trades AS (
    SELECT *, if(side = 'BUY', amount, 0) AS received, if(side = 'SELL', amount, 0) AS sent
    FROM legs WHERE portfolio_number IS NOT NULL AND side IN ('BUY', 'SELL') AND amount IS NOT NULL
)"""

PORTFOLIO_POSITIONS = f"""
WITH {LEGS}, {_TRADES}
SELECT product_id, portfolio_number, account, {snap_to_zero("fsum(received)")} AS bought, {snap_to_zero("fsum(sent)")} AS sold,
    {snap_to_zero("fsum(received - sent)")} AS net_quantity
FROM trades GROUP BY ALL"""

REMAP_IMPACT = f"""
WITH {LEGS}, {_TRADES},
originals AS (
    SELECT portfolio_number, first(account ORDER BY entry_no) AS old_account FROM portfolio_accounts GROUP BY ALL
)
SELECT product_id, old_account, account AS new_account, count(DISTINCT portfolio_number) AS portfolios,
    count(*) AS legs, {snap_to_zero("fsum(received - sent)")} AS net_quantity
FROM trades JOIN originals USING (portfolio_number) WHERE old_account IS DISTINCT FROM account GROUP BY ALL"""

INTERNAL_TRANSFERS = f"""
WITH {TRANSFERS}
SELECT product_id, portfolio_from, portfolio_to, acc_from AS account, count(*) AS transfers,
    {snap_to_zero("fsum(quantity)")} AS quantity
FROM transfers WHERE acc_from = acc_to AND portfolio_from != portfolio_to GROUP BY ALL"""
