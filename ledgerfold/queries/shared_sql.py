"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They are written to be easy to verify and are not designed to scale.
"""

NUMBER_PATTERN = r"'(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*'"

# Defines `accounts` and `legs`. Each leg gains `value` (parsed quantity), `amount` (null unless finite) and `account`.
LEGS = rf"""
accounts AS (
    SELECT portfolio_number, last(account ORDER BY entry_no) AS account FROM portfolio_accounts GROUP BY ALL
),
legs AS (
    SELECT *,
        if(regexp_full_match(quantity, {NUMBER_PATTERN}), try_cast(regexp_replace(quantity, '\s', '', 'g') AS DOUBLE), NULL)
            AS value,
        if(isfinite(value), value, NULL) AS amount
    FROM transfer_legs LEFT JOIN accounts USING (portfolio_number)
)"""

TRANSFERS = f"""{LEGS},
transfers AS (
    SELECT transfer_id, product_id,
        count(DISTINCT [side]) AS pair_count,
        first(account ORDER BY leg_no) FILTER (side = 'SELL') AS acc_from,
        first(account ORDER BY leg_no) FILTER (side = 'BUY') AS acc_to,
        first(amount ORDER BY leg_no) AS quantity,
        first(portfolio_number ORDER BY leg_no) FILTER (side = 'SELL') AS portfolio_from,
        first(portfolio_number ORDER BY leg_no) FILTER (side = 'BUY') AS portfolio_to,
        min(leg_no) FILTER (side = 'SELL') AS sell_leg_no,
        min(leg_no) FILTER (side = 'BUY') AS buy_leg_no,
        count(*) AS legs,
        count(DISTINCT amount) AS amounts
    FROM legs GROUP BY transfer_id, product_id
)"""

# Each of these defines `ledger`, the flows to be netted, with the `book` within which they offset.
OWN_LEDGER = "ledger AS (SELECT [product_id] AS book, * FROM paired_flows)"
FEED_LEDGER = f"{TRANSFERS}, ledger AS (SELECT [product_id] AS book, * FROM transfers)"

# Defines `routes` and `edges`. Requires a `ledger` CTE.
EDGES = """
routes AS (
    SELECT book, product_id, acc_from, acc_to, fsum(quantity) AS quantity
    FROM ledger WHERE acc_from != acc_to AND isfinite(quantity)
    GROUP BY ALL HAVING fsum(quantity) > 1e-10
),
edges AS (
    SELECT r.* REPLACE (r.quantity - coalesce(opposite.quantity, 0) AS quantity),
        row_number() OVER (PARTITION BY r.book ORDER BY r.acc_from, r.acc_to) AS edge_no
    FROM routes r LEFT JOIN routes opposite
        ON opposite.book IS NOT DISTINCT FROM r.book AND opposite.acc_from = r.acc_to AND opposite.acc_to = r.acc_from
    WHERE r.quantity - coalesce(opposite.quantity, 0) > 1e-10
)"""


def snap_to_zero(expression: str) -> str:
    """Wrap a SQL expression so that null and near-zero values become 0."""
    return f"if(abs({expression}) > 1e-10, {expression}, 0)"


def cycles(depth: int) -> str:
    """Build ``edges`` and ``cycles`` CTEs from ``ledger``, with each cycle's path, edge numbers and rank."""
    return f"""{EDGES},
walks AS (
    SELECT book, product_id, [acc_from] AS path, acc_to AS tip, [edge_no] AS used, quantity AS bottleneck FROM edges
    UNION ALL
    SELECT w.book, w.product_id, path || [tip], e.acc_to, used || [edge_no], least(bottleneck, e.quantity)
    FROM walks w JOIN edges e ON e.book IS NOT DISTINCT FROM w.book AND e.acc_from = tip
    WHERE len(path) < {depth} AND tip > path[1] AND NOT list_contains(path, tip)
),
cycles AS (
    SELECT *, len(path)::INT AS hops, row_number() OVER (PARTITION BY book ORDER BY len(path), path) AS cycle_rank
    FROM (
        FROM walks WHERE tip = path[1]
        QUALIFY row_number() OVER (PARTITION BY book, list_sort(path) ORDER BY path) = 1
    )
)"""


def netted(depth: int = 3) -> str:
    """Build CTEs from ``ledger``: ``cycles``, ``sweep`` (cancels one per step) and ``netted`` (residual edges)."""
    return f"""{cycles(depth)},
sweep AS (
    SELECT book, 0::BIGINT AS step, list(quantity ORDER BY edge_no) AS remaining, 0::DOUBLE AS drained
    FROM edges GROUP BY book
    UNION ALL
    SELECT book, step + 1,
        list_transform(remaining, lambda q, i: if(amount > 1e-10 AND list_contains(used, i), q - amount, q)), amount
    FROM (
        SELECT s.*, used, list_min(list_select(remaining, used)) AS amount
        FROM sweep s JOIN cycles c ON c.book IS NOT DISTINCT FROM s.book AND cycle_rank = step + 1
    )
),
netted AS (
    SELECT e.* REPLACE (remaining[edge_no] AS quantity)
    FROM edges e JOIN (SELECT book, arg_max(remaining, step) AS remaining FROM sweep GROUP BY book) s
        ON s.book IS NOT DISTINCT FROM e.book
    WHERE remaining[edge_no] > 1e-10
)"""


def postings(table: str) -> str:
    """Build a subquery with a sender and a receiver posting per flow. Null and non-finite quantities count as 0."""
    amount = "if(isfinite(quantity), quantity, 0)"
    return f"""(
    SELECT *, acc_from AS account, false AS receives, 0 AS received, {amount} AS sent FROM {table}
    UNION ALL
    SELECT *, acc_to, true, {amount}, 0 FROM {table}
)"""


def balances(table: str) -> str:
    """Build a subquery with the balance per product and account, excluding null keys."""
    return f"""(
    SELECT product_id, account, {snap_to_zero("fsum(received - sent)")} AS balance
    FROM {postings(table)} WHERE product_id IS NOT NULL AND account IS NOT NULL GROUP BY ALL
)"""
