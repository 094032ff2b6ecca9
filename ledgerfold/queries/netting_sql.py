"""DuckDB reference SQL for ``queries.netting``."""

from ledgerfold.queries.shared_sql import (
    EDGES,
    FEED_LEDGER,
    OWN_LEDGER,
    TRANSFERS,
    netted,
    postings,
    snap_to_zero,
)

_FLOW_COLUMNS = "product_id, acc_from, acc_to, quantity"
_BOTH_SOURCES = f"SELECT {_FLOW_COLUMNS} FROM transfers UNION ALL SELECT {_FLOW_COLUMNS} FROM paired_flows"

FLOWS = f"SELECT {_FLOW_COLUMNS} FROM paired_flows"

COMBINED_FLOWS = f"WITH {TRANSFERS} {_BOTH_SOURCES}"

FLOWS_BETWEEN_ACCOUNTS = f"{FLOWS} WHERE acc_from != acc_to"

FLOWS_ABOVE_EPSILON = f"{FLOWS} WHERE quantity > 1e-10 AND NOT isnan(quantity)"

SUMMED_ROUTES = f"WITH {OWN_LEDGER}, {EDGES} SELECT {_FLOW_COLUMNS} FROM routes"

DROPPED_ROUTES = f"""
WITH totals AS (
    SELECT product_id, acc_from, acc_to, count(*) AS flows, fsum(if(isfinite(quantity), quantity, 0)) AS total
    FROM paired_flows GROUP BY ALL
)
SELECT product_id, acc_from, acc_to, CASE
    WHEN acc_from IS NULL OR acc_to IS NULL THEN 'null_account'
    WHEN acc_from = acc_to THEN 'self_transfer'
    WHEN total < -1e-10 THEN 'negative'
    WHEN total <= 1e-10 THEN 'dust'
END AS reason, flows, {snap_to_zero("total")} AS quantity
FROM totals WHERE reason IS NOT NULL"""

SIGNED_PAIRS = f"""
WITH {OWN_LEDGER}, {EDGES}
SELECT product_id, acc_from AS acc_low, acc_to AS acc_high, quantity FROM routes WHERE acc_from < acc_to
UNION ALL
SELECT product_id, acc_to, acc_from, -quantity FROM routes WHERE acc_from > acc_to"""

BILATERAL_EDGES = f"WITH {OWN_LEDGER}, {EDGES} SELECT {_FLOW_COLUMNS} FROM edges"

NETTED_TRANSFERS = (
    f"WITH RECURSIVE {OWN_LEDGER}, {netted()} SELECT {_FLOW_COLUMNS} FROM netted"
)

NETTED_TO_DEPTH_FOUR = (
    f"WITH RECURSIVE {OWN_LEDGER}, {netted(4)} SELECT {_FLOW_COLUMNS} FROM netted"
)

NETTED_BUSIEST_PRODUCT = f"""{NETTED_TRANSFERS}
WHERE product_id = (
    SELECT product_id FROM paired_flows WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)"""

NETTED_COMBINED_LEDGERS = f"""
WITH RECURSIVE {TRANSFERS}, ledger AS (SELECT [product_id] AS book, * FROM ({_BOTH_SOURCES})), {netted()}
SELECT {_FLOW_COLUMNS} FROM netted"""

NETTING_SUMMARY = f"""
WITH RECURSIVE {OWN_LEDGER}, {netted()},
counts AS (
    SELECT count(DISTINCT book) AS products, count(*) AS transfers_in, (SELECT count(*) FROM netted) AS transfers_out
    FROM ledger
)
SELECT *, round(100 * (transfers_in - transfers_out) / nullif(transfers_in, 0), 2) AS removed_percent FROM counts"""

NETTING_EFFICIENCY = f"""
WITH RECURSIVE {OWN_LEDGER}, {netted()},
receipts AS (
    SELECT book, account, fsum(received - sent) AS amount FROM {postings("edges")} GROUP BY ALL HAVING amount > 1e-10
),
products AS (SELECT book AS own, product_id, count(*) AS flows FROM ledger GROUP BY ALL)
SELECT product_id, flows,
    (SELECT count(*) FROM routes WHERE book IS NOT DISTINCT FROM own) AS routes,
    (SELECT count(*) FROM edges WHERE book IS NOT DISTINCT FROM own) AS edges,
    (SELECT count(*) FROM netted WHERE book IS NOT DISTINCT FROM own) AS transfers_out,
    coalesce((SELECT fsum(quantity) FROM routes WHERE book IS NOT DISTINCT FROM own), 0) AS route_volume,
    coalesce((SELECT fsum(quantity) FROM edges WHERE book IS NOT DISTINCT FROM own), 0) AS edge_volume,
    coalesce((SELECT fsum(quantity) FROM netted WHERE book IS NOT DISTINCT FROM own), 0) AS volume_out,
    coalesce((SELECT fsum(amount) FROM receipts WHERE book IS NOT DISTINCT FROM own), 0) AS floor_volume
FROM products"""

_SAME_ROUTE = "{0}.book IS NOT DISTINCT FROM t.book AND {0}.acc_from = t.acc_from AND {0}.acc_to = t.acc_to"

TRANSFER_LINEAGE = f"""
WITH RECURSIVE {FEED_LEDGER}, {netted()}
SELECT t.transfer_id, t.product_id, t.acc_from, t.acc_to, CASE
    WHEN t.acc_from IS NULL OR t.acc_to IS NULL THEN 'broken'
    WHEN t.acc_from = t.acc_to THEN 'self_transfer'
    WHEN r.quantity IS NULL THEN 'dropped'
    WHEN e.quantity IS NULL THEN 'offset'
    WHEN n.quantity IS NULL THEN 'drained'
    ELSE 'carried'
END AS outcome, n.quantity AS final_quantity
FROM ledger t
LEFT JOIN routes r ON {_SAME_ROUTE.format("r")}
LEFT JOIN edges e ON {_SAME_ROUTE.format("e")}
LEFT JOIN netted n ON {_SAME_ROUTE.format("n")}"""

TOP_EXPOSURES = f"""
WITH {OWN_LEDGER}, {EDGES}
SELECT {_FLOW_COLUMNS},
    (row_number() OVER (PARTITION BY book ORDER BY round(quantity, 6) DESC, acc_from, acc_to))::INT AS exposure_rank,
    quantity / sum(quantity) OVER (PARTITION BY book) AS volume_share
FROM edges QUALIFY exposure_rank <= 3"""
