"""DuckDB reference SQL for the queries in ``queries.graph`` that have a uniquely defined result."""

from ledgerfold.queries.shared_sql import EDGES, OWN_LEDGER, cycles, netted, postings

_THREE_ACCOUNT_COLUMNS = (
    "product_id, path[1] AS account_1, path[2] AS account_2, path[3] AS account_3"
)
_FOUR_ACCOUNT_COLUMNS = f"{_THREE_ACCOUNT_COLUMNS}, path[4] AS account_4"
_FIVE_ACCOUNT_COLUMNS = f"{_FOUR_ACCOUNT_COLUMNS}, path[5] AS account_5"

GRAPH_SIZES = f"""
WITH {OWN_LEDGER}, {EDGES},
degrees AS (SELECT product_id, account, count(*) AS degree FROM {postings("edges")} GROUP BY ALL)
SELECT product_id, count(*) AS accounts, (sum(degree) // 2)::BIGINT AS edges, max(degree) AS max_degree,
    sum(degree) > 4 AS needs_search
FROM degrees GROUP BY product_id"""

RANKED_TRIANGLES = f"WITH RECURSIVE {OWN_LEDGER}, {cycles(3)} SELECT {_THREE_ACCOUNT_COLUMNS}, bottleneck, cycle_rank FROM cycles"

TRIANGLE_BOTTLENECKS = f"WITH RECURSIVE {OWN_LEDGER}, {cycles(3)} SELECT {_THREE_ACCOUNT_COLUMNS}, bottleneck FROM cycles"

RANKED_CYCLES_TO_DEPTH_FOUR = f"WITH RECURSIVE {OWN_LEDGER}, {cycles(4)} SELECT {_FOUR_ACCOUNT_COLUMNS}, hops, cycle_rank FROM cycles"

DISTINCT_CYCLES_TO_DEPTH_FIVE = f"WITH RECURSIVE {OWN_LEDGER}, {cycles(5)} SELECT {_FIVE_ACCOUNT_COLUMNS}, hops FROM cycles"

RANKED_CYCLES_TO_DEPTH_FIVE = f"""
WITH RECURSIVE {OWN_LEDGER}, {cycles(5)}
SELECT {_FIVE_ACCOUNT_COLUMNS}, hops, bottleneck, cycle_rank FROM cycles"""

CYCLE_COUNTS = f"""
WITH RECURSIVE {OWN_LEDGER}, {cycles(4)}
SELECT product_id, count(*) FILTER (hops = 1) AS edges,
    count(*) FILTER (hops = 3) AS cycles_3, count(*) FILTER (hops = 4) AS cycles_4
FROM (SELECT product_id, hops FROM cycles UNION ALL SELECT product_id, 1 FROM edges) GROUP BY product_id"""

DRAIN_LOG = f"""
WITH RECURSIVE {OWN_LEDGER}, {netted()}
SELECT {_THREE_ACCOUNT_COLUMNS}, row_number() OVER (PARTITION BY c.book ORDER BY step) AS step_no, drained
FROM cycles c JOIN sweep s ON s.book IS NOT DISTINCT FROM c.book AND step = cycle_rank WHERE drained > 1e-10"""

NETTING_SETS = f"""
WITH RECURSIVE {OWN_LEDGER}, {EDGES},
links AS (SELECT product_id, account, if(receives, acc_from, acc_to) AS other FROM {postings("edges")}),
linked AS (
    SELECT product_id, account, account AS other FROM links
    UNION
    SELECT r.product_id, r.account, l.other
    FROM linked r JOIN links l ON l.product_id IS NOT DISTINCT FROM r.product_id AND l.account = r.other
)
SELECT product_id, account, min(other) AS set_id, count(DISTINCT other) AS set_size FROM linked GROUP BY ALL"""

_GROUPED_EDGES = f"""{OWN_LEDGER}, {EDGES},
reaches AS (
    SELECT DISTINCT product_id, account, account AS other FROM {postings("edges")}
    UNION
    SELECT r.product_id, r.account, e.acc_to
    FROM reaches r JOIN edges e ON e.product_id IS NOT DISTINCT FROM r.product_id AND e.acc_from = r.other
),
members AS (
    SELECT product_id, account, min(other) AS group_id, count(*) AS group_size
    FROM (FROM reaches INTERSECT SELECT product_id, other, account FROM reaches) GROUP BY ALL
),
grouped AS (
    SELECT e.product_id, a.group_id AS group_from, b.group_id AS group_to, quantity
    FROM edges e
    JOIN members a ON a.product_id IS NOT DISTINCT FROM e.product_id AND a.account = acc_from
    JOIN members b ON b.product_id IS NOT DISTINCT FROM e.product_id AND b.account = acc_to
)"""

CYCLE_GROUPS = f"""
WITH RECURSIVE {_GROUPED_EDGES}
SELECT m.*, fsum(quantity) AS group_volume
FROM members m JOIN grouped g
    ON g.product_id IS NOT DISTINCT FROM m.product_id AND group_from = group_id AND group_to = group_id
GROUP BY ALL"""

SETTLEMENT_WAVES = f"""
WITH RECURSIVE {_GROUPED_EDGES},
steps AS (
    SELECT product_id, group_id, 1 AS wave FROM members
    UNION
    SELECT s.product_id, group_to, wave + 1
    FROM steps s JOIN grouped g ON g.product_id IS NOT DISTINCT FROM s.product_id AND group_from = group_id
    WHERE group_from != group_to
)
SELECT m.product_id, account, max(wave) AS wave
FROM members m JOIN steps s ON s.product_id IS NOT DISTINCT FROM m.product_id AND s.group_id = m.group_id
GROUP BY ALL"""

FAILURE_REACH = f"""
WITH RECURSIVE {OWN_LEDGER}, {EDGES},
failing AS (
    FROM (SELECT product_id, account, round(fsum(sent - received), 6) AS owed FROM {postings("edges")} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY owed DESC, account) = 1 AND owed > 0
),
levels AS (
    SELECT product_id, account AS failing_account, 0 AS hops, [account] AS frontier, [account] AS seen FROM failing
    UNION ALL
    SELECT l.product_id, failing_account, hops + 1, list(DISTINCT acc_to), seen || list(DISTINCT acc_to)
    FROM levels l JOIN edges e ON e.product_id IS NOT DISTINCT FROM l.product_id
    WHERE list_contains(frontier, acc_from) AND NOT list_contains(seen, acc_to)
    GROUP BY l.product_id, failing_account, hops, seen
)
SELECT product_id, unnest(frontier) AS account, failing_account, hops FROM levels WHERE hops > 0"""
