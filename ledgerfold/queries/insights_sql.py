"""DuckDB reference SQL for the deterministic queries in ``queries.insights``."""

from ledgerfold.queries.shared_sql import LEGS

BUSIEST_ROUTES = """
SELECT acc_from, acc_to, count(*) AS flows FROM paired_flows WHERE acc_from != acc_to
GROUP BY acc_from, acc_to QUALIFY flows >= sum(flows) OVER () * 0.00025::DOUBLE"""

UNUSUAL_QUANTITIES = f"""
WITH {LEGS}
SELECT leg_no, product_id, amount AS quantity, exp(avg(ln(amount)) OVER product) AS usual_quantity,
    (ln(amount) - avg(ln(amount)) OVER product) / stddev_samp(ln(amount)) OVER product AS score
FROM legs WHERE amount > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 30 AND count(DISTINCT amount) OVER product > 1 AND abs(score) > 4"""
