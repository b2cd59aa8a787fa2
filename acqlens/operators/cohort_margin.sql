-- Distinct customers and all-time kept margin (revenue minus known cost of
-- kept orders, per pair of customers row and order) for every cell.
WITH margin AS (
    SELECT customer_id,
           COALESCE(SUM(gross_revenue - cogs) FILTER (WHERE is_size_exchange = 0), 0) AS kept_margin
    FROM customer_orders
    GROUP BY customer_id
),
cells AS (
    SELECT c.acquisition_month_id AS month_id, c.acquisition_channel_id AS channel_id,
           COUNT(DISTINCT c.customer_id) AS n,
           CAST(SUM(COALESCE(mg.kept_margin, 0)) * 100 AS HUGEINT) AS margin_cents
    FROM customers c
    LEFT JOIN margin mg ON mg.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT m.month_id, m.month_label, ch.channel_id, ch.channel_name,
       CAST(COALESCE(cl.n, 0) AS BIGINT) AS customers_acquired,
       CAST(COALESCE(cl.margin_cents, 0) AS DOUBLE) / 100 AS margin_dollars
FROM months m
CROSS JOIN marketing_channels ch
LEFT JOIN cells cl ON cl.month_id = m.month_id AND cl.channel_id = ch.channel_id
ORDER BY m.month_id, ch.channel_id
