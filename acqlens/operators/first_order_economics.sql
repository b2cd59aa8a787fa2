-- Per month x channel cell: distinct customers, kept margin of orders dated on
-- each customers row's first-order date (per customer), booked spend, CAC and
-- (first-order margin - spend) per customer.
WITH first_margin AS (
    SELECT c.acquisition_month_id AS month_id, c.acquisition_channel_id AS channel_id, c.customer_id,
           COALESCE(SUM(o.gross_revenue - o.cogs), 0) AS m
    FROM customers c
    LEFT JOIN customer_orders o
           ON o.customer_id = c.customer_id AND o.order_date = c.first_order_date AND o.is_size_exchange = 0
    GROUP BY 1, 2, 3
),
cells AS (
    SELECT month_id, channel_id, CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(m) * 100 AS HUGEINT) AS mc
    FROM first_margin
    GROUP BY 1, 2
),
spend AS (
    SELECT month_id, channel_id, CAST(MAX(spend) * 100 AS HUGEINT) AS sc
    FROM channel_monthly_spend
    GROUP BY 1, 2
),
grid AS (
    SELECT m.month_id, ch.channel_id, m.month_label, ch.channel_name,
           COALESCE(cl.n, 0) AS n, COALESCE(cl.mc, 0) AS mc, COALESCE(sp.sc, 0) AS sc
    FROM months m
    CROSS JOIN marketing_channels ch
    LEFT JOIN cells cl ON cl.month_id = m.month_id AND cl.channel_id = ch.channel_id
    LEFT JOIN spend sp ON sp.month_id = m.month_id AND sp.channel_id = ch.channel_id
)
SELECT month_label, channel_name,
       CAST(n AS BIGINT) AS customers_acquired,
       CASE WHEN n = 0 THEN NULL ELSE
           CAST(sign(mc) * ((2 * abs(mc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 END
           AS first_order_margin_per_customer,
       CAST(sc AS DOUBLE) / 100 AS marketing_spend,
       CASE WHEN n = 0 THEN NULL ELSE
           CAST(sign(sc) * ((2 * abs(sc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 END AS cac,
       CASE WHEN n = 0 THEN NULL ELSE
           CAST(sign(mc - sc) * ((2 * abs(mc - sc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 END
           AS first_order_loss_per_customer
FROM grid
ORDER BY month_id, channel_id
