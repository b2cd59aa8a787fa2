-- Per channel row over the whole calendar: distinct customers, kept margin
-- per customer, booked spend per customer, and margin over spend.
WITH margin AS (
    SELECT customer_id,
           COALESCE(SUM(gross_revenue - cogs) FILTER (WHERE is_size_exchange = 0), 0) AS m
    FROM customer_orders
    GROUP BY customer_id
),
per_channel AS (
    SELECT c.acquisition_channel_id AS channel_id,
           CAST(COUNT(DISTINCT c.customer_id) AS HUGEINT) AS n,
           CAST(SUM(COALESCE(g.m, 0)) * 100 AS HUGEINT) AS mc
    FROM customers c
    LEFT JOIN margin g ON g.customer_id = c.customer_id
    GROUP BY 1
),
spend AS (
    SELECT channel_id, CAST(SUM(spend) * 100 AS HUGEINT) AS sc
    FROM channel_monthly_spend
    GROUP BY 1
),
cells AS (
    SELECT ch.channel_id, ch.channel_name,
           COALESCE(p.n, 0) AS n, COALESCE(p.mc, 0) AS mc, COALESCE(s.sc, 0) AS sc
    FROM marketing_channels ch
    LEFT JOIN per_channel p ON p.channel_id = ch.channel_id
    LEFT JOIN spend s ON s.channel_id = ch.channel_id
)
SELECT channel_id, channel_name, CAST(n AS BIGINT) AS customers_acquired,
       CASE WHEN n = 0 THEN NULL ELSE
           CAST(sign(mc) * ((2 * abs(mc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 END AS margin_per_customer,
       CAST(sc AS DOUBLE) / 100 AS marketing_spend,
       CASE WHEN n = 0 THEN NULL ELSE
           CAST(sign(sc) * ((2 * abs(sc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 END AS cac,
       CASE WHEN sc = 0 THEN NULL ELSE
           CAST(sign(mc) * ((2 * abs(mc) * 100 + sc) // (2 * sc)) AS DOUBLE) / 100 END AS ltv_to_cac
FROM cells
ORDER BY channel_id
