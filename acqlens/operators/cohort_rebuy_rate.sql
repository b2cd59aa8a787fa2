-- Distinct customers and distinct rebuyers per first-order month and channel
-- name.  A rebuyer has a kept order strictly after the first-order date of one
-- of its rows in the cohort (equivalently, after the earliest such date).
WITH members AS (
    SELECT CAST(date_trunc('month', c.first_order_date) AS DATE) AS cohort_month,
           ch.channel_name AS acquisition_channel,
           c.customer_id,
           MIN(c.first_order_date) AS earliest
    FROM customers c
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
    GROUP BY 1, 2, 3
),
last_kept AS (
    SELECT customer_id, MAX(order_date) AS last_kept
    FROM customer_orders
    WHERE is_size_exchange = 0
    GROUP BY customer_id
),
counts AS (
    SELECT m.cohort_month, m.acquisition_channel,
           CAST(COUNT(*) AS HUGEINT) AS customers,
           CAST(COUNT(*) FILTER (WHERE l.last_kept > m.earliest) AS HUGEINT) AS rebuyers
    FROM members m
    LEFT JOIN last_kept l ON l.customer_id = m.customer_id
    GROUP BY 1, 2
)
SELECT cohort_month,
       acquisition_channel,
       CAST(customers AS BIGINT) AS customers,
       CAST(rebuyers AS BIGINT) AS rebuyers,
       CAST((2 * 100 * rebuyers * 10 + customers) // (2 * customers) AS DOUBLE) / 10 AS rebuy_rate_pct
FROM counts
