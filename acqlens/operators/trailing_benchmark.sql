-- Rebuy rates per first-order cohort with the mean of the channel's up to
-- three preceding observed cohorts (excluding the row itself), 1 dp.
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
),
rated AS (
    SELECT *, (2 * 100 * rebuyers * 10 + customers) // (2 * customers) AS rate_tenths
    FROM counts
),
framed AS (
    SELECT *,
           SUM(rate_tenths) OVER w AS s,
           COUNT(rate_tenths) OVER w AS c
    FROM rated
    WINDOW w AS (PARTITION BY acquisition_channel ORDER BY cohort_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT cohort_month,
       acquisition_channel,
       CAST(customers AS BIGINT) AS customers,
       CAST(rebuyers AS BIGINT) AS rebuyers,
       CAST(rate_tenths AS DOUBLE) / 10 AS rebuy_rate_pct,
       CASE WHEN c = 0 THEN NULL ELSE CAST((2 * s + c) // (2 * c) AS DOUBLE) / 10 END AS prior_3_cohort_avg_rebuy_pct
FROM framed
