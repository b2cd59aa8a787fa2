-- For each cell with customers and positive booked spend: the first age (in
-- months, up to the calendar's end) at which the cohort's cumulative kept
-- margin reaches the spend.
WITH cal AS (SELECT MAX(month_start) AS last_month FROM months),
cells AS (
    SELECT m.month_id, m.month_label, m.month_start, ch.channel_id, ch.channel_name,
           COUNT(DISTINCT c.customer_id) AS n
    FROM customers c
    JOIN months m ON m.month_id = c.acquisition_month_id
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
    GROUP BY 1, 2, 3, 4, 5
),
spend AS (
    SELECT month_id, channel_id, CAST(MAX(spend) * 100 AS HUGEINT) AS sc
    FROM channel_monthly_spend
    GROUP BY 1, 2
),
paid AS (
    SELECT k.*, s.sc
    FROM cells k
    JOIN spend s ON s.month_id = k.month_id AND s.channel_id = k.channel_id
    WHERE s.sc > 0
),
pairs AS (
    SELECT c.acquisition_month_id AS month_id, c.acquisition_channel_id AS channel_id,
           CAST((year(o.order_date) - year(m.month_start)) * 12 + month(o.order_date) - month(m.month_start) AS INTEGER) AS age,
           o.gross_revenue - o.cogs AS margin
    FROM customers c
    JOIN months m ON m.month_id = c.acquisition_month_id
    JOIN customer_orders o ON o.customer_id = c.customer_id
    WHERE o.is_size_exchange = 0
),
by_age AS (
    SELECT p.month_id, p.channel_id, p.age, CAST(COALESCE(SUM(p.margin), 0) * 100 AS HUGEINT) AS mc
    FROM pairs p
    JOIN paid k ON k.month_id = p.month_id AND k.channel_id = p.channel_id, cal
    WHERE p.age >= 0
      AND p.age <= (year(cal.last_month) - year(k.month_start)) * 12 + month(cal.last_month) - month(k.month_start)
    GROUP BY 1, 2, 3
),
cum AS (
    SELECT *, SUM(mc) OVER (PARTITION BY month_id, channel_id ORDER BY age) AS running
    FROM by_age
),
payback AS (
    SELECT c.month_id, c.channel_id, MIN(c.age) AS payback
    FROM cum c
    JOIN paid k ON k.month_id = c.month_id AND k.channel_id = c.channel_id
    WHERE c.running >= k.sc
    GROUP BY 1, 2
)
SELECT k.month_label, k.channel_id, k.channel_name,
       CAST(k.n AS BIGINT) AS customers_acquired,
       CAST(k.sc AS DOUBLE) / 100 AS marketing_spend,
       CAST(p.payback AS INTEGER) AS payback_months
FROM paid k
LEFT JOIN payback p ON p.month_id = k.month_id AND p.channel_id = k.channel_id
ORDER BY k.month_id, k.channel_id
