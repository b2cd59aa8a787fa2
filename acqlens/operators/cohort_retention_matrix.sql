-- Percent of each cohort's distinct customers with a kept order in each
-- calendar month after acquisition, for every age up to the last month.
WITH members AS (
    SELECT DISTINCT c.customer_id, m.month_label, m.month_start, ch.channel_name
    FROM customers c
    JOIN months m ON m.month_id = c.acquisition_month_id
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
),
cal AS (SELECT MAX(month_start) AS last_month FROM months),
cohorts AS (
    SELECT month_label, month_start, channel_name, CAST(COUNT(*) AS HUGEINT) AS customers
    FROM members
    GROUP BY 1, 2, 3
),
ages AS (
    SELECT k.*, CAST(a AS INTEGER) AS age
    FROM cohorts k, cal,
         generate_series(0, (year(cal.last_month) - year(k.month_start)) * 12
                            + month(cal.last_month) - month(k.month_start)) AS t(a)
),
active AS (
    SELECT mb.month_label, mb.channel_name,
           CAST((year(o.order_date) - year(mb.month_start)) * 12 + month(o.order_date) - month(mb.month_start) AS INTEGER) AS age,
           COUNT(DISTINCT mb.customer_id) AS n
    FROM members mb
    JOIN customer_orders o ON o.customer_id = mb.customer_id
    WHERE o.is_size_exchange = 0
    GROUP BY 1, 2, 3
)
SELECT a.month_label AS cohort_month, a.channel_name AS acquisition_channel, a.age AS months_since_acquisition,
       CAST(a.customers AS BIGINT) AS customers,
       CAST(COALESCE(x.n, 0) AS BIGINT) AS active_customers,
       CAST((2 * 100 * CAST(COALESCE(x.n, 0) AS HUGEINT) * 10 + a.customers) // (2 * a.customers) AS DOUBLE) / 10
           AS retention_pct
FROM ages a
LEFT JOIN active x ON x.month_label = a.month_label AND x.channel_name = a.channel_name AND x.age = a.age
ORDER BY 1, 2, 3
