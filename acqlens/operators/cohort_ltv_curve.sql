-- Cumulative kept revenue per cohort member by months since acquisition, for
-- every cohort (acquisition month id, channel name) and age up to the last
-- calendar month; one term per (member row, kept order) pair.
WITH members AS (
    SELECT c.customer_id, m.month_label, m.month_start, ch.channel_name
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
pairs AS (
    SELECT mb.month_label, mb.channel_name,
           CAST((year(o.order_date) - year(mb.month_start)) * 12 + month(o.order_date) - month(mb.month_start) AS INTEGER) AS age,
           o.gross_revenue
    FROM members mb
    JOIN customer_orders o ON o.customer_id = mb.customer_id
    WHERE o.is_size_exchange = 0
),
monthly AS (
    SELECT month_label, channel_name, age, CAST(SUM(gross_revenue) * 100 AS HUGEINT) AS rc
    FROM pairs
    GROUP BY 1, 2, 3
),
curve AS (
    SELECT a.month_label, a.channel_name, a.age, a.customers,
           SUM(COALESCE(m.rc, 0)) OVER (PARTITION BY a.month_label, a.channel_name ORDER BY a.age) AS cum
    FROM ages a
    LEFT JOIN monthly m ON m.month_label = a.month_label AND m.channel_name = a.channel_name AND m.age = a.age
)
SELECT month_label AS cohort_month, channel_name AS acquisition_channel, age AS months_since_acquisition,
       CAST(customers AS BIGINT) AS customers,
       CAST(cum AS DOUBLE) / 100 AS cumulative_revenue,
       CAST(sign(cum) * ((2 * abs(CAST(cum AS HUGEINT)) * 100 + customers * 100) // (2 * customers * 100)) AS DOUBLE) / 100
           AS avg_cumulative_ltv
FROM curve
ORDER BY 1, 2, 3
