-- Calendar months touched by the order history, numbered from 1.
WITH bounds AS (
    SELECT CAST(date_trunc('month', MIN(order_date)) AS DATE) AS lo,
           CAST(date_trunc('month', MAX(order_date)) AS DATE) AS hi
    FROM customer_orders
),
series AS (
    SELECT CAST(d AS DATE) AS month_start
    FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) AS t(d)
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month_start) AS BIGINT) AS month_id,
       month_start,
       CAST(last_day(month_start) AS DATE) AS month_end,
       CAST(year(month_start) AS BIGINT) AS year,
       CAST(month(month_start) AS BIGINT) AS month_number,
       strftime(month_start, '%Y-%m') AS month_label
FROM series
