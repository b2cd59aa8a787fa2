-- Every kept order row goes to the latest mailed drop that reached its customer in the 45 days before.
WITH numbered AS (
    SELECT row_number() OVER () AS line, * FROM customer_orders WHERE is_size_exchange = 0
),
ranked AS (
    SELECT n.*, a.drop_id, a.drop_date,
           row_number() OVER (PARTITION BY n.line ORDER BY a.drop_date DESC, a.drop_id) AS place
    FROM numbered n
    JOIN mail_assignments a
      ON a.customer_id = n.customer_id AND a.is_mailed = 1
     AND n.order_date >= a.drop_date AND n.order_date <= a.drop_date + 45
)
SELECT drop_id, drop_date, order_channel_id,
       COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(gross_revenue) AS DOUBLE) AS revenue
FROM ranked
WHERE place = 1
GROUP BY drop_id, drop_date, order_channel_id
