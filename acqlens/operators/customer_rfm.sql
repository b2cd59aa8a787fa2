-- Buyers with their rank (lower values only) in each measure, turned into fifths.
WITH buyers AS (
    SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(*) AS orders, SUM(gross_revenue) AS revenue
    FROM customer_orders
    WHERE is_size_exchange = 0 AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY customer_id
)
SELECT customer_id, last_order_date, orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
