-- Customers rows whose stored first-order date disagrees with the earliest
-- order of their id (exchanges included).
WITH rows_ AS (
    SELECT c.first_order_date,
           (SELECT MIN(o.order_date) FROM customer_orders o WHERE o.customer_id = c.customer_id) AS earliest
    FROM customers c
)
SELECT 'order_before_first_order_date' AS check_name, COUNT(*) FILTER (WHERE earliest < first_order_date) AS issue_count
FROM rows_
UNION ALL
SELECT 'no_order_on_first_order_date', COUNT(*) FILTER (WHERE earliest > first_order_date) FROM rows_
UNION ALL
SELECT 'no_orders', COUNT(*) FILTER (WHERE earliest IS NULL) FROM rows_
