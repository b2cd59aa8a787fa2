-- The rows behind each hygiene count: one row per check and distinct
-- (record id, bad value) with the number of input rows giving it.
SELECT 'duplicate_customers' AS check_name, customer_id AS record_id, CAST(NULL AS BIGINT) AS bad_value,
       COUNT(*) AS rows
FROM customers
GROUP BY customer_id
HAVING COUNT(*) > 1
UNION ALL
SELECT 'orphan_orders', o.order_id, o.customer_id, COUNT(*)
FROM customer_orders o
WHERE o.customer_id IS NOT NULL
  AND o.customer_id < 900000000000000000
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'customers_missing_channel_dim', customer_id, acquisition_channel_id, COUNT(*)
FROM customers
WHERE acquisition_channel_id IS NULL OR acquisition_channel_id NOT IN (SELECT channel_id FROM marketing_channels)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'orders_missing_channel_dim', order_id, order_channel_id, COUNT(*)
FROM customer_orders
WHERE order_channel_id IS NULL OR order_channel_id NOT IN (SELECT channel_id FROM marketing_channels)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'customers_missing_month_dim', customer_id, acquisition_month_id, COUNT(*)
FROM customers
WHERE acquisition_month_id IS NULL OR acquisition_month_id NOT IN (SELECT month_id FROM months)
GROUP BY 1, 2, 3
