-- Per audited reference: child rows whose value has no parent (NULLs counted
-- where the audited column requires a value; prospect ids exempt for orders).
SELECT 'customers.acquisition_channel_id' AS child, 'marketing_channels.channel_id' AS parent,
       COUNT(*) AS issue_count
FROM customers
WHERE acquisition_channel_id IS NULL OR acquisition_channel_id NOT IN (SELECT channel_id FROM marketing_channels)
UNION ALL
SELECT 'customers.acquisition_month_id', 'months.month_id', COUNT(*)
FROM customers
WHERE acquisition_month_id IS NULL OR acquisition_month_id NOT IN (SELECT month_id FROM months)
UNION ALL
SELECT 'customer_orders.order_channel_id', 'marketing_channels.channel_id', COUNT(*)
FROM customer_orders
WHERE order_channel_id IS NULL OR order_channel_id NOT IN (SELECT channel_id FROM marketing_channels)
UNION ALL
SELECT 'customer_orders.customer_id', 'customers.customer_id', COUNT(*)
FROM customer_orders o
WHERE o.customer_id IS NOT NULL
  AND o.customer_id < 900000000000000000
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
