-- Per audited table and key: key tuples occurring in two or more rows.
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, COUNT(*) AS issue_count
FROM (SELECT customer_id FROM customers GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'customer_orders', 'order_id', COUNT(*)
FROM (SELECT order_id FROM customer_orders GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'mail_assignments', 'drop_id,customer_id', COUNT(*)
FROM (SELECT drop_id, customer_id FROM mail_assignments GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'meta_spend', 'spend_date,campaign_type', COUNT(*)
FROM (SELECT spend_date, campaign_type FROM meta_spend GROUP BY ALL HAVING COUNT(*) > 1)
