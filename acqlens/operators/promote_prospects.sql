-- Mailed prospects with no customers row who placed a kept order within 45
-- days of a drop become Direct Mail customers, from their earliest
-- (order_date, order_id, drop_id).
WITH candidates AS (
    SELECT DISTINCT a.drop_id, a.drop_date, a.customer_id
    FROM mail_assignments a
    WHERE a.audience_type = 'prospect' AND a.is_mailed = 1 AND a.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
),
hits AS (
    SELECT k.customer_id, o.order_date, o.order_id, k.drop_id,
           ROW_NUMBER() OVER (PARTITION BY k.customer_id ORDER BY o.order_date, o.order_id, k.drop_id) AS rn
    FROM candidates k
    JOIN customer_orders o
      ON o.customer_id = k.customer_id
     AND o.is_size_exchange = 0
     AND o.order_date BETWEEN k.drop_date AND k.drop_date + 45
)
SELECT h.customer_id,
       h.order_date AS first_order_date,
       (SELECT channel_id FROM marketing_channels WHERE channel_code = 'direct_mail') AS acquisition_channel_id,
       m.month_id AS acquisition_month_id,
       'direct_mail' AS acquisition_channel_code,
       CAST(NULL AS VARCHAR) AS paid_social_subtype,
       h.drop_id AS acquisition_utm_campaign
FROM hits h
LEFT JOIN months m ON h.order_date BETWEEN m.month_start AND m.month_end
WHERE h.rn = 1
