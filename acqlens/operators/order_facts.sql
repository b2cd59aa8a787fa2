-- Distinct rows whose key no other row contradicts, enriched order by order.
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_orders)
    WHERE order_id IS NOT NULL QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
),
c AS (
    SELECT * FROM (SELECT DISTINCT * FROM customers)
    WHERE customer_id IS NOT NULL QUALIFY COUNT(*) OVER (PARTITION BY customer_id) = 1
),
kept AS (
    SELECT order_id,
           row_number() OVER history AS order_number,
           order_date - LAG(order_date) OVER history AS days_since_previous,
           SUM(gross_revenue) OVER history AS revenue_to_date
    FROM o WHERE is_size_exchange = 0 AND customer_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
),
credited AS (
    SELECT o.order_id, a.drop_id
    FROM o JOIN (SELECT DISTINCT drop_id, drop_date, customer_id FROM mail_assignments WHERE is_mailed = 1) a
      ON a.customer_id = o.customer_id AND o.order_date BETWEEN a.drop_date AND a.drop_date + 45
    WHERE o.is_size_exchange = 0
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY a.drop_date DESC, a.drop_id) = 1
)
SELECT o.order_id, o.customer_id, o.order_date, o.is_size_exchange, o.gross_revenue,
       oc.channel_name AS order_channel, ac.channel_name AS acquisition_channel, m.month_label AS cohort_month,
       o.gross_revenue - o.cogs AS margin, k.order_number, k.days_since_previous, k.revenue_to_date, d.drop_id AS mail_drop_id
FROM o
LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN marketing_channels oc ON oc.channel_id = o.order_channel_id
LEFT JOIN marketing_channels ac ON ac.channel_id = c.acquisition_channel_id
LEFT JOIN months m ON m.month_id = c.acquisition_month_id
LEFT JOIN kept k ON k.order_id = o.order_id
LEFT JOIN credited d ON d.order_id = o.order_id
