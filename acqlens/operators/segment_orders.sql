-- Every pair of a Paid Social member row (subtype buyer_file or acquisition,
-- exact text) with a kept order of its customer id.
SELECT c.paid_social_subtype AS meta_bucket, o.order_id, o.customer_id, o.order_date,
       CAST(o.gross_revenue AS DOUBLE) AS gross_revenue, c.first_order_date
FROM customers c
JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
JOIN customer_orders o ON o.customer_id = c.customer_id
WHERE ch.channel_code = 'paid_social'
  AND c.paid_social_subtype IN ('buyer_file', 'acquisition')
  AND o.is_size_exchange = 0
