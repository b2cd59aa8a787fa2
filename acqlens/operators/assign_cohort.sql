-- Customers with month id and channel id re-resolved from first-order date
-- and exact channel code; unresolved values become NULL.
SELECT c.customer_id, c.first_order_date,
       ch.channel_id AS acquisition_channel_id,
       m.month_id AS acquisition_month_id,
       c.acquisition_channel_code, c.paid_social_subtype, c.acquisition_utm_campaign
FROM customers c
LEFT JOIN months m ON c.first_order_date BETWEEN m.month_start AND m.month_end
LEFT JOIN marketing_channels ch ON ch.channel_code = c.acquisition_channel_code
