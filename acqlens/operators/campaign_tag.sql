-- Customers with the campaign tag rebuilt from code, subtype and first-order month.
SELECT customer_id, first_order_date, acquisition_channel_id, acquisition_month_id,
       acquisition_channel_code, paid_social_subtype,
       CASE WHEN acquisition_channel_code = 'paid_social'
            THEN 'meta_' || paid_social_subtype || '_' || strftime(first_order_date, '%Y_%m')
            ELSE acquisition_channel_code || '_' || strftime(first_order_date, '%Y_%m')
       END AS acquisition_utm_campaign
FROM customers
