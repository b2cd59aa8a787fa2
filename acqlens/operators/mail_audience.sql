-- Per drop: customers with a first order strictly before drop_date - 90 for
-- buyer drops; every listed prospect for prospect drops.
SELECT DISTINCT d.drop_id, d.drop_date, d.audience_type, c.customer_id
FROM mail_drops d
JOIN customers c ON c.first_order_date < d.drop_date - 90
WHERE d.audience_type = 'buyer_file'
UNION ALL
SELECT d.drop_id, d.drop_date, d.audience_type, p.customer_id
FROM mail_drops d
CROSS JOIN (SELECT DISTINCT customer_id FROM prospects) p
WHERE d.audience_type = 'prospect'
