-- Up to 400 people per drop, ranked by the first 8 hex digits of
-- md5('42|drop_id|customer_id') with ties by id; mailed when the hash of
-- '42|mailed|drop_id|customer_id' divided by 2^32 is below 0.8.
WITH audience AS (
    SELECT DISTINCT d.drop_id, d.drop_date, d.audience_type, c.customer_id
    FROM mail_drops d
    JOIN customers c ON c.first_order_date < d.drop_date - 90
    WHERE d.audience_type = 'buyer_file'
    UNION ALL
    SELECT d.drop_id, d.drop_date, d.audience_type, p.customer_id
    FROM mail_drops d
    CROSS JOIN (SELECT DISTINCT customer_id FROM prospects) p
    WHERE d.audience_type = 'prospect'
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY drop_id
               ORDER BY CAST('0x' || substr(md5('42|' || drop_id || '|' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT),
                        customer_id
           ) AS rn
    FROM audience
)
SELECT drop_id, drop_date, audience_type, customer_id,
       CAST(CASE WHEN CAST('0x' || substr(md5('42|mailed|' || drop_id || '|' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT)
                      / 4294967296.0 < 0.8 THEN 1 ELSE 0 END AS INTEGER) AS is_mailed
FROM ranked
WHERE rn <= 400
