-- Segments of people at each past buyer-file drop and at the next one on 2026-01-01.
WITH kept AS (SELECT * FROM customer_orders WHERE is_size_exchange = 0),
past AS (SELECT DISTINCT drop_id, drop_date, customer_id, is_mailed FROM mail_assignments WHERE audience_type = 'buyer_file'),
tenured AS (
    SELECT DISTINCT DATE '2026-01-01' AS drop_date, customer_id FROM customers WHERE first_order_date < DATE '2026-01-01' - 90
),
asked AS (SELECT drop_date, customer_id FROM past UNION SELECT drop_date, customer_id FROM tenured),
history AS (
    SELECT a.drop_date, a.customer_id, a.drop_date - MAX(k.order_date) AS days, COUNT(DISTINCT k.order_id) AS n
    FROM asked a JOIN kept k ON k.customer_id = a.customer_id AND k.order_date < a.drop_date
    GROUP BY a.drop_date, a.customer_id
),
segments AS (
    SELECT drop_date, customer_id, (n > 1)::INT AS repeat_buyer,
           CASE WHEN days <= 90 THEN '1-90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365' ELSE '366+' END AS recency
    FROM history
),
margins AS (
    SELECT p.drop_id, p.drop_date, p.customer_id, p.is_mailed, COALESCE(SUM(k.gross_revenue - k.cogs), 0) AS margin
    FROM past p LEFT JOIN kept k ON k.customer_id = p.customer_id AND k.order_date BETWEEN p.drop_date AND p.drop_date + 45
    GROUP BY ALL
),
worth AS (
    SELECT recency, repeat_buyer,
           SUM(margin) FILTER (WHERE is_mailed = 1)::DOUBLE / COUNT(*) FILTER (WHERE is_mailed = 1)
           - SUM(margin) FILTER (WHERE is_mailed = 0)::DOUBLE / COUNT(*) FILTER (WHERE is_mailed = 0) AS expected_margin
    FROM margins JOIN segments USING (drop_date, customer_id)
    GROUP BY ALL
),
price AS (
    SELECT cost_per_piece::DOUBLE AS piece_cost FROM mail_drops JOIN mail_costs USING (drop_id)
    WHERE audience_type = 'buyer_file' AND cost_per_piece IS NOT NULL
    ORDER BY drop_date DESC, drop_id LIMIT 1
)
SELECT t.customer_id, s.recency, s.repeat_buyer, w.expected_margin, piece_cost
FROM tenured t JOIN segments s USING (drop_date, customer_id) JOIN worth w USING (recency, repeat_buyer) CROSS JOIN price
WHERE w.expected_margin > piece_cost
