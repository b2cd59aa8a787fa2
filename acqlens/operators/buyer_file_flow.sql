-- Buyers active in a month (a kept order in it or in the 11 months before) against the month before.
WITH buyers AS (
    SELECT DISTINCT customer_id, channel_name FROM customers JOIN marketing_channels ON channel_id = acquisition_channel_id
),
bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS bought_in FROM customer_orders WHERE is_size_exchange = 0
),
firsts AS (SELECT customer_id, MIN(bought_in) AS first_month FROM bought GROUP BY customer_id),
state AS (
    SELECT m.month_id, b.channel_name, b.customer_id, f.first_month = m.month_start AS is_first,
           COALESCE(BOOL_OR(o.bought_in > m.month_start - INTERVAL 12 MONTH AND o.bought_in <= m.month_start), FALSE) AS now,
           COALESCE(BOOL_OR(o.bought_in >= m.month_start - INTERVAL 12 MONTH AND o.bought_in < m.month_start), FALSE) AS earlier
    FROM months m CROSS JOIN buyers b
    LEFT JOIN bought o ON o.customer_id = b.customer_id
    LEFT JOIN firsts f ON f.customer_id = b.customer_id
    GROUP BY ALL
)
SELECT m.month_id, m.month_label, s.channel_name AS acquisition_channel,
       COUNT(*) FILTER (WHERE earlier) AS opening_buyers,
       COUNT(*) FILTER (WHERE is_first) AS new_buyers,
       COUNT(*) FILTER (WHERE now AND NOT earlier AND NOT is_first) AS reactivated_buyers,
       COUNT(*) FILTER (WHERE earlier AND NOT now) AS lapsed_buyers,
       COUNT(*) FILTER (WHERE now) AS closing_buyers
FROM state s JOIN months m USING (month_id)
GROUP BY ALL
