-- Every month x channel cell with summed booked spend (0.00 for gaps),
-- labelled from the dimensions.
SELECT m.month_id, m.month_label, ch.channel_id, ch.channel_name, ch.channel_code,
       CAST(COALESCE(SUM(s.spend), 0) AS DECIMAL(18, 2)) AS spend
FROM months m
CROSS JOIN marketing_channels ch
LEFT JOIN channel_monthly_spend s ON s.month_id = m.month_id AND s.channel_id = ch.channel_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY m.month_id, ch.channel_id
