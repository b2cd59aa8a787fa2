-- Per month: all platform spend dated in the month against the spend booked
-- for the channel coded paid_social.
WITH platform AS (
    SELECT m.month_id, CAST(COALESCE(SUM(x.spend), 0) * 100 AS HUGEINT) AS p
    FROM months m
    LEFT JOIN meta_spend x ON x.spend_date BETWEEN m.month_start AND m.month_end
    GROUP BY m.month_id
),
booked AS (
    SELECT s.month_id, CAST(MAX(s.spend) * 100 AS HUGEINT) AS b
    FROM channel_monthly_spend s
    JOIN marketing_channels ch ON ch.channel_id = s.channel_id
    WHERE ch.channel_code = 'paid_social'
    GROUP BY s.month_id
),
cells AS (
    SELECT m.month_id, m.month_label, p.p, COALESCE(b.b, 0) AS b
    FROM months m
    JOIN platform p ON p.month_id = m.month_id
    LEFT JOIN booked b ON b.month_id = m.month_id
)
SELECT month_id, month_label,
       CAST(p AS DOUBLE) / 100 AS platform_spend,
       CAST(b AS DOUBLE) / 100 AS booked_spend,
       CAST(p - b AS DOUBLE) / 100 AS difference,
       CASE WHEN b = 0 THEN NULL ELSE
           CAST(sign(p - b) * ((2 * abs(100 * (p - b)) * 10 + b) // (2 * b)) AS DOUBLE) / 10 END AS difference_pct
FROM cells
ORDER BY month_id
