-- Per month x Paid Social subtype: kept revenue of the subtype's member pairs
-- in the month over platform spend of that campaign type in the month.
WITH seg AS (
    SELECT c.paid_social_subtype AS meta_bucket, o.order_date, o.gross_revenue
    FROM customers c
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
    JOIN customer_orders o ON o.customer_id = c.customer_id
    WHERE ch.channel_code = 'paid_social'
      AND c.paid_social_subtype IN ('buyer_file', 'acquisition')
      AND o.is_size_exchange = 0
),
grid AS (
    SELECT m.month_id, m.month_label, m.month_start, m.month_end, b.meta_bucket
    FROM months m CROSS JOIN (VALUES ('buyer_file'), ('acquisition')) b(meta_bucket)
),
rev AS (
    SELECT g.month_id, g.meta_bucket, CAST(COALESCE(SUM(s.gross_revenue), 0) * 100 AS HUGEINT) AS r
    FROM grid g
    LEFT JOIN seg s ON s.meta_bucket = g.meta_bucket AND s.order_date BETWEEN g.month_start AND g.month_end
    GROUP BY 1, 2
),
spend AS (
    SELECT g.month_id, g.meta_bucket, CAST(COALESCE(SUM(x.spend), 0) * 100 AS HUGEINT) AS s
    FROM grid g
    LEFT JOIN meta_spend x ON x.campaign_type = g.meta_bucket AND x.spend_date BETWEEN g.month_start AND g.month_end
    GROUP BY 1, 2
)
SELECT g.month_label, g.meta_bucket,
       CAST(r.r AS DOUBLE) / 100 AS revenue,
       CAST(sp.s AS DOUBLE) / 100 AS spend,
       CASE WHEN sp.s = 0 THEN NULL ELSE
           CAST(sign(r.r) * ((2 * abs(r.r) * 100 + sp.s) // (2 * sp.s)) AS DOUBLE) / 100 END AS roas
FROM grid g
JOIN rev r ON r.month_id = g.month_id AND r.meta_bucket = g.meta_bucket
JOIN spend sp ON sp.month_id = g.month_id AND sp.meta_bucket = g.meta_bucket
ORDER BY g.month_id, g.meta_bucket
