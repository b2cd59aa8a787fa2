-- Per month x Paid Social subtype: purchases the ad platform reports against
-- first purchases observed in the order history.
WITH seg AS (
    SELECT c.paid_social_subtype AS meta_bucket, o.order_date
    FROM customers c
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
    JOIN customer_orders o ON o.customer_id = c.customer_id
    WHERE ch.channel_code = 'paid_social'
      AND c.paid_social_subtype IN ('buyer_file', 'acquisition')
      AND o.is_size_exchange = 0
      AND o.order_date = c.first_order_date
),
grid AS (
    SELECT m.month_id, m.month_label, m.month_start, m.month_end, b.meta_bucket
    FROM months m CROSS JOIN (VALUES ('buyer_file'), ('acquisition')) b(meta_bucket)
),
rep AS (
    SELECT g.month_id, g.meta_bucket, COALESCE(SUM(x.platform_reported_purchases), 0) AS reported
    FROM grid g
    LEFT JOIN meta_spend x ON x.campaign_type = g.meta_bucket AND x.spend_date BETWEEN g.month_start AND g.month_end
    GROUP BY 1, 2
),
obs AS (
    SELECT g.month_id, g.meta_bucket, COUNT(s.order_date) AS observed
    FROM grid g
    LEFT JOIN seg s ON s.meta_bucket = g.meta_bucket AND s.order_date BETWEEN g.month_start AND g.month_end
    GROUP BY 1, 2
)
SELECT g.month_label, g.meta_bucket,
       CAST(r.reported AS BIGINT) AS reported_purchases,
       CAST(o.observed AS BIGINT) AS observed_first_purchases,
       CASE WHEN o.observed = 0 THEN NULL ELSE
           CAST(sign(r.reported) * ((2 * abs(CAST(r.reported AS HUGEINT)) * 100 + o.observed) // (2 * o.observed)) AS DOUBLE) / 100
       END AS over_report_ratio
FROM grid g
JOIN rep r ON r.month_id = g.month_id AND r.meta_bucket = g.meta_bucket
JOIN obs o ON o.month_id = g.month_id AND o.meta_bucket = g.meta_bucket
ORDER BY g.month_id, g.meta_bucket
