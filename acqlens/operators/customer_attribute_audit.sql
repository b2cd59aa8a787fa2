-- Customers rows whose stored attributes disagree with each other or with the
-- dimensions, one row per check (repeated rows count again).
WITH r AS (
    SELECT c.*, m.month_start, m.month_end, ch.channel_code AS dim_code,
           lower(trim(c.paid_social_subtype)) AS cleaned,
           CASE WHEN c.acquisition_channel_code = 'paid_social'
                THEN 'meta_' || c.paid_social_subtype || '_' || strftime(c.first_order_date, '%Y_%m')
                ELSE c.acquisition_channel_code || '_' || strftime(c.first_order_date, '%Y_%m') END AS derived,
           c.acquisition_utm_campaign IN (SELECT drop_id FROM mail_drops) AS names_drop
    FROM customers c
    LEFT JOIN months m ON m.month_id = c.acquisition_month_id
    LEFT JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
)
SELECT 'month_id_off_date' AS check_name,
       COUNT(*) FILTER (WHERE month_start IS NOT NULL AND NOT (first_order_date BETWEEN month_start AND month_end)) AS issue_count
FROM r
UNION ALL SELECT 'channel_code_mismatch',
       COUNT(*) FILTER (WHERE dim_code IS NOT NULL AND (acquisition_channel_code IS NULL OR acquisition_channel_code <> dim_code)) FROM r
UNION ALL SELECT 'paid_social_subtype_missing',
       COUNT(*) FILTER (WHERE dim_code = 'paid_social' AND paid_social_subtype IS NULL) FROM r
UNION ALL SELECT 'paid_social_subtype_noncanonical',
       COUNT(*) FILTER (WHERE dim_code = 'paid_social' AND paid_social_subtype NOT IN ('buyer_file', 'acquisition')
                          AND cleaned IN ('buyer_file', 'acquisition')) FROM r
UNION ALL SELECT 'paid_social_subtype_unknown',
       COUNT(*) FILTER (WHERE dim_code = 'paid_social' AND cleaned NOT IN ('buyer_file', 'acquisition')) FROM r
UNION ALL SELECT 'subtype_on_other_channel',
       COUNT(*) FILTER (WHERE dim_code IS NOT NULL AND dim_code <> 'paid_social' AND paid_social_subtype IS NOT NULL) FROM r
UNION ALL SELECT 'campaign_missing', COUNT(*) FILTER (WHERE acquisition_utm_campaign IS NULL) FROM r
UNION ALL SELECT 'campaign_tag_mismatch',
       COUNT(*) FILTER (WHERE acquisition_utm_campaign IS NOT NULL AND derived IS NOT NULL
                          AND acquisition_utm_campaign <> derived AND NOT COALESCE(names_drop, FALSE)) FROM r
