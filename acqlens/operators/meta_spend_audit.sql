-- Ad-platform spend rows that need attention, one row per check (repeats count again).
WITH r AS (
    SELECT *, lower(trim(campaign_type)) AS cleaned,
           'meta_' || campaign_type || '_' || strftime(spend_date, '%Y_%m') AS expected_tag
    FROM meta_spend
)
SELECT 'noncanonical_campaign_type' AS check_name,
       COUNT(*) FILTER (WHERE campaign_type NOT IN ('buyer_file', 'acquisition') AND cleaned IN ('buyer_file', 'acquisition')) AS issue_count
FROM r
UNION ALL SELECT 'other_campaign_type', COUNT(*) FILTER (WHERE cleaned NOT IN ('buyer_file', 'acquisition')) FROM r
UNION ALL SELECT 'missing_tag', COUNT(*) FILTER (WHERE utm_campaign IS NULL) FROM r
UNION ALL SELECT 'tag_mismatch', COUNT(*) FILTER (WHERE utm_campaign IS NOT NULL AND utm_campaign <> expected_tag) FROM r
UNION ALL SELECT 'null_spend', COUNT(*) FILTER (WHERE spend IS NULL) FROM r
UNION ALL SELECT 'zero_spend', COUNT(*) FILTER (WHERE spend = 0) FROM r
UNION ALL SELECT 'null_purchases', COUNT(*) FILTER (WHERE platform_reported_purchases IS NULL) FROM r
UNION ALL SELECT 'repeated_rows',
       (SELECT COUNT(*) FROM meta_spend) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM meta_spend))
