-- Platform spend per campaign type, exact text.
SELECT campaign_type AS meta_bucket, CAST(SUM(spend) AS DOUBLE) AS spend
FROM meta_spend
GROUP BY campaign_type
