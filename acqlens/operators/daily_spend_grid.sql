-- Every day of 2022-2025 x campaign type (buyer_file, acquisition), with the
-- summed platform spend of that exact type (0.00 for gaps).
WITH days AS (
    SELECT CAST(d AS DATE) AS spend_date
    FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
),
grid AS (
    SELECT spend_date, campaign_type
    FROM days CROSS JOIN (VALUES ('buyer_file'), ('acquisition')) b(campaign_type)
),
sums AS (
    SELECT spend_date, campaign_type, SUM(spend) AS spend
    FROM meta_spend
    WHERE campaign_type IN ('buyer_file', 'acquisition')
    GROUP BY 1, 2
)
SELECT g.spend_date, g.campaign_type,
       'meta_' || g.campaign_type || '_' || strftime(g.spend_date, '%Y_%m') AS utm_campaign,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(18, 2)) AS spend
FROM grid g
LEFT JOIN sums s ON s.spend_date = g.spend_date AND s.campaign_type = g.campaign_type
