-- Per acquisition campaign tag (exact text, NULL one group): distinct
-- customers, their mean kept LTV and the percent with a kept order after the
-- earliest first-order date of their rows in the campaign.
WITH members AS (
    SELECT c.acquisition_utm_campaign, c.customer_id, MIN(c.first_order_date) AS earliest
    FROM customers c
    WHERE c.acquisition_channel_id IN (SELECT channel_id FROM marketing_channels)
    GROUP BY 1, 2
),
totals AS (
    SELECT customer_id,
           COALESCE(SUM(gross_revenue) FILTER (WHERE is_size_exchange = 0), 0) AS ltv,
           MAX(order_date) FILTER (WHERE is_size_exchange = 0) AS last_kept
    FROM customer_orders
    GROUP BY customer_id
),
agg AS (
    SELECT m.acquisition_utm_campaign,
           CAST(COUNT(*) AS HUGEINT) AS n,
           CAST(SUM(COALESCE(t.ltv, 0)) * 100 AS HUGEINT) AS lc,
           CAST(COUNT(*) FILTER (WHERE t.last_kept > m.earliest) AS HUGEINT) AS r
    FROM members m
    LEFT JOIN totals t ON t.customer_id = m.customer_id
    GROUP BY 1
)
SELECT acquisition_utm_campaign, CAST(n AS BIGINT) AS customers,
       CAST(sign(lc) * ((2 * abs(lc) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 AS avg_ltv,
       CAST((2 * 100 * r * 10 + n) // (2 * n) AS DOUBLE) / 10 AS rebuy_pct
FROM agg
