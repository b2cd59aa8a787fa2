-- Days from first order to the first kept order strictly after it, per
-- member (customer id, channel name, first-order date), bucketed per name.
WITH members AS (
    SELECT DISTINCT c.customer_id, ch.channel_name, c.first_order_date
    FROM customers c
    JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
),
gaps AS (
    SELECT mb.channel_name,
           MIN(o.order_date) - mb.first_order_date AS gap
    FROM members mb
    JOIN customer_orders o
      ON o.customer_id = mb.customer_id AND o.is_size_exchange = 0 AND o.order_date > mb.first_order_date
    GROUP BY mb.customer_id, mb.channel_name, mb.first_order_date
),
bucketed AS (
    SELECT channel_name,
           CASE WHEN gap <= 30 THEN '1-30' WHEN gap <= 60 THEN '31-60' WHEN gap <= 90 THEN '61-90'
                WHEN gap <= 180 THEN '91-180' WHEN gap <= 365 THEN '181-365' ELSE '366+' END AS gap_bucket
    FROM gaps
),
labels AS (
    SELECT * FROM (VALUES ('1-30', 1), ('31-60', 2), ('61-90', 3), ('91-180', 4), ('181-365', 5), ('366+', 6)) t(gap_bucket, pos)
),
spine AS (
    SELECT n.channel_name, l.gap_bucket, l.pos
    FROM (SELECT DISTINCT channel_name FROM members) n CROSS JOIN labels l
),
counts AS (
    SELECT s.channel_name, s.gap_bucket, s.pos, CAST(COUNT(b.gap_bucket) AS HUGEINT) AS r
    FROM spine s
    LEFT JOIN bucketed b ON b.channel_name = s.channel_name AND b.gap_bucket = s.gap_bucket
    GROUP BY 1, 2, 3
),
totals AS (
    SELECT *, SUM(r) OVER (PARTITION BY channel_name) AS t FROM counts
)
SELECT channel_name AS acquisition_channel, gap_bucket, CAST(r AS BIGINT) AS rebuyers,
       CASE WHEN t = 0 THEN NULL ELSE CAST((2 * 100 * r * 10 + t) // (2 * t) AS DOUBLE) / 10 END AS pct_of_rebuyers
FROM totals
ORDER BY channel_name, pos
