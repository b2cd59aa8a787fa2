-- Per drop and arm (NULL flag is its own arm): people, converters, conversion
-- percent, and mean and total window revenue.
WITH groups AS (
    SELECT drop_id, drop_date, audience_type, customer_id, is_mailed, COUNT(*) AS n
    FROM mail_assignments
    GROUP BY ALL
),
win AS (
    SELECT g.drop_id, g.drop_date, g.audience_type, g.customer_id, g.is_mailed, g.n,
           COUNT(o.order_id) AS k,
           COALESCE(SUM(o.gross_revenue), 0) AS rev
    FROM groups g
    LEFT JOIN customer_orders o
           ON o.customer_id = g.customer_id
          AND o.is_size_exchange = 0
          AND o.order_date BETWEEN g.drop_date AND g.drop_date + 45
    GROUP BY ALL
),
arms AS (
    SELECT drop_id, drop_date, audience_type, is_mailed,
           CAST(COUNT(*) AS HUGEINT) AS people,
           CAST(COUNT(*) FILTER (WHERE k > 0) AS HUGEINT) AS conv,
           CAST(SUM(rev * n) * 100 AS HUGEINT) AS rc
    FROM win
    GROUP BY ALL
)
SELECT drop_id, drop_date, audience_type, is_mailed,
       CAST(people AS BIGINT) AS customers,
       CAST(conv AS BIGINT) AS converters,
       CAST((2 * 100 * conv * 100 + people) // (2 * people) AS DOUBLE) / 100 AS cvr_pct,
       CAST(sign(rc) * ((2 * abs(rc) * 100 + people * 100) // (2 * people * 100)) AS DOUBLE) / 100 AS avg_revenue_45d,
       CAST(rc AS DOUBLE) / 100 AS total_revenue_45d
FROM arms
