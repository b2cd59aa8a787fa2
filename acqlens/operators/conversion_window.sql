-- Per distinct assignment (NULLs grouping together): whether the person
-- placed a kept order from the drop date through 45 days later, and the
-- window revenue times the number of assignment rows in the group.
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
)
SELECT drop_id, drop_date, audience_type, customer_id, is_mailed,
       CAST(CASE WHEN k > 0 THEN 1 ELSE 0 END AS INTEGER) AS converted_45d,
       CAST(rev * n AS DOUBLE) AS revenue_45d
FROM win
