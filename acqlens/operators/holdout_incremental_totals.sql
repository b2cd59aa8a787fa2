-- Per drop with both arms: incremental conversions and revenue, scaled to the
-- mailed arm: mailed - mailed_people * holdout / holdout_people, exactly.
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
    WHERE is_mailed IN (0, 1)
    GROUP BY ALL
),
both_arms AS (
    SELECT m.drop_id, m.drop_date, m.audience_type,
           m.people AS mp, h.people AS hp,
           m.conv * h.people - m.people * h.conv AS conv_num,
           m.rc * h.people - m.people * h.rc AS rev_num
    FROM arms m
    JOIN arms h
      ON h.drop_id = m.drop_id AND h.drop_date = m.drop_date AND h.audience_type = m.audience_type
     AND h.is_mailed = 0
    WHERE m.is_mailed = 1
)
SELECT drop_id, drop_date, audience_type,
       CAST(mp AS BIGINT) AS mailed_customers,
       CAST(hp AS BIGINT) AS holdout_customers,
       CAST(sign(conv_num) * ((2 * abs(conv_num) * 100 + hp) // (2 * hp)) AS DOUBLE) / 100 AS incremental_conversions,
       CAST(sign(rev_num) * ((2 * abs(rev_num) * 100 + hp * 100) // (2 * hp * 100)) AS DOUBLE) / 100 AS incremental_revenue
FROM both_arms
ORDER BY drop_date, audience_type, drop_id
