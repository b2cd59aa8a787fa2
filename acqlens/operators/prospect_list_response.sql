-- Per prospect list source and arm: conversion-window groups of prospect
-- drops whose person is on the list, their converters and window revenue.
WITH groups AS (
    SELECT drop_id, drop_date, audience_type, customer_id, is_mailed, COUNT(*) AS n
    FROM mail_assignments
    WHERE audience_type = 'prospect' AND is_mailed IN (0, 1)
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
lists AS (SELECT DISTINCT customer_id, list_source FROM prospects),
agg AS (
    SELECT l.list_source, w.is_mailed,
           CAST(COUNT(*) AS HUGEINT) AS people,
           CAST(COUNT(*) FILTER (WHERE w.k > 0) AS HUGEINT) AS conv,
           CAST(SUM(w.rev * w.n) * 100 AS HUGEINT) AS rc
    FROM win w
    JOIN lists l ON l.customer_id = w.customer_id
    GROUP BY 1, 2
)
SELECT list_source, CAST(is_mailed AS INTEGER) AS is_mailed,
       CAST(people AS BIGINT) AS people,
       CAST(conv AS BIGINT) AS converters,
       CAST((2 * 100 * conv * 100 + people) // (2 * people) AS DOUBLE) / 100 AS cvr_pct,
       CAST(rc AS DOUBLE) / 100 AS revenue_45d
FROM agg
ORDER BY list_source, is_mailed
