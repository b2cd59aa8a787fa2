-- Per audited 0/1 flag: percent of non-NULL rows set (2 dp), rows set, rows NULL.
WITH s AS (
    SELECT 'customer_orders' AS table_name, 'is_size_exchange' AS flag_column,
           CAST(SUM(is_size_exchange) AS HUGEINT) AS f, CAST(COUNT(is_size_exchange) AS HUGEINT) AS c,
           COUNT(*) FILTER (WHERE is_size_exchange = 1) AS flagged,
           COUNT(*) FILTER (WHERE is_size_exchange IS NULL) AS null_rows
    FROM customer_orders
    UNION ALL
    SELECT 'mail_assignments', 'is_mailed',
           CAST(SUM(is_mailed) AS HUGEINT), CAST(COUNT(is_mailed) AS HUGEINT),
           COUNT(*) FILTER (WHERE is_mailed = 1),
           COUNT(*) FILTER (WHERE is_mailed IS NULL)
    FROM mail_assignments
)
SELECT table_name, flag_column,
       CASE WHEN c = 0 THEN NULL ELSE CAST(sign(f) * ((2 * abs(100 * f) * 100 + c) // (2 * c)) AS DOUBLE) / 100 END
           AS share_pct,
       flagged, null_rows
FROM s
