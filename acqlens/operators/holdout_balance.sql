-- Per drop: assignment rows, distinct people, repeated rows, arm counts,
-- missing flags and ids, and the mailed share of flagged rows.
WITH per_drop AS (
    SELECT drop_id, drop_date, audience_type,
           COUNT(*) AS assignment_rows,
           COUNT(DISTINCT customer_id) AS people,
           COUNT(*) FILTER (WHERE is_mailed = 1) AS mailed_rows,
           COUNT(*) FILTER (WHERE is_mailed = 0) AS holdout_rows,
           COUNT(*) FILTER (WHERE is_mailed IS NULL) AS null_flag_rows,
           COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_id_rows
    FROM mail_assignments
    GROUP BY 1, 2, 3
),
distinct_rows AS (
    SELECT drop_id, drop_date, audience_type, COUNT(*) AS d
    FROM (SELECT DISTINCT drop_id, drop_date, audience_type, customer_id, is_mailed FROM mail_assignments)
    GROUP BY 1, 2, 3
)
SELECT p.drop_id, p.drop_date, p.audience_type,
       p.assignment_rows, p.people,
       p.assignment_rows - d.d AS repeated_rows,
       p.mailed_rows, p.holdout_rows, p.null_flag_rows, p.null_id_rows,
       CASE WHEN p.mailed_rows + p.holdout_rows = 0 THEN NULL ELSE
           CAST((2 * 100 * CAST(p.mailed_rows AS HUGEINT) * 100 + (p.mailed_rows + p.holdout_rows))
                // (2 * (p.mailed_rows + p.holdout_rows)) AS DOUBLE) / 100 END AS mailed_share_pct
FROM per_drop p
JOIN distinct_rows d ON d.drop_id = p.drop_id AND d.drop_date = p.drop_date AND d.audience_type = p.audience_type
ORDER BY p.drop_date, p.audience_type, p.drop_id
