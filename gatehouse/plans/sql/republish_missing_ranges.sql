WITH marked AS (
    SELECT row_index,
        row_index IN (SELECT row_index FROM decoded_messages WHERE row_index IS NOT NULL) AS arrived
    FROM login_log
)
SELECT min(row_index) AS first_index, max(row_index) AS last_index,
    count(*) AS n_rows, count(*) AS n_published
FROM (SELECT *, count(*) FILTER (arrived) OVER (ORDER BY row_index) AS gap_no FROM marked)
WHERE NOT arrived
GROUP BY gap_no
