SELECT feature, label,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1 AS label_index,
    count(*) AS n_rows
FROM checked_log
UNPIVOT (label FOR feature IN (user_agent_string, browser_and_version, browser_name, os_name))
GROUP BY feature, label
