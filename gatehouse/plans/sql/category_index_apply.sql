WITH labels AS (
    SELECT row_index, feature, label
    FROM checked_log UNPIVOT INCLUDE NULLS (
        label FOR feature IN (user_agent_string, browser_and_version, browser_name, os_name)
    )
),
indexes AS (
    SELECT row_index, feature, coalesce(label_index, n_labels, 0) AS label_index
    FROM labels
    LEFT JOIN dictionaries USING (feature, label)
    LEFT JOIN (SELECT feature, count(*) AS n_labels FROM dictionaries GROUP BY ALL) USING (feature)
)
SELECT row_index,
    max(label_index) FILTER (feature = 'user_agent_string') AS user_agent_index,
    max(label_index) FILTER (feature = 'browser_and_version') AS browser_version_index,
    max(label_index) FILTER (feature = 'browser_name') AS browser_name_index,
    max(label_index) FILTER (feature = 'os_name') AS os_name_index
FROM indexes
GROUP BY ALL
