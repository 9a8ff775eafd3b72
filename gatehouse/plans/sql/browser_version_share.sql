WITH texts AS (
    SELECT user_id, date_trunc('week', login_date)::DATE AS week_start,
        string_split(browser_and_version, ' ') AS words, split_part(words[-1], '.', 1) AS major
    FROM successful_logins
),
highest AS (
    SELECT user_id, week_start, array_to_string(words[:-2], ' ') AS browser_family,
        max(major::INT) AS major_version
    FROM texts
    WHERE len(words) > 1 AND regexp_full_match(major, '\d{1,9}')
    GROUP BY ALL
)
SELECT week_start, browser_family, major_version, count(*) AS n_users,
    count(*) / sum(count(*)) OVER family AS user_share,
    max(major_version) OVER family - major_version AS versions_behind
FROM highest
GROUP BY week_start, browser_family, major_version
WINDOW family AS (PARTITION BY week_start, browser_family)
