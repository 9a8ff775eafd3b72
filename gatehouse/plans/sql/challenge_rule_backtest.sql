WITH rules AS (
    SELECT min_new::INT AS min_new, count(row_index) AS n_challenged,
        count(*) FILTER (sent_takeover) AS n_takeovers_caught,
        count(*) FILTER (NOT sent_takeover) AS n_owner_challenges,
        count(DISTINCT user_id) FILTER (NOT sent_takeover) AS n_owners_bothered
    FROM range(5) AS thresholds (min_new) LEFT JOIN marked_logins ON n_new >= min_new
    GROUP BY ALL
)
SELECT *, n_takeovers_caught / nullif(max(n_takeovers_caught) OVER (), 0) AS catch_rate,
    n_owner_challenges / nullif(max(n_owner_challenges) OVER (), 0) AS false_alarm_rate
FROM rules
