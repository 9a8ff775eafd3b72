WITH visits AS (
    SELECT user_id, date_trunc('week', login_date)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM successful_logins
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
