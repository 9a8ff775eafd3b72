SELECT sent_date, count(*) AS n_messages, count(*) - count(delay) AS n_clock_errors,
    quantile_cont(delay, 0.5) AS p50_ms, quantile_cont(delay, 0.95) AS p95_ms,
    quantile_cont(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
        floor(epoch_us(sent_at) / 1000) - epoch_ms(login_time) AS difference,
        CASE WHEN difference >= 0 THEN difference::DOUBLE END AS delay
    FROM accepted_messages
)
GROUP BY ALL
