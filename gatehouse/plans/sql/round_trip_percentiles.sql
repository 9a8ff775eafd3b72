SELECT country, device_type, count(*) AS n_attempts, count(delay) AS n_measured,
    quantile_cont(delay, 0.5) AS p50_ms, quantile_cont(delay, 0.95) AS p95_ms,
    quantile_cont(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (
    SELECT *, CASE WHEN isfinite(round_trip_ms) AND round_trip_ms > 0 THEN round_trip_ms END AS delay
    FROM login_log
)
GROUP BY ALL
