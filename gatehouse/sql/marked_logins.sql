-- Successful logins with what is new to their account.
SELECT row_index, user_id, login_time, n_earlier, sent_takeover,
    n_earlier > 0 AND country IS NOT NULL
        AND n_earlier = min(n_earlier) OVER (PARTITION BY user_id, country) AS new_country,
    n_earlier > 0 AND asn IS NOT NULL
        AND n_earlier = min(n_earlier) OVER (PARTITION BY user_id, asn) AS new_asn,
    n_earlier > 0 AND device_type IS NOT NULL
        AND n_earlier = min(n_earlier) OVER (PARTITION BY user_id, device_type) AS new_device_type,
    n_earlier > 0
        AND n_earlier = min(n_earlier) OVER (PARTITION BY user_id, browser_name) AS new_browser,
    new_country::INT + new_asn::INT + new_device_type::INT + new_browser::INT AS n_new
FROM successful_logins
