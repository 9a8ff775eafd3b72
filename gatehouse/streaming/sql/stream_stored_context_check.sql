SELECT msg_offset, user_id, live.login_hour, live.asn,
    max(known.asn) FILTER (known.login_hour = live.login_hour) AS stored_asn,
    CASE
        WHEN count(known.login_hour) = 0 THEN 'unknown_user'
        WHEN live.asn IS NOT NULL AND count(*) FILTER (known.asn = live.asn) = 0 THEN 'new_network'
        WHEN count(*) FILTER (known.login_hour = live.login_hour) = 0 THEN 'new_hour'
        ELSE 'familiar'
    END AS verdict
FROM accepted_messages AS live LEFT JOIN stored_logins AS known USING (user_id)
WHERE live.login_successful
GROUP BY msg_offset, user_id, live.login_hour, live.asn
