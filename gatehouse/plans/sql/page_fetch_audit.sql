WITH kinds AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date,
        coalesce(try(json_array_length(body)), 0) AS length,
        CASE
            WHEN body IS NULL THEN 'failed'
            WHEN try(json_type(body)) = 'ARRAY' THEN if(length > 0, 'records', 'empty')
            WHEN try(json_exists(body, '$.message')) THEN 'end_marker'
            ELSE 'unreadable'
        END AS kind,
        page_no > min(page_no) OVER (PARTITION BY body) AS is_repeat
    FROM login_pages
)
SELECT fetch_date, kind, count(*) AS n_pages, sum(length)::BIGINT AS n_elements,
    count(*) FILTER (length = 1000) AS n_full_pages,
    count(*) FILTER (length > 0 AND is_repeat) AS n_repeated_pages
FROM kinds
GROUP BY ALL
