SELECT
    window_start,
    count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate
FROM (
    SELECT status,
        make_timestamp((floor(ts / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000000)
            AS window_start
    FROM ${events}
    WHERE kind = 'page_view' AND sec IS NOT NULL
)
GROUP BY window_start
