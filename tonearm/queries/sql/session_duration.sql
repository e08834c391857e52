SELECT
    userId,
    count(*) AS sessions,
    avg((end_ts::HUGEINT - start_ts) / 1000) AS mean_session_seconds,
    max((end_ts::HUGEINT - start_ts) / 1000) AS longest_session_seconds
FROM ${session_facts}
GROUP BY ALL
