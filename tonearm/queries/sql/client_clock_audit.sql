SELECT userAgent,
    count(*) AS events,
    count(*) FILTER (clock = 'unset') AS unset,
    count(*) FILTER (clock = 'in_seconds') AS in_seconds,
    count(*) FILTER (clock = 'ahead') AS ahead,
    count(*) FILTER (clock = 'behind') AS behind,
    count(clock) / count(*) AS wrong_share
FROM (
    SELECT userAgent, epoch_us(arrived_at) // 1000 AS arrived,
        CASE
            WHEN ts <= 0 THEN 'unset'
            WHEN ts > arrived + 300000 THEN 'ahead'
            WHEN ts >= arrived - 30 * 86400000::BIGINT THEN NULL
            WHEN abs(ts::HUGEINT * 1000 - arrived) <= 30 * 86400000::BIGINT THEN 'in_seconds'
            ELSE 'behind'
        END AS clock
    FROM ${decoded_messages}
    WHERE ts IS NOT NULL
)
GROUP BY userAgent
