WITH views AS (
    SELECT userId, floor(ts / 900000)::BIGINT AS slot, status BETWEEN 500 AND 599 AS failed
    FROM ${events}
    WHERE kind = 'page_view' AND ts_ts IS NOT NULL
),
slots AS (
    SELECT slot, count(*) AS requests, 10 * count(*) FILTER (failed) >= count(*) AS is_bad
    FROM views
    GROUP BY slot
),
bad_slots AS (
    SELECT slot, count(*) FILTER (slot - previous > 8 OR served >= 5) OVER (ORDER BY slot) AS outage
    FROM (
        SELECT *, (
            SELECT sum(requests) FROM slots WHERE slots.slot > previous AND slots.slot < bad.slot
        ) AS served
        FROM (SELECT slot, lag(slot) OVER (ORDER BY slot) AS previous FROM slots WHERE is_bad) bad
    )
)
SELECT
    make_timestamp(min(slot) * 900000000) AS outage_start,
    make_timestamp((max(slot) + 1) * 900000000) AS outage_end,
    count(*) AS requests,
    count(*) FILTER (failed) AS server_errors,
    count(DISTINCT userId) FILTER (failed) AS affected_users
FROM views JOIN bad_slots USING (slot)
GROUP BY outage
HAVING server_errors >= 2
