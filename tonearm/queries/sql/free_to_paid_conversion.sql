WITH seen AS (
    SELECT * FROM ${events}
    WHERE kind IN ('auth', 'status_change') AND userId IS NOT NULL
),
users AS (
    SELECT userId, min(ts) AS start_ts, date_trunc('month', min(event_date))::DATE AS cohort_month
    FROM seen WHERE level = 'free' AND event_date IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT cohort_month, (
        SELECT min(ts) FROM seen
        WHERE seen.userId = users.userId AND level = 'paid' AND ts > start_ts
    )::HUGEINT - start_ts AS wait_ms
    FROM users
)
SELECT
    cohort_month,
    count(*) AS free_users,
    count(wait_ms) AS converted_users,
    converted_users / free_users AS conversion_rate,
    median(wait_ms / 86400000) AS median_days_to_convert
FROM waits
GROUP BY cohort_month
