WITH streaks AS (
    SELECT userId, count(DISTINCT event_date) AS days
    FROM (
        SELECT userId, event_date,
            event_date - dense_rank() OVER (PARTITION BY userId ORDER BY event_date)::INT AS streak
        FROM ${events}
    )
    GROUP BY userId, streak
)
SELECT
    userId,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(DISTINCT event_date) AS active_days,
    (SELECT max(days) FROM streaks WHERE streaks.userId = seen.userId) AS longest_streak,
    count(*) FILTER (kind = 'listen') AS listens,
    count(*) FILTER (kind = 'page_view') AS page_views,
    count(DISTINCT (song, artist)) FILTER (song IS NOT NULL AND artist IS NOT NULL)
        AS distinct_songs,
    count(*) FILTER (NOT success) AS failed_logins,
    count(*) FILTER (kind = 'status_change') AS plan_changes
FROM ${events} AS seen
WHERE userId IS NOT NULL
GROUP BY userId
