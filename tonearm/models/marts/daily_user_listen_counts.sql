-- Listens per user and day, each counted once per event millisecond in its second. The dimension
-- holds every listen's own millisecond, so only the seconds that have several need to be joined.
-- Both sides are counted before the join, and the null-safe comparison lets Spark split a crowded
-- second. They carry the bare epoch second; its UTC date is worked out after the join.
WITH weights AS (
    SELECT unix_seconds(ts_ts) AS epoch_second, count(*) AS weight
    FROM {dim_time}
    WHERE ts_ts IS NOT NULL
    GROUP BY ALL
    HAVING weight > 1
),
per_second AS (
    SELECT userId, unix_seconds(ts_ts) AS epoch_second, count(sessionId) AS listens
    FROM {fact_listen_events}
    WHERE ts_ts IS NOT NULL
    GROUP BY ALL
),
per_day AS (
    SELECT
        userId,
        date_from_unix_date(int(floor(per_second.epoch_second / 86400))) AS utc_date,
        sum(listens * coalesce(weight, 1)) AS listen_count
    FROM per_second
    LEFT JOIN weights ON per_second.epoch_second <=> weights.epoch_second
    GROUP BY ALL
)
SELECT userId, year(utc_date) AS year, month(utc_date) AS month, day(utc_date) AS day, listen_count
FROM per_day
